"""Type-2 history of chosen columns.

``scd2_run`` applies one snapshot run to a history table: new keys open a
version, a null-safe change in a tracked column closes the open version at the
run time and opens another, and keys that are unchanged or absent keep theirs.

``scd2_backfill`` gives the history that a run per extract time would leave,
in one pass: an entity's state only changes at its own extract times, so a
version opens exactly where its tracked values differ from its previous
extract. That is one window per key (bounded by the number of extracts of an
entity), instead of one full outer join per run.

``store_history`` keeps a history as a table with its open versions in a partition of
their own, and ``continue_history`` applies further extracts to it. It reads the open
versions only; closed ones are final and never read or written again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import ntz
from tidemark.operators.tables import append, replace_partitions, stage

SCD_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


@dataclass(frozen=True)
class HistoryStats:
    """What further extracts did to a stored history. A version that they opened and closed counts in both."""

    opened: int
    closed: int


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _scd_id(keys: Sequence[str], valid_from: Column) -> Column:
    parts = [F.col(k).cast("string") for k in keys] + [valid_from.cast("string")]
    return F.sha2(F.concat_ws("|", *parts), 256)


def scd2_run(
    history: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    check_cols: Sequence[str],
    as_of: dt.datetime,
) -> DataFrame:
    """The history after one run at ``as_of`` over the ``current`` rows.

    Rerunning the same run changes nothing.
    """
    keys = list(keys)
    data_cols = current.columns
    at = ntz(as_of)
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    marked = current.withColumn("_present", F.lit(True))
    j = open_.alias("o").join(marked.alias("c"), keys, "full_outer")
    has_open = F.col("o.scd_id").isNotNull()
    has_cur = F.col("c._present").isNotNull()
    changed = has_open & has_cur & ~_same(check_cols, "o", "c")
    fresh = ~has_open & has_cur

    kept_open = j.filter(has_open).select(
        *[F.col(k) for k in keys],
        *[F.col(f"o.{c}").alias(c) for c in data_cols if c not in keys],
        F.col("o.scd_id").alias("scd_id"),
        F.col("o.updated_at").alias("updated_at"),
        F.col("o.valid_from").alias("valid_from"),
        F.when(changed, at).otherwise(F.col("o.valid_to")).alias("valid_to"),
    )
    opened = j.filter(changed | fresh).select(
        *[F.col(k) for k in keys],
        *[F.col(f"c.{c}").alias(c) for c in data_cols if c not in keys],
    )
    opened = opened.select(
        *data_cols,
        _scd_id(keys, at).alias("scd_id"),
        at.alias("updated_at"),
        at.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    cols = data_cols + SCD_COLUMNS
    return closed.select(*cols).unionByName(kept_open.select(*cols)).unionByName(opened)


def empty_history(current: DataFrame) -> DataFrame:
    return current.limit(0).select(
        *current.columns,
        F.lit(None).cast("string").alias("scd_id"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def scd2_backfill(
    extracts: DataFrame,
    keys: Sequence[str],
    check_cols: Sequence[str],
    time_col: str,
    data_cols: Sequence[str],
) -> DataFrame:
    """History left by one run per distinct ``time_col`` value, in time order.

    ``extracts`` holds one row per key and extract time (exact repeats allowed).
    """
    keys = list(keys)
    # Dealt by key first, repeats are dropped and versions found without moving the rows again.
    rows = extracts.repartition(*keys).dropDuplicates([*keys, time_col])
    w = Window.partitionBy(*keys).orderBy(time_col)
    same_as_prev = F.lit(True)
    for c in check_cols:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    opens = rows.withColumn("_open", first | ~same_as_prev).filter("_open")
    nxt = F.lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col))
    return opens.select(
        *data_cols,
        _scd_id(keys, F.col(time_col)).alias("scd_id"),
        F.col(time_col).cast("timestamp_ntz").alias("updated_at"),
        F.col(time_col).cast("timestamp_ntz").alias("valid_from"),
        nxt.cast("timestamp_ntz").alias("valid_to"),
    )


def store_history(spark: SparkSession, name: str, history: DataFrame) -> None:
    """Writes a history as a new table, partitioned into closed and open versions (``is_open``)."""
    rows = history.withColumn("is_open", F.col("valid_to").isNull())
    rows.write.format("parquet").partitionBy("is_open").saveAsTable(name)


def continue_history(
    spark: SparkSession, name: str, extracts: DataFrame, keys: Sequence[str], check_cols: Sequence[str], time_col: str,
) -> HistoryStats:
    """Applies the extracts that are newer than what is stored, as one run per extract time would.

    An extract counts for a key only if it is later than the key's open version. One between that version and the last run
    changed nothing then and changes nothing now, so all extracts may be passed each time, and passing them again has no effect.
    """
    keys = list(keys)
    columns = [c for c in spark.table(name).columns if c != "is_open"]
    data = [c for c in columns if c not in SCD_COLUMNS]
    stored = spark.table(name).where("is_open").select(*data, F.col("valid_from").alias("_at"), F.lit(True).alias("_stored"))
    new = extracts.select(*data, F.col(time_col).cast("timestamp_ntz").alias("_at"), F.lit(False).alias("_stored"))
    by_key = Window.partitionBy(*keys)
    in_order = by_key.orderBy("_at")
    rows = stored.unionByName(new).repartition(*keys).dropDuplicates([*keys, "_at", "_stored"])
    rows = rows.withColumn("_since", F.max(F.when(F.col("_stored"), F.col("_at"))).over(by_key))
    rows = rows.where(F.col("_stored") | F.col("_since").isNull() | (F.col("_at") > F.col("_since")))
    unchanged = F.row_number().over(in_order) > 1
    for c in check_cols:
        unchanged = unchanged & F.col(c).eqNullSafe(F.lag(c).over(in_order))
    versions = rows.withColumn("_opens", F.col("_stored") | ~unchanged).where("_opens")
    versions = stage(versions.withColumn("valid_to", F.lead("_at").over(in_order)).select(
        *data, _scd_id(keys, F.col("_at")).alias("scd_id"), F.col("_at").alias("updated_at"), F.col("_at").alias("valid_from"),
        "valid_to", F.col("valid_to").isNull().alias("is_open"), "_stored"), "history-versions")
    found = versions.agg(F.count_if(~F.col("_stored")).alias("opened"), F.count_if(~F.col("is_open")).alias("closed")).first()
    stats = HistoryStats(int(found["opened"]), int(found["closed"]))
    if stats.closed:
        append(spark, name, versions.where(~F.col("is_open")))
    if stats.opened:
        replace_partitions(spark, name, versions.where("is_open"))
    return stats
