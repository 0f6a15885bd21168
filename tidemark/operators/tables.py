"""Changing catalog tables stored as plain Parquet.

Parquet tables cannot ``MERGE INTO`` or ``DELETE``. Every change here is therefore
computed as the new contents of the affected part of a table and swapped in with
``INSERT OVERWRITE``.

* Unpartitioned tables are rewritten whole. Spark refuses to overwrite such a table
  while it reads it, so the new rows are written to a staging folder under the shared
  checkpoint folder first.
* Partitioned tables are rewritten partition by partition: only partitions that
  the batch or predicate touches are read (their values, one row per
  partition, become a literal filter that prunes the scan) and overwritten
  (dynamic partition overwrite). Spark puts the new files in place only after all are
  written, so rows read from the table need no staging. Partitions that a delete
  empties are dropped. The partition column must follow from the key, so a batch's
  keys name its partitions. Tables without a natural partition can use a hash bucket
  of the key (``functions.key_bucket``).
* An upsert that updates no stored row only appends its new keys.
* Whole partitions can be dropped from the catalog without reading them
  (``drop_partitions``), as a retention trim does for expired months.

One writer per table is assumed; a swap is not atomic across partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.dedup import latest_per_key
from tidemark.session import shared_dir


@dataclass(frozen=True)
class LoadStats:
    """What a keyed write did, counted before the write."""

    processed: int
    inserted: int
    updated: int
    unchanged: int


def schema_ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _namespace(name: str) -> str | None:
    parts = name.split(".")
    return ".".join(parts[:-1]) if len(parts) > 1 else None


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{loc}")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str | None = None,
    partition_by: Sequence[str] = (),
) -> bool:
    """Create the namespace and the table only if absent; True if created.

    An existing table keeps its schema and rows.
    """
    ns = _namespace(name)
    if ns:
        ensure_namespace(spark, ns)
    if spark.catalog.tableExists(name):
        return False
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl(schema)}) USING parquet{parts}{loc}"
    )
    return True


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Used before a table is overwritten from data derived from itself, and before
    a batch from a side-effecting source (an API, a model) is both counted and
    written, so the source is called once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tidemark/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _swap_in(
    spark: SparkSession,
    name: str,
    new_rows: DataFrame,
    touched_partitions: DataFrame | None = None,
) -> None:
    """Replace the table's rows (or the partitions that ``new_rows`` hold) with ``new_rows``.

    ``touched_partitions`` is needed only where some may end up empty; those are dropped.
    """
    rows = new_rows.select(*spark.table(name).columns)
    parts = partition_columns(spark, name)
    if not parts or touched_partitions is not None:
        rows = stage(rows, "swap")
    if not parts:
        rows.write.insertInto(name, overwrite=True)
    else:
        # Rebalance on the partition columns: few files per partition, while
        # adaptive execution still splits a partition that holds most rows.
        balanced = rows.hint("rebalance", *parts)
        with _session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            balanced.write.insertInto(name, overwrite=True)
        if touched_partitions is not None:
            emptied = touched_partitions.select(*parts).distinct().join(
                rows.select(*parts).distinct(), parts, "left_anti"
            )
            # Bounded by the number of partitions a change touched.
            _drop(spark, name, parts, emptied.collect())
    spark.catalog.refreshTable(name)


def replace_partitions(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replaces the partitions that ``rows`` hold. The rows must not come from the table itself unless they are staged."""
    with _session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)


@contextmanager
def _session_setting(spark: SparkSession, key: str, value: str):
    """Sets a SQL setting for the duration of one write and restores it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _check_keys(keys: Sequence[str]) -> list[str]:
    keys = list(keys)
    if not keys:
        raise ValueError("a merge or upsert needs at least one key column")
    return keys


def append(spark: SparkSession, name: str, batch: DataFrame) -> None:
    """Add the batch's rows; running it again adds them again."""
    batch.select(*spark.table(name).columns).write.insertInto(name, overwrite=False)


def replace(
    spark: SparkSession, name: str, batch: DataFrame, strategy: str = "truncate-and-insert"
) -> None:
    """Replace all rows of the table with the batch.

    ``truncate-and-insert`` empties the table and then inserts.
    ``insert-from-staging`` stages the batch first, so the old rows stay readable
    until the batch is complete, and then overwrites in one insert.
    """
    cols = spark.table(name).columns
    if strategy == "truncate-and-insert":
        spark.sql(f"TRUNCATE TABLE {name}")
        spark.catalog.refreshTable(name)
        batch.select(*cols).write.insertInto(name, overwrite=False)
    elif strategy == "insert-from-staging":
        stage(batch.select(*cols), "replace").write.insertInto(name, overwrite=True)
    else:
        raise ValueError(f"unknown replace strategy {strategy!r}")
    spark.catalog.refreshTable(name)


def partition_filter(parts: Sequence[str], values: list) -> Column:
    """A literal filter on partition columns matching any of the given value rows.

    Literal filters are pruned at planning time, so only those partitions are
    listed and read.
    """
    if not values:
        return F.lit(False)
    if len(parts) == 1:
        p = parts[0]
        present = [r[p] for r in values if r[p] is not None]
        cond = F.col(p).isin(present) if present else F.lit(False)
        if any(r[p] is None for r in values):
            cond = cond | F.col(p).isNull()
        return cond
    cond = F.lit(False)
    for r in values:
        row = F.lit(True)
        for p in parts:
            row = row & (F.col(p).isNull() if r[p] is None else F.col(p) == F.lit(r[p]))
        cond = cond | row
    return cond


def _touched(
    spark: SparkSession, name: str, keys_df: DataFrame, values: list | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """The target restricted to partitions that ``keys_df`` names, if partitioned.

    The partition values are collected (one row per partition a change
    touches, not per data row) and applied as a literal filter, so the scan
    reads only those partitions. ``values`` may be given when already known.
    """
    target = spark.table(name)
    parts = partition_columns(spark, name)
    if not parts:
        return target, None
    if values is None:
        values = keys_df.select(*parts).distinct().collect()
    touched = spark.createDataFrame(values, keys_df.select(*parts).schema)
    return target.filter(partition_filter(parts, values)), touched


def merge(spark: SparkSession, name: str, batch: DataFrame, merge_key: Sequence[str]) -> None:
    """Delete every target row whose key occurs in the batch, then insert the batch.

    The key need not be unique in either side; all batch rows are inserted. A null
    key raises before anything is written: it matches nothing, so a repeated merge
    would insert its row again.
    """
    keys = _check_keys(merge_key)
    batch = stage(batch, "merge-batch")
    if not batch.filter(F.greatest(F.lit(False), *[F.col(k).isNull() for k in keys])).isEmpty():
        raise ValueError(f"batch has null values in key columns {keys}")
    target, _ = _touched(spark, name, batch)
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    _swap_in(spark, name, kept.unionByName(batch))


def load_stats(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> LoadStats:
    """Rows processed, inserted, updated and unchanged by an upsert of ``batch``.

    A matched row is updated only if some non-key column differs, null being
    equal to null. Counted in one job before the write.
    """
    keys = list(keys)
    values = [c for c in batch.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in values]).withColumn(
        "_matched", F.lit(True)
    )
    joined = batch.join(t, keys, "left")
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    matched = F.col("_matched").isNotNull()
    row = joined.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(~matched).alias("inserted"),
        F.count_if(matched & ~same).alias("updated"),
        F.count_if(matched & same).alias("unchanged"),
    ).first()
    return LoadStats(
        int(row["processed"]), int(row["inserted"]), int(row["updated"]), int(row["unchanged"])
    )


def check_batch_keys(batch: DataFrame, keys: Sequence[str], parts: Sequence[str] = ()) -> list:
    """One aggregate job: fail on a null key or on two different rows for one key.

    Also returns the distinct values of the partition columns ``parts`` (which
    follow from the key), so the same job names the partitions the batch touches.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    group = list(keys) + [p for p in parts if p not in keys]
    per_key = batch.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    touched = F.collect_set(F.struct(*[F.col(p) for p in parts])) if parts else F.array()
    found = per_key.agg(
        F.coalesce(F.max("_n"), F.lit(0)).alias("most"),
        F.count_if(any_null).alias("null_keys"),
        touched.alias("parts"),
    ).first()
    if found["null_keys"]:
        raise ValueError(f"batch has null values in key columns {list(keys)}")
    if found["most"] > 1:
        raise ValueError(f"batch holds different rows for one key of {list(keys)}")
    return list(found["parts"]) if parts else []


def upsert(spark: SparkSession, name: str, batch: DataFrame, keys: Sequence[str]) -> LoadStats:
    """Replace target rows that match the batch on ``keys``; insert the rest.

    Exact repeated batch rows count once; two different rows for one key, or a
    null key, raise before anything is written. Applying the same batch again
    changes nothing.
    """
    keys = _check_keys(keys)
    cols = spark.table(name).columns
    batch = stage(batch.select(*cols).dropDuplicates(), "upsert-batch")
    parts = partition_columns(spark, name)
    values = check_batch_keys(batch, keys, parts)
    target, _ = _touched(spark, name, batch, values if parts else None)
    stats = load_stats(target, batch, keys)
    if stats.updated == 0:
        # Nothing to replace: append the new keys only (the unchanged rows are
        # already there), which needs no rewrite of existing files.
        if stats.inserted:
            fresh = batch.join(target.select(*keys), keys, "left_anti")
            append(spark, name, fresh)
            spark.catalog.refreshTable(name)
        return stats
    if stats.updated + stats.unchanged == target.count():
        # The batch has every stored key, as a whole delivery does, so no stored row stays.
        _swap_in(spark, name, batch)
    else:
        kept = target.join(batch.select(*keys), keys, "left_anti")
        _swap_in(spark, name, kept.unionByName(batch))
    return stats


def delete_where(
    spark: SparkSession, name: str, predicate: Column | str, scope: Column | str | None = None
) -> None:
    """Remove the rows where ``predicate`` is true; false or null rows stay.

    ``scope`` is an optional filter on partition columns that holds for every
    row the predicate could match (the months up to a cutoff, say); only
    partitions inside it are read. Only partitions holding matching rows are
    rewritten, and partitions left empty are dropped.
    """
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    target = spark.table(name)
    if scope is not None:
        target = target.filter(F.expr(scope) if isinstance(scope, str) else scope)
    parts = partition_columns(spark, name)
    doomed = F.coalesce(pred, F.lit(False))
    if parts:
        values = target.filter(doomed).select(*parts).distinct().collect()
        if not values:
            return
        touched = spark.createDataFrame(values, target.select(*parts).schema)
        hit = spark.table(name).filter(partition_filter(parts, values))
        _swap_in(spark, name, hit.filter(~doomed), touched)
    else:
        _swap_in(spark, name, target.filter(~doomed))


def partition_values(spark: SparkSession, name: str) -> list[dict]:
    """The table's partitions as dicts of text values (None for a null value), from the catalog."""
    out = []
    for r in spark.sql(f"SHOW PARTITIONS {name}").collect():
        spec = dict(kv.split("=", 1) for kv in r[0].split("/"))
        out.append({k: None if v == "__HIVE_DEFAULT_PARTITION__" else v for k, v in spec.items()})
    return out


def drop_partitions(spark: SparkSession, name: str, condition: Column | str) -> int:
    """Drops whole partitions whose values satisfy ``condition``, without reading them.

    Returns how many were dropped. Partition values come from the catalog.
    """
    parts = partition_columns(spark, name)
    if not parts:
        raise ValueError(f"{name} is not partitioned")
    rows = [tuple(spec[p] for p in parts) for spec in partition_values(spark, name)]
    if not rows:
        return 0
    schema = spark.table(name).select(*parts).schema
    typed = spark.createDataFrame(
        rows, ", ".join(f"`{p}` string" for p in parts)
    ).select(*[F.col(p).cast(schema[p].dataType).alias(p) for p in parts])
    cond = F.expr(condition) if isinstance(condition, str) else condition
    doomed = typed.filter(F.coalesce(cond, F.lit(False))).collect()
    _drop(spark, name, parts, doomed)
    if doomed:
        spark.catalog.refreshTable(name)
    return len(doomed)


def _drop(spark: SparkSession, name: str, parts: Sequence[str], rows: list, per_statement: int = 200) -> None:
    """Drops the partitions named by ``rows``, many per statement."""
    specs = [
        "PARTITION (" + ", ".join(f"{p} = {_sql_literal(r[p])}" for p in parts) + ")" for r in rows
    ]
    for i in range(0, len(specs), per_statement):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs[i:i + per_statement])}")


def append_new_columns(spark: SparkSession, name: str, batch: DataFrame) -> list[str]:
    """Add the batch's columns that the table lacks; old rows read them as null."""
    existing = {c.lower() for c in spark.table(name).columns}
    new = [f for f in batch.schema.fields if f.name.lower() not in existing]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name)
    return [f.name for f in new]


def merge_latest(
    spark: SparkSession, name: str, batch: DataFrame, keys: Sequence[str], order_by: str
) -> None:
    """Upsert in which the newest version of a key wins, wherever it comes from.

    A batch row replaces the stored row of its key only if its ``order_by``
    value is newer, so batches can arrive in any order and a batch applied
    twice changes nothing. Rows tied on ``order_by`` must be equal.
    """
    keys = _check_keys(keys)
    cols = spark.table(name).columns
    batch = stage(latest_per_key(batch.select(*cols), keys, [order_by]), "latest-batch")
    parts = partition_columns(spark, name)
    values = check_batch_keys(batch, keys, parts)
    target, _ = _touched(spark, name, batch, values if parts else None)
    version, other = F.struct(order_by), F.col("_version")  # as structs, null is the oldest
    kept = _without_rivals(target, batch, keys, order_by, other > version)
    newer = _without_rivals(batch, target, keys, order_by, other >= version)
    _swap_in(spark, name, kept.unionByName(newer))


def _without_rivals(rows: DataFrame, others: DataFrame, keys: Sequence[str], order_by: str, beaten: Column) -> DataFrame:
    """The rows that no row of ``others`` with the same key beats; of those, only keys and versions (``_version``) are read."""
    rivals = others.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.struct(order_by).alias("_version"))
    for k in keys:
        beaten = beaten & (F.col(k) == F.col(f"_key_{k}"))
    return rows.join(rivals, beaten, "left_anti")


def merge_records(
    spark: SparkSession,
    name: str,
    records: DataFrame,
    primary_key: Sequence[str] = ("id",),
    order_by: str = "updated_at",
) -> None:
    """API records merged on their primary key, the latest-updated version winning.

    Records may arrive in any order and more than once; the table ends with one
    row per key whatever the order.
    """
    merge_latest(spark, name, records, list(primary_key), order_by)
