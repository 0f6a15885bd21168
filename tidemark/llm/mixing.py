"""Mixing of sources to target weights by weighted sampling without replacement.

Every document gets the key ``-ln(u) / weight``, with ``u`` drawn from a hash of its id and
text and ``weight`` its quality. In the order of these keys, any prefix of a
source is a weighted sample of it. A source is taken whole as often as its target allows,
and the rest of the target is filled with the longest prefix that fits.

The prefix of a source is found in two steps: sums over 4,096 ranges of keys show the range in
which it ends, and only that range is sorted. So no task orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import stage

_RANGES = 4096


def share_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size`` and ``share``.

    The targets add up to all sizes and follow the shares. None exceeds ``max_epochs`` times its
    source's size: what is above goes to the other sources by share.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy("_ratio", "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("_limit", limit).withColumn("_ratio", F.col("_limit") / F.col("share"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("share").over(after))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything))
        .withColumn("target", F.least("_limit", F.col("_level") * F.col("share")))
        .drop("_limit", "_ratio", "_left", "_level")
    )


def mix_sources(
    docs: DataFrame, size: Column, quality: Column, shares: DataFrame, max_epochs: int = 3, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Adds how often the mix takes each document.

    ``size`` is what the targets count, such as words. ``quality`` weighs a document against the others of its
    source; null counts as 1. ``shares`` has one row per ``source`` with its ``share``; documents of a source
    without a row are not taken.

    Added columns: ``size``, ``source_size``, ``target`` and ``copies``. Columns named like them are replaced. A null
    source is a source. Equal rows are taken equally often. The result depends on the rows and the seed only.
    An empty table stays empty.
    """
    drawn = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), F.xxhash64(text_col))
    uniform = (F.shiftrightunsigned(drawn, 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    weight = F.greatest(F.coalesce(quality.cast("double"), F.lit(1.0)), F.lit(1e-6))
    key = -F.log(uniform) / weight
    kept = docs.drop("size", "source_size", "target", "copies").columns
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source_col).alias("source"), size.cast("long").alias("size"), key.alias("_key"))

    keys = stage(rows.drop("row"), "mix-keys")
    keys = keys.withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * _RANGES))
    ranges = stage(keys.groupBy("source", "_range").agg(F.sum("size").alias("_size")), "mix-ranges")
    totals = ranges.groupBy("source").agg(F.sum("_size").alias("source_size"))
    named = shares.select(F.col("source").alias("_name"), "share")
    targets = stage(
        share_targets(totals.join(named, F.col("source").eqNullSafe(F.col("_name"))).drop("_name"), max_epochs)
        .withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")),
        "mix-targets",
    )

    plan = targets.withColumnRenamed("source", "_name")
    same = F.col("source").eqNullSafe(F.col("_name"))
    so_far = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        ranges.withColumn("_before", F.coalesce(F.sum("_size").over(so_far), F.lit(0)))
        .join(plan, same).where("_before <= _rest and _before + _size > _rest")
        .select("_name", F.col("_range").alias("_last"), "_before", "_rest")
    )
    within = Window.partitionBy("_name").orderBy("_key")
    ends = (
        keys.join(last, same & (F.col("_range") == F.col("_last")))
        .withColumn("_sum", F.col("_before") + F.sum("size").over(within))
        .groupBy("_name", "_last")
        .agg(F.max(F.when(F.col("_sum") - F.col("size") / 2 <= F.col("_rest"), F.col("_key"))).alias("_end"))
    )
    ends = ends.withColumnRenamed("_name", "_ended")
    cuts = stage(plan.join(ends, F.col("_name").eqNullSafe(F.col("_ended")), "left").drop("_ended", "share", "_rest"), "mix-cuts")

    place = F.floor((1 - F.exp(-F.col("_key"))) * _RANGES)
    chosen = F.coalesce((place < F.col("_last")) | ((place == F.col("_last")) & (F.col("_key") <= F.col("_end"))), F.lit(False))
    return (
        rows.join(cuts, same, "left")
        .select("row.*", "size", "source_size", "target", (F.coalesce(F.col("_epochs"), F.lit(0)) + chosen.cast("int")).cast("int").alias("copies"))
    )
