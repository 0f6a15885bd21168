"""Approximate aggregates with stated error bounds.

All are single aggregates with map-side partial state (sketches or counts), so a
group holding a large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(
    df: DataFrame, group: str, value: str, name: str, rsd: float = 0.02
) -> DataFrame:
    """Estimated distinct ``value`` count per group (HyperLogLog++, ``rsd`` relative error)."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(name)
    )


def quantiles_per_group(
    df: DataFrame,
    group: str,
    value: str,
    named: dict[str, float],
    count_name: str = "rows",
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact count and approximate quantiles per group.

    ``percentile_approx`` with ``accuracy`` A has rank error at most 1/A of the
    group size, well within one percent at the default.
    """
    probs = list(named.values())
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(
        group,
        count_name,
        *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(named)],
    )


def heavy_hitters(df: DataFrame, key: str, share: float, name: str) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    The per-key count is an aggregate with map-side combining; only keys at or
    above the threshold survive; the total is a scalar subquery.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("_n") >= F.lit(share) * total).select(
        key, F.col("_n").cast("double").alias(name)
    )
