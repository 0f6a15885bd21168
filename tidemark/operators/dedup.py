"""Keeping one row per key.

``latest_per_key`` is an aggregate, not a window: Spark combines rows map-side
before the shuffle, so a key that was fetched millions of times still moves one
row per map task instead of all of its copies to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """One row per key: the row whose ``order_by`` values are greatest.

    Rows tied on every ``order_by`` column must be equal for the result to be
    deterministic (an exact repeat, as fetched records are).
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    order = F.struct(*[F.col(c) for c in order_by])
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), order)
    out = df.groupBy(*keys).agg(picked.alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats collapsed (an aggregate over all columns)."""
    return df.dropDuplicates()


def latest_values(
    df: DataFrame, keys: Sequence[str], order_by: str, values: Sequence[str]
) -> DataFrame:
    """Per key, each value column at the row with the greatest ``order_by``.

    Requires rows tied on ``order_by`` within a key to be equal. Each column
    is its own ``max_by``; when the value columns are fixed-width (numbers,
    dates, timestamps) the buffers are too, so Spark plans a hash aggregate
    (map-side combined, no sort) instead of the sort-based one that a struct
    of values needs. ``order_by`` itself is kept as its maximum.
    """
    aggs = [F.max_by(v, order_by).alias(v) for v in values] + [F.max(order_by).alias(order_by)]
    return df.groupBy(*keys).agg(*aggs)
