"""Top groups: the largest totals, ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_groups(df: DataFrame, key: str, value: str, n: int = 10, total: str = "total") -> DataFrame:
    """The ``n`` keys with the largest sum of ``value``, ties by key, ranked from 1.

    The sum is a grouped aggregate (partial sums map-side); only its ``n`` best
    rows are ordered, with ``TakeOrderedAndProject``, and numbered.
    """
    totals = df.groupBy(key).agg(F.sum(value).alias(total))
    order = [F.col(total).desc(), F.col(key)]
    best = totals.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), key, total)
