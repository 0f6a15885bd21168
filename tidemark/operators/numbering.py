"""Row numbers over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir


def number_rows(df: DataFrame, order: list[str], name: str = "row_no") -> DataFrame:
    """Adds each row's number, from 0, in ascending order of the columns ``order``, nulls first.

    Rows are sorted in ranges, written once to the shared folder, and numbered by their place in their range plus the rows of
    all ranges before it. No task orders more than a range; rows with equal keys share one and are numbered in any order.
    """
    path = f"{run_dir(df.sparkSession, 'numbered')}/table"
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")).write.parquet(path)
    # The upper bits of such an id are the partition, the lower 33 the place in it.
    rows = df.sparkSession.read.parquet(path).select(
        "row", F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return rows.join(starts, "part").select("row.*", (F.col("start") + F.col("place")).alias(name))
