"""Row-count rolling frames over ordered series.

Frames count rows, not calendar days. A value is produced only when the frame
holds ``n`` rows with non-null input, which Spark does not do by itself (it
evaluates partial frames), hence the ``count(...) == n`` guard.

All three indicators share one window specification per frame size, so the plan
has one exchange on the series key and one sort, whatever the number of
indicators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def row_frame(by: Sequence[str], order: Sequence[str], n: int) -> WindowSpec:
    """The ``n`` rows ending at the current one, per series."""
    return Window.partitionBy(*by).orderBy(*order).rowsBetween(-(n - 1), 0)


def _full(col: str, frame: WindowSpec, n: int, value: Column) -> Column:
    return F.when(F.count(F.col(col)).over(frame) == n, value)


def rolling_mean_col(col: str, n: int, by: Sequence[str], order: Sequence[str]) -> Column:
    frame = row_frame(by, order, n)
    return _full(col, frame, n, F.avg(col).over(frame))


def rolling_std_col(col: str, n: int, by: Sequence[str], order: Sequence[str]) -> Column:
    """Sample standard deviation (divisor n - 1) of the frame's values."""
    frame = row_frame(by, order, n)
    return _full(col, frame, n, F.stddev_samp(col).over(frame))


def rolling_slope_col(
    col: str, n: int, by: Sequence[str], order: Sequence[str], position: str
) -> Column:
    """Least-squares slope of the frame's values against their positions.

    ``position`` must increase by one per row within a series (a row number);
    the slope does not depend on where the count starts.
    """
    frame = row_frame(by, order, n)
    return _full(col, frame, n, F.regr_slope(F.col(col), F.col(position)).over(frame))


def rolling_mean(
    df: DataFrame, col: str, n: int, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    return df.withColumn(name, rolling_mean_col(col, n, by, order))


def rolling_std(
    df: DataFrame, col: str, n: int, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    return df.withColumn(name, rolling_std_col(col, n, by, order))


def rolling_slope(
    df: DataFrame, col: str, n: int, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    pos = "_pos"
    numbered = df.withColumn(
        pos, F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("double")
    )
    return numbered.withColumn(name, rolling_slope_col(col, n, by, order, pos)).drop(pos)
