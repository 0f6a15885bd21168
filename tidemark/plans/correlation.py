"""Correlation of the daily returns of every pair of tickers.

Tickers are dealt into parts of about ``TICKERS``. For two parts at a time, the returns are laid out as matrices of up to
``DAYS`` days, and six matrix products give the sums that a correlation needs, for all their pairs at once. The sums of
further days are added in place, so a pair leaves its task once, as its result. A task holds two parts, whatever the
number of tickers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ship_library

TICKERS = 512
DAYS = 512


def daily_returns(current: DataFrame) -> DataFrame:
    """``ticker``, ``day`` and ``change`` against the ticker's previous close, where both closes exist and the earlier one is not 0."""
    series = Window.partitionBy("ticker").orderBy("day")
    closes = current.where("close is not null").withColumn("before", F.lag("close").over(series))
    return closes.where(F.col("before") != 0).select("ticker", "day", (F.col("close") / F.col("before") - 1).alias("change"))


def _cells(series: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, day and return of every return of the tickers in ``series``, returns taken around their ticker's mean.

    Around their mean, sums of squares keep their precision.
    """
    row = np.repeat(np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy())
    change = pc.list_flatten(series["changes"]).to_numpy()
    usual = np.bincount(row, change, len(series)) / np.maximum(np.bincount(row, minlength=len(series)), 1)
    return row, pc.list_flatten(series["days"]).to_numpy(), change - usual[row]


def _sums(left: pa.Table, right: pa.Table) -> list[np.ndarray]:
    """For every ticker of ``left`` and of ``right``: common days, and the sums of both returns, squares and products over them."""
    sides = [(len(side), *_cells(side)) for side in (left, right)]
    days = np.intersect1d(sides[0][2], sides[1][2])
    total = [np.zeros((len(left), len(right))) for _ in range(6)]
    for first in range(0, len(days), DAYS):
        some, laid = days[first : first + DAYS], []
        for size, row, day, change in sides:
            column = np.minimum(np.searchsorted(some, day), len(some) - 1)
            met = some[column] == day
            known, values = np.zeros((size, len(some))), np.zeros((size, len(some)))
            known[row[met], column[met]] = 1
            values[row[met], column[met]] = change[met]
            laid += [known, values]
        known_x, x, known_y, y = laid
        for k, (a, b) in enumerate([(known_x, known_y), (x, known_y), (known_x, y), (x**2, known_y), (known_x, y**2), (x, y)]):
            total[k] += a @ b.T
    return total


def _correlate(key: tuple, series: pa.Table) -> pa.Table:
    """Common days and correlation of each pair of tickers of the two parts in ``key``."""
    i, j = (k.as_py() for k in key)
    left, right = series.filter(pc.equal(series["part"], i)), series.filter(pc.equal(series["part"], j))
    n, x, y, xx, yy, xy = _sums(left, right)
    a, b = (side["ticker"].to_numpy().astype(object) for side in (left, right))
    # In a part paired with itself each pair appears twice, elsewhere once and in any order.
    p, q = np.nonzero((n > 0) & (a[:, None] < b if i == j else True))
    n, x, y, xx, yy, xy = (s[p, q] for s in (n, x, y, xx, yy, xy))
    spread_x, spread_y = n * xx - x * x, n * yy - y * y
    # Equal returns leave only rounding errors.
    varies = (n >= 2) & (spread_x > 1e-12 * n * xx) & (spread_y > 1e-12 * n * yy)
    raw = (n * xy - x * y) / np.sqrt(np.where(varies, spread_x * spread_y, 1))
    swap = a[p] > b[q]
    return pa.table({
        "ticker_a": pa.array(np.where(swap, b[q], a[p]), pa.string()),
        "ticker_b": pa.array(np.where(swap, a[p], b[q]), pa.string()),
        "common_days": pa.array(n.astype("int64")),
        "correlation": pa.array(np.clip(raw, -1, 1), mask=~varies),
    })


def return_correlation(current: DataFrame, tickers_per_part: int = TICKERS) -> DataFrame:
    """``common_days`` and the Pearson ``correlation`` of the returns of every two tickers that have one on a common day.

    The correlation is null with fewer than two common days or where a ticker's returns are all equal over them.
    """
    ship_library(current.sparkSession)
    changes = daily_returns(current).where("ticker is not null and day is not null")
    returns = F.collect_list(F.struct(F.unix_date("day").alias("day"), "change"))
    series = changes.groupBy("ticker").agg(returns.alias("r")).select("ticker", F.col("r.day").alias("days"), F.col("r.change").alias("changes"))
    count = changes.agg(F.greatest(F.ceil(F.count_distinct("ticker") / tickers_per_part), F.lit(1)).alias("parts"))
    placed = series.withColumn("parts", count.scalar()).withColumn("part", F.pmod(F.xxhash64("ticker"), "parts"))
    # Every part meets every other one, and itself.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pairs = met.select(F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "ticker", "days", "changes")
    return pairs.groupBy("i", "j").applyInArrow(_correlate, "ticker_a string, ticker_b string, common_days long, correlation double")
