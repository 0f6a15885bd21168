"""Daily price bars: current rows, rolling indicators, statistics and lookups.

A bar is one row per fetched (ticker, date). Fetches repeat and correct each
other, so every analysis starts from ``current_bars``: one row per ticker and
trading day, the latest fetch winning. After that reduction a ticker holds at
most one row per trading day, which bounds every per-ticker window by the
length of the calendar, not by the size of the data.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidemark.functions import day_of, fixed_decimals, nan_to_null
from tidemark.operators.numbering import number_rows
from tidemark.operators.rolling import (
    rolling_mean_col,
    rolling_slope_col,
    rolling_std_col,
)

BARS_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("date", StringType()),
        StructField("open", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
    ]
)
BAR_KEY = ["ticker", "date"]
BAR_PARTITION = "month"
SERIES = ["ticker"]
ORDER = ["day"]


def _as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def with_month(df: DataFrame) -> DataFrame:
    """Adds the storage partition: 'YYYY-MM' of the date text, a function of the key."""
    return df.withColumn(BAR_PARTITION, F.substring("date", 1, 7))


def clean_bars(fetched: DataFrame) -> DataFrame:
    """NaN opens and closes become null; everything else as fetched."""
    return fetched.withColumn("open", nan_to_null("open")).withColumn(
        "close", nan_to_null("close")
    )


def current_bars(fetched: DataFrame) -> DataFrame:
    """One row per (ticker, day): the latest fetch, NaN prices as null.

    Rows tied on ``fetched_at`` within a day are equal, so each price column is
    the value at the latest ``fetched_at`` (``max_by``). Those aggregates keep
    fixed-width buffers, so this is a hash aggregate combined map-side: a
    ticker or a day fetched millions of times moves at most one row per map
    task through the shuffle, and what follows holds one row per ticker and
    trading day.
    """
    rows = clean_bars(fetched).withColumn("day", day_of("date"))
    newest = {c: F.max_by(c, "fetched_at").alias(c) for c in ("open", "close", "volume")}
    return rows.groupBy("ticker", "day").agg(*newest.values())


def analyze_bars(current: DataFrame) -> DataFrame:
    """Adds ma_7, ma_30, volatility_30 and trend_30 to each current bar.

    All frames share one partitioning and ordering, so the plan holds one
    exchange on the ticker and one sort.
    """
    pos = Window.partitionBy(*SERIES).orderBy(*ORDER)
    return (
        current.withColumn("_pos", F.row_number().over(pos).cast("double"))
        .withColumn("ma_7", rolling_mean_col("close", 7, SERIES, ORDER))
        .withColumn("ma_30", rolling_mean_col("close", 30, SERIES, ORDER))
        .withColumn("volatility_30", rolling_std_col("close", 30, SERIES, ORDER))
        .withColumn("trend_30", rolling_slope_col("close", 30, SERIES, ORDER, "_pos"))
        .drop("_pos")
    )


def rolling_means(current: DataFrame) -> DataFrame:
    return current.select(
        "ticker",
        "day",
        "close",
        rolling_mean_col("close", 7, SERIES, ORDER).alias("ma_7"),
        rolling_mean_col("close", 30, SERIES, ORDER).alias("ma_30"),
    )


def rolling_volatility(current: DataFrame) -> DataFrame:
    return current.select(
        "ticker", "day", rolling_std_col("close", 30, SERIES, ORDER).alias("volatility_30")
    )


def rolling_trend(current: DataFrame) -> DataFrame:
    pos = Window.partitionBy(*SERIES).orderBy(*ORDER)
    return current.withColumn("_pos", F.row_number().over(pos).cast("double")).select(
        "ticker",
        "day",
        rolling_slope_col("close", 30, SERIES, ORDER, "_pos").alias("trend_30"),
    )


def indicators_on_date(current: DataFrame, on_date: str | dt.date) -> DataFrame:
    """Indicators over each ticker's whole history, then the rows of one day.

    The day filter stays above the windows (it is not on the partition key), so
    early rows still fill the frames.
    """
    day = _as_date(on_date)
    return (
        analyze_bars(current)
        .filter(F.col("day") == F.lit(day))
        .select("ticker", "day", "close", "ma_7", "ma_30", "volatility_30", "trend_30")
    )


def ticker_stats(bars: DataFrame) -> DataFrame:
    """Rows stored per ticker (repeats included) and its latest day."""
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("row_count"), F.max(day_of("date")).alias("latest_date")
    )


def retention_cutoff(bars: DataFrame, days: int = 31) -> DataFrame:
    """The latest day in the whole table and that day minus ``days``.

    One row; nulls when the table is empty.
    """
    latest = bars.agg(F.max(day_of("date")).alias("latest_date"))
    return latest.select("latest_date", F.date_sub("latest_date", days).alias("cutoff_date"))


def expired_predicate(cutoff_date: dt.date):
    """Rows whose day falls before the cutoff; the cutoff day itself stays."""
    return day_of("date") < F.lit(cutoff_date)


def lookup_price(current: DataFrame, requests: DataFrame) -> DataFrame:
    """For each requested (ticker, day): the current close, or null.

    Tickers compare exactly. The requests side is small compared to the bars,
    and both sides meet on the (ticker, day) key.
    """
    prices = current.select("ticker", "day", "close")
    return requests.select("ticker", "day").join(prices, ["ticker", "day"], "left")


def latest_bars(current: DataFrame, ticker: str | DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` bars of one ticker, rank 1 the newest.

    ``ticker`` is a name or a one-row DataFrame with a ``ticker`` column.
    """
    if isinstance(ticker, DataFrame):
        picked = current.join(ticker.select("ticker"), "ticker", "left_semi")
    else:
        picked = current.filter(F.col("ticker") == F.lit(ticker))
    top = picked.orderBy(F.col("day").desc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("day").desc())).cast("int")
    return top.select(rank.alias("rank"), "ticker", "day", "open", "close", "volume")


def busiest_ticker(current: DataFrame) -> DataFrame:
    """One row: the ticker with the most current bars, ties to the smallest name."""
    counts = current.groupBy("ticker").count()
    return counts.orderBy(F.col("count").desc(), F.col("ticker")).limit(1).select("ticker")


PROMPT_HEADER = "Which of these tickers would you recommend buying, holding, or selling?"


def indicator_line(df: DataFrame) -> DataFrame:
    """One text line per ticker with its four indicators, 4 decimals each."""
    line = F.concat(
        F.lit("Ticker: "),
        F.col("ticker"),
        F.lit(", 7-day avg: "),
        fixed_decimals("ma_7"),
        F.lit(", 30-day avg: "),
        fixed_decimals("ma_30"),
        F.lit(", 30-day volatility: "),
        fixed_decimals("volatility_30"),
        F.lit(", 30-day trend: "),
        fixed_decimals("trend_30"),
    )
    return df.select("ticker", line.alias("line"))


def indicator_prompts(indicators: DataFrame, tickers_per_prompt: int = 50) -> DataFrame:
    """Lines sorted by ticker, cut in order into prompts of bounded size.

    Lines are numbered in ranges of tickers, so no task sorts them all, and each
    prompt gathers at most ``tickers_per_prompt`` lines.
    """
    lines = number_rows(indicator_line(indicators), ["ticker"], "_seq")
    grouped = lines.withColumn(
        "prompt_no", (F.floor(F.col("_seq") / tickers_per_prompt) + 1).cast("int")
    )
    gathered = grouped.groupBy("prompt_no").agg(
        F.sort_array(F.collect_list(F.struct("_seq", "line"))).alias("_lines")
    )
    return gathered.select(
        "prompt_no",
        F.size("_lines").cast("int").alias("tickers"),
        F.concat(
            F.lit(PROMPT_HEADER + "\n"),
            F.array_join(F.transform("_lines", lambda s: s["line"]), "\n"),
        ).alias("prompt"),
    )


def bars_to_long(wide: DataFrame, tickers: list[str], date_col: str = "date") -> DataFrame:
    """Columns ``<T>_open``, ``<T>_close``, ``<T>_volume`` per ticker to long rows.

    A row appears where the ticker has any value that day. Volume is truncated
    toward zero; NaN and missing values become null. A frame may have thousands of
    tickers, so each kind of value is one SQL expression rather than a column object per ticker.
    """
    def values(kind: str) -> Column:
        names = (f"{t}_{kind}".replace("`", "``") for t in tickers)
        return F.expr(f"array({', '.join(f'CAST(`{name}` AS DOUBLE)' for name in names)})").alias(kind)

    def tidy(bar: Column) -> Column:
        open_, close, volume = (nan_to_null(bar[kind]) for kind in ("open", "close", "volume"))
        return F.struct(bar["ticker"].alias("ticker"), open_.alias("open"), close.alias("close"), volume.alias("volume"))

    def present(bar: Column) -> Column:
        return F.coalesce(bar["open"], bar["close"], bar["volume"]).isNotNull()

    names = F.from_json(F.lit(json.dumps(tickers)), "array<string>").alias("ticker")
    bars = F.transform(F.arrays_zip(names, *(values(kind) for kind in ("open", "close", "volume"))), tidy)
    # Absent bars go before the rows are made: a filter on the rows has Spark compare all columns of the frame with each other.
    return wide.select(F.date_format(F.col(date_col), "yyyy-MM-dd").alias("date"), F.inline(F.filter(bars, present))).select(
        "ticker", "date", "open", "close", F.col("volume").cast("long").alias("volume")
    )


def fetch_quality(fetched: DataFrame) -> DataFrame:
    """Per ticker: how clean its fetched bars are.

    raw_rows, repeated_rows (exact copies beyond the first), days,
    corrected_days (days fetched at more than one time), missing_close_days and
    missing_volume_days (in the current bar), timed_dates (date texts with a
    time of day). Two aggregates: per (ticker, day), bounded by one day's
    fetches, then per ticker; both combine map-side.
    """
    rows = clean_bars(fetched).withColumn("day", day_of("date"))
    copy = F.struct("date", "open", "close", "volume", "fetched_at")
    per_day = rows.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.size(F.collect_set(copy)).alias("distinct_rows"),
        F.count_distinct("fetched_at").alias("fetches"),
        F.count_if(F.length("date") > 10).alias("timed"),
        F.max_by("close", "fetched_at").alias("close"),
        F.max_by("volume", "fetched_at").alias("volume"),
    )
    return per_day.groupBy("ticker").agg(
        F.sum("n").cast("long").alias("raw_rows"),
        F.sum(F.col("n") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("fetches") > 1).alias("corrected_days"),
        F.count_if(F.col("close").isNull()).alias("missing_close_days"),
        F.count_if(F.col("volume").isNull()).alias("missing_volume_days"),
        F.sum("timed").cast("long").alias("timed_dates"),
    )
