"""Fetching daily bars from a market-data provider.

A provider turns a table of requests ``(ticker, start, end)`` into bars for
``[start, end)``. Requests are ordinary rows, so a fan-out over many tickers is
one Spark job: each request runs in some task, and a failing request yields a
failed status instead of stopping the others.

Fetched bars are written once before they are counted and upserted, so a
provider is called once per request (at least once: a retried task calls it
again).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import day_of, nan_to_null
from tidemark.operators.tables import stage
from tidemark.session import ship_library

FETCH_SCHEMA = (
    "ticker string, date string, open double, close double, volume bigint, "
    "fetched_at timestamp_ntz, error string"
)


def parse_tickers(text: str) -> list[str]:
    """Comma-separated tickers, trimmed, without empty entries or repeats."""
    seen: dict[str, None] = {}
    for part in text.split(","):
        t = part.strip()
        if t:
            seen.setdefault(t, None)
    return list(seen)


def ticker_requests(
    spark: SparkSession, tickers: list[str], start: dt.date, end: dt.date | None = None
) -> DataFrame:
    """One request row per ticker for days ``[start, end)``; ``end`` defaults to one day."""
    end = end or start + dt.timedelta(days=1)
    return spark.createDataFrame(
        [(t, start, end) for t in tickers], "ticker string, start date, end date"
    )


class PandasBarProvider:
    """A provider from a per-request function ``fetch_one(ticker, start, end)``.

    ``fetch_one`` returns a pandas frame with columns date, open, close and
    volume (no rows when there is no data) and may raise; it runs inside
    Python workers, ``partitions`` requests' worth at a time.
    """

    def __init__(self, fetch_one: Callable[[str, dt.date, dt.date], pd.DataFrame], partitions: int | None = None):
        self.fetch_one = fetch_one
        self.partitions = partitions

    def fetch(self, requests: DataFrame) -> DataFrame:
        fetch_one = self.fetch_one

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for ticker, start, end in zip(batch["ticker"], batch["start"], batch["end"]):
                    try:
                        now = pd.Timestamp.now(tz="UTC").tz_localize(None)
                        bars = fetch_one(ticker, start, end)
                        out = pd.DataFrame(
                            {
                                "ticker": ticker,
                                "date": bars["date"].astype(str),
                                "open": bars["open"].astype("float64"),
                                "close": bars["close"].astype("float64"),
                                "volume": pd.array(bars["volume"], dtype="Int64"),
                                "fetched_at": now,
                                "error": None,
                            }
                        )
                    except Exception as e:  # one request's failure is its status
                        out = pd.DataFrame(
                            {"ticker": [ticker], "date": [None], "open": [None], "close": [None],
                             "volume": pd.array([None], dtype="Int64"), "fetched_at": [None],
                             "error": [repr(e)]}
                        )
                    yield out

        ship_library(requests.sparkSession)
        spread = requests.repartition(self.partitions) if self.partitions else requests
        return spread.mapInPandas(run, FETCH_SCHEMA)


class TableBarProvider:
    """A provider answering from a table of bars (ticker, date, open, close, volume, fetched_at).

    Used where bars already sit in storage, and as a deterministic provider in
    tests. Each request is expanded to its days and joined on ticker and day, so
    no more rows are joined than there are bars to return.
    """

    def __init__(self, bars: DataFrame):
        self.bars = bars

    def fetch(self, requests: DataFrame) -> DataFrame:
        b = self.bars.withColumn("_day", day_of("date"))
        days = F.sequence("start", F.date_sub("end", 1))
        wanted = requests.filter(F.col("start") < F.col("end")).withColumn("_day", F.explode(days))
        joined = wanted.join(b, ["ticker", "_day"])
        return joined.select(
            "ticker", "date", "open", "close", "volume", "fetched_at",
            F.lit(None).cast("string").alias("error"),
        )


def fetch_bars(requests: DataFrame, provider) -> tuple[DataFrame, DataFrame]:
    """Fetches every request once; returns (bars, statuses).

    statuses: one row per requested ticker with rows_fetched and 'ok' when rows
    arrived, else 'failed'.
    """
    fetched = stage(provider.fetch(requests), "fetched-bars")
    bars = fetched.filter(F.col("error").isNull() & F.col("date").isNotNull()).drop("error")
    bars = bars.withColumn("open", nan_to_null("open")).withColumn("close", nan_to_null("close"))
    per_ticker = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows_fetched"))
    statuses = (
        requests.select("ticker")
        .distinct()
        .join(per_ticker, "ticker", "left")
        .select(
            "ticker",
            F.coalesce("rows_fetched", F.lit(0)).cast("long").alias("rows_fetched"),
        )
        .withColumn("status", F.when(F.col("rows_fetched") > 0, "ok").otherwise("failed"))
    )
    return bars, statuses


def fetch_summary(statuses: DataFrame) -> DataFrame:
    """Requested, succeeded and failed downloads of one run."""
    return statuses.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("status") == "ok").alias("succeeded"),
        F.count_if(F.col("status") != "ok").alias("failed"),
    )
