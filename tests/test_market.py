"""Fetching bars and reading paged APIs with deterministic stand-ins; the
tickers, pages and failures are made up for the test."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.jobs import bars as bar_jobs
from tidemark.jobs.common import fresh_namespace
from tidemark.sources import market


def fetch_one(ticker, start, end):
    """Two days of bars for known tickers; 'BAD' raises; 'NONE' has no data."""
    if ticker == "BAD":
        raise ConnectionError("provider unavailable")
    if ticker == "NONE":
        return pd.DataFrame({"date": [], "open": [], "close": [], "volume": []})
    days = [start + dt.timedelta(days=i) for i in range((end - start).days)]
    return pd.DataFrame({
        "date": [d.isoformat() for d in days],
        "open": [1.0] * len(days),
        "close": [float("nan") if ticker == "NAN" else 2.0] * len(days),
        "volume": [10.0] * len(days),
    })


def test_parse_tickers():
    assert market.parse_tickers(" AAPL, ,MSFT,AAPL,, nvda ") == ["AAPL", "MSFT", "nvda"]


def test_fan_out_isolates_failures_and_upserts(spark):
    table = f"{fresh_namespace(spark, 'market')}.bars"
    provider = market.PandasBarProvider(fetch_one, partitions=3)
    start, end = dt.date(2024, 12, 2), dt.date(2024, 12, 4)
    statuses, stats = bar_jobs.fan_out_load(spark, table, "AAA, BAD, NONE, NAN, AAA", start, end, provider)
    got = {r["ticker"]: (r["rows_fetched"], r["status"]) for r in statuses.collect()}
    assert got == {"AAA": (2, "ok"), "BAD": (0, "failed"), "NONE": (0, "failed"), "NAN": (2, "ok")}
    assert stats.inserted == 4
    rows = {(r["ticker"], r["date"]): r["close"] for r in spark.table(table).collect()}
    assert rows[("NAN", "2024-12-02")] is None and rows[("AAA", "2024-12-03")] == 2.0
    summary = market.fetch_summary(statuses).first()
    assert (summary["requested"], summary["succeeded"], summary["failed"]) == (4, 2, 2)


def test_lookup_or_fetch_fetches_only_misses(spark):
    table = f"{fresh_namespace(spark, 'market')}.bars"
    bar_jobs.ensure_bars_table(spark, table, spark.createDataFrame(
        [], "ticker string, date string, open double, close double, volume bigint, fetched_at timestamp_ntz").schema)
    stored = spark.createDataFrame(
        [("AAA", "2024-12-02", 1.0, 5.0, 1, dt.datetime(2024, 12, 3)),
         ("AAA", "2024-12-03", 1.0, None, 1, dt.datetime(2024, 12, 4))],
        "ticker string, date string, open double, close double, volume bigint, fetched_at timestamp_ntz",
    ).withColumn("month", F.substring("date", 1, 7))
    stored.write.insertInto(table)
    calls = spark.sparkContext.accumulator(0)

    def counting(ticker, start, end):
        calls.add(1)
        return fetch_one(ticker, start, end)

    requests = spark.createDataFrame(
        [("AAA", dt.date(2024, 12, 2)), ("AAA", dt.date(2024, 12, 3)), ("NONE", dt.date(2024, 12, 3))],
        "ticker string, day date",
    )
    out = {(r["ticker"], r["day"]): (r["close"], r["outcome"])
           for r in bar_jobs.lookup_or_fetch(spark, table, requests, market.PandasBarProvider(counting)).collect()}
    assert out == {
        ("AAA", dt.date(2024, 12, 2)): (5.0, "available"),
        ("AAA", dt.date(2024, 12, 3)): (2.0, "fetched"),
        ("NONE", dt.date(2024, 12, 3)): (None, "not_fetched"),
    }
    assert calls.value == 2


class Pages:
    """Three pages of made-up records for one endpoint, then a broken one."""

    def __call__(self, url):
        if "broken" in url:
            raise OSError("HTTP 500")
        page = int(url.rsplit("=", 1)[1]) if "page=" in url else 0
        items = [{"id": page * 100 + i, "body": f"r{i}"} for i in range(100 if page < 2 else 7)]
        nxt = f"https://api.invalid/items?page={page + 1}" if page < 2 else None
        return {"items": items, "next": nxt}


def test_daily_run_fetches_yesterday_and_trims(spark):
    table = f"{fresh_namespace(spark, 'market')}.bars"
    schema = "ticker string, date string, open double, close double, volume long, fetched_at timestamp_ntz"
    def bar(ticker, date, close, hour):
        return ticker, date, 1.0, close, 5, dt.datetime(2024, 6, 15, hour)
    stored = [bar("A", "2024-05-01", 1.0, 1), bar("A", "2024-06-14", 1.0, 1), bar("B", "2024-06-10", 1.0, 1)]
    offered = [bar("A", "2024-06-14", 2.0, 3), bar("A", "2024-06-13", 9.0, 3), bar("A", "2024-06-15", 9.0, 3)]
    bar_jobs.load_bars(spark, table, spark.createDataFrame(stored, schema))
    provider = market.TableBarProvider(spark.createDataFrame(offered, schema))
    tickers = spark.createDataFrame([("A",), ("B",), ("A",), (None,)], "ticker string")
    for _ in range(2):
        statuses = bar_jobs.daily_run(spark, table, tickers, provider, dt.date(2024, 6, 15), days=31)
        assert sorted((r.ticker, r.status) for r in statuses.collect()) == [("A", "ok"), ("B", "failed")]
        rows = spark.table(table).select("ticker", "date", "close").collect()
        assert sorted(map(tuple, rows)) == [("A", "2024-06-14", 2.0), ("B", "2024-06-10", 1.0)]
