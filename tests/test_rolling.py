"""Rolling indicators on hand-built series."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.plans import bars

START = dt.date(2024, 1, 1)


def series(spark, closes, ticker="T", shuffle=False):
    rows = [(ticker, START + dt.timedelta(days=i), None, c, 1) for i, c in enumerate(closes)]
    if shuffle:
        random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "ticker string, day date, open double, close double, volume bigint")


def last_row(df):
    return df.orderBy(F.col("day").desc()).first()


def test_closes_one_to_thirty(spark):
    out = last_row(bars.analyze_bars(series(spark, [float(i) for i in range(1, 31)], shuffle=True)))
    assert out["ma_7"] == pytest.approx(27.0)
    assert out["ma_30"] == pytest.approx(15.5)
    assert out["volatility_30"] == pytest.approx(math.sqrt(77.5))
    assert out["trend_30"] == pytest.approx(1.0)


@pytest.mark.parametrize("n", [6, 7, 29, 30, 31])
def test_frames_fill_only_when_full(spark, n):
    out = bars.analyze_bars(series(spark, [float(i) for i in range(n)])).orderBy("day").collect()
    assert [r["ma_7"] is not None for r in out] == [i >= 6 for i in range(n)]
    assert [r["ma_30"] is not None for r in out] == [i >= 29 for i in range(n)]
    assert [r["trend_30"] is not None for r in out] == [i >= 29 for i in range(n)]
    assert [r["volatility_30"] is not None for r in out] == [i >= 29 for i in range(n)]


def test_null_close_blocks_its_frames(spark):
    closes = [float(i) for i in range(1, 43)]
    closes[34] = None
    out = bars.analyze_bars(series(spark, closes)).orderBy("day").collect()
    assert out[33]["ma_30"] is not None and out[33]["ma_7"] is not None
    assert all(out[i]["ma_7"] is None for i in range(34, 41))
    assert out[41]["ma_7"] == pytest.approx(sum(closes[35:42]) / 7)
    assert all(out[i]["ma_30"] is None for i in range(34, 42))


def test_frames_count_rows_not_days(spark):
    rows = [("T", START + dt.timedelta(days=3 * i), None, float(i + 1), 1) for i in range(7)]
    df = spark.createDataFrame(rows, "ticker string, day date, open double, close double, volume bigint")
    assert last_row(bars.analyze_bars(df))["ma_7"] == pytest.approx(4.0)


def test_series_do_not_mix(spark):
    a = series(spark, [1.0] * 7, "A")
    b = series(spark, [100.0] * 3, "B")
    out = {r["ticker"]: r for r in bars.analyze_bars(a.unionByName(b)).filter(F.col("day") == START + dt.timedelta(days=6)).collect()}
    assert out["A"]["ma_7"] == pytest.approx(1.0)
    assert "B" not in out


def test_current_bars_latest_fetch_wins_and_nan_is_null(spark):
    t0 = dt.datetime(2024, 1, 2, 9)
    rows = [
        ("T", "2024-01-01", 1.0, 10.0, 5, t0),
        ("T", "2024-01-01", 1.0, 10.0, 5, t0),  # exact repeat
        ("T", "2024-01-01 00:00:00", float("nan"), 11.0, None, t0 + dt.timedelta(hours=1)),  # correction
        ("T", "2024-01-02", 2.0, float("nan"), 7, t0),
    ]
    raw = spark.createDataFrame(rows, "ticker string, date string, open double, close double, volume bigint, fetched_at timestamp_ntz")
    got = {r["day"]: r for r in bars.current_bars(raw).collect()}
    assert got[dt.date(2024, 1, 1)]["close"] == 11.0
    assert got[dt.date(2024, 1, 1)]["open"] is None
    assert got[dt.date(2024, 1, 1)]["volume"] is None
    assert got[dt.date(2024, 1, 2)]["close"] is None
    assert len(got) == 2


def test_indicators_on_date_use_full_history(spark):
    df = series(spark, [float(i) for i in range(1, 41)])
    out = bars.indicators_on_date(df, START + dt.timedelta(days=39)).collect()
    assert len(out) == 1 and out[0]["ma_30"] == pytest.approx(sum(range(11, 41)) / 30)
    assert bars.indicators_on_date(df, "2030-01-01 10:00:00").count() == 0


def test_retention_cutoff_and_trim_edges(spark):
    rows = [("T", "2025-04-16"), ("T", "2025-04-09 10:00:00"), ("T", "2025-04-08"), ("T", None)]
    df = spark.createDataFrame(rows, "ticker string, date string")
    cut = bars.retention_cutoff(df, 7).first()
    assert cut["latest_date"] == dt.date(2025, 4, 16) and cut["cutoff_date"] == dt.date(2025, 4, 9)
    kept = df.filter(~F.coalesce(bars.expired_predicate(cut["cutoff_date"]), F.lit(False)))
    assert sorted(r["date"] or "" for r in kept.collect()) == ["", "2025-04-09 10:00:00", "2025-04-16"]
    empty = spark.createDataFrame([], "ticker string, date string")
    assert bars.retention_cutoff(empty, 7).collect()[0]["cutoff_date"] is None


def test_indicator_prompt_format(spark):
    df = spark.createDataFrame(
        [("B", 1.23455, None, -0.5, 2.0), ("A", 1.0, 2.0, 3.0, -0.00004)],
        "ticker string, ma_7 double, ma_30 double, volatility_30 double, trend_30 double",
    )
    out = bars.indicator_prompts(df, 1).orderBy("prompt_no").collect()
    assert [r["tickers"] for r in out] == [1, 1]
    assert out[0]["prompt"].endswith("Ticker: A, 7-day avg: 1.0000, 30-day avg: 2.0000, 30-day volatility: 3.0000, 30-day trend: -0.0000")
    assert out[1]["prompt"].split("\n")[1] == "Ticker: B, 7-day avg: 1.2346, 30-day avg: None, 30-day volatility: -0.5000, 30-day trend: 2.0000"


def test_bars_to_long_truncates_volume(spark):
    wide = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 1.0, 2.0, 10.9, None, None, None), (dt.date(2024, 1, 3), None, None, None, 5.0, float("nan"), -3.7)],
        "date date, A_open double, A_close double, A_volume double, B_open double, B_close double, B_volume double",
    )
    got = sorted(tuple(r) for r in bars.bars_to_long(wide, ["A", "B"]).collect())
    assert got == [("A", "2024-01-02", 1.0, 2.0, 10), ("B", "2024-01-03", 5.0, None, -3)]


def test_bars_to_long_takes_many_tickers(spark):
    tickers = ["BRK.B", "O'N`L\\", *(f"T{k}" for k in range(400))]
    names = [f"{t}_{kind}".replace("`", "``") for t in tickers for kind in ("open", "close", "volume")]
    values = ", ".join(f"{float(k)}D `{name}`" if k % 6 < 3 else f"double('nan') `{name}`" for k, name in enumerate(names))
    long = bars.bars_to_long(spark.sql(f"select date'2024-01-02' as date, {values}"), tickers)
    assert sorted(map(tuple, long.collect())) == sorted(
        (t, "2024-01-02", 3.0 * k, 3.0 * k + 1, 3 * k + 2) for k, t in enumerate(tickers) if k % 2 == 0)
    # With a filter on the rows, planning time grows with the square of the number of columns.
    assert "Filter" not in long._jdf.queryExecution().optimizedPlan().toString().replace("filter(", "")
