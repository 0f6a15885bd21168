"""Type-2 history: incremental runs against the one-pass backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import ntz
from tidemark.jobs.common import fresh_namespace
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.snapshot import HistoryStats, continue_history, empty_history, scd2_backfill, scd2_run, store_history

T = [dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1), dt.datetime(2020, 4, 1)]
SCHEMA = "id string, city string, zip int, other string, at timestamp_ntz"
EXTRACTS = [
    ("new", "Rio", 1, "u", T[0]),
    ("same", "Sao", 2, "u", T[0]),
    ("same", "Sao", 2, "changed-untracked", T[1]),
    ("moves", "A", 3, "u", T[0]),
    ("moves", "B", 3, "u", T[1]),
    ("moves", "A", 3, "u", T[2]),  # changes back
    ("nulls", None, None, "u", T[0]),
    ("nulls", None, None, "u", T[1]),
    ("nulls", "C", None, "u", T[3]),
    ("gone", "D", 4, "u", T[0]),
    ("late", "E", 5, "u", T[2]),
    ("late", "E", 5, "u", T[2]),  # exact repeat
]


def current_at(df, t):
    seen = df.filter(F.col("at") <= ntz(t))
    return latest_per_key(seen, ["id"], ["at"]).select("id", "city", "zip", "other")


def versions(df):
    return sorted(
        tuple(repr(v) for v in (r["id"], r["city"], r["zip"], r["valid_from"], r["valid_to"]))
        for r in df.collect()
    )


def test_runs_match_backfill_and_reruns_change_nothing(spark):
    df = spark.createDataFrame(EXTRACTS, SCHEMA)
    history = empty_history(df.select("id", "city", "zip", "other"))
    for t in T:
        history = scd2_run(history, current_at(df, t), ["id"], ["city", "zip"], t)
        history = spark.createDataFrame(history.collect(), history.schema)
    once = versions(history)
    rerun = scd2_run(history, current_at(df, T[-1]), ["id"], ["city", "zip"], T[-1])
    assert versions(rerun) == once
    backfill = scd2_backfill(df, ["id"], ["city", "zip"], "at", ["id", "city", "zip", "other"])
    assert versions(backfill) == once
    assert backfill.select("scd_id").distinct().count() == backfill.count()


def test_history_shape(spark):
    df = spark.createDataFrame(EXTRACTS, SCHEMA)
    h = scd2_backfill(df, ["id"], ["city", "zip"], "at", ["id", "city", "zip", "other"])
    got = {}
    for r in h.collect():
        got.setdefault(r["id"], []).append(r)
    assert len(got["same"]) == 1 and len(got["gone"]) == 1 and got["gone"][0]["valid_to"] is None
    assert [r["city"] for r in sorted(got["moves"], key=lambda r: r["valid_from"])] == ["A", "B", "A"]
    assert len(got["nulls"]) == 2
    for rs in got.values():
        rs = sorted(rs, key=lambda r: r["valid_from"])
        assert sum(r["valid_to"] is None for r in rs) == 1
        for a, b in zip(rs, rs[1:]):
            assert a["valid_to"] == b["valid_from"]


def test_history_moves_each_extract_once(spark):
    df = spark.createDataFrame(EXTRACTS, SCHEMA)
    plan = scd2_backfill(df, ["id"], ["city", "zip"], "at", ["id", "city", "zip", "other"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(id") == plan.count("Exchange ") == 1


def test_continued_history_equals_one_built_in_one_go(spark):
    # Made-up extracts without an id form a history of their own; every extract comes twice.
    extracts = [*EXTRACTS, (None, "F", 6, "u", T[0]), (None, "G", 6, "u", T[3])] * 2
    df = spark.createDataFrame(extracts, SCHEMA)
    how = ["id"], ["city", "zip"], "at"
    data = ["id", "city", "zip", "other"]
    table = f"{fresh_namespace(spark, 'histories')}.places"
    store_history(spark, table, scd2_backfill(df.where(F.col("at") <= ntz(T[1])), *how, data))
    whole = scd2_backfill(df, *how, data)
    stats = continue_history(spark, table, df, *how)
    assert stats == HistoryStats(opened=4, closed=3)
    assert versions(spark.table(table)) == versions(whole)
    assert continue_history(spark, table, df, *how) == HistoryStats(0, 0)
    assert versions(spark.table(table)) == versions(whole)
