"""Table writes: idempotence, key rules, partitions, statistics."""

from __future__ import annotations

import datetime as dt
import logging
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import bars as bar_jobs
from tidemark.jobs import threads as thread_jobs
from tidemark.jobs.common import fresh_namespace
from tidemark.operators import tables

SCHEMA = "k string, v int, note string"


def make_table(spark, rows, partition_by=()):
    name = f"{fresh_namespace(spark, 't')}.target"
    df = spark.createDataFrame(rows, SCHEMA)
    tables.ensure_table(spark, name, df.schema, partition_by=partition_by)
    if rows:
        tables.append(spark, name, df)
    return name


def rows(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def test_ensure_table_keeps_existing_rows(spark):
    name = make_table(spark, [("a", 1, "x")])
    assert tables.ensure_table(spark, name, spark.table(name).schema) is False
    assert rows(spark, name) == [("a", 1, "x")]


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    name = make_table(spark, [("a", 1, "x"), ("b", 2, None)])
    batch = spark.createDataFrame([("a", 9, "y"), ("c", 3, None), ("c", 3, None), ("b", 2, None)], SCHEMA)
    stats = tables.upsert(spark, name, batch, ["k"])
    assert stats == tables.LoadStats(processed=3, inserted=1, updated=1, unchanged=1)
    assert rows(spark, name) == [("a", 9, "y"), ("b", 2, None), ("c", 3, None)]
    again = tables.upsert(spark, name, batch, ["k"])
    assert again.updated == 0 and again.inserted == 0
    assert rows(spark, name) == [("a", 9, "y"), ("b", 2, None), ("c", 3, None)]


def test_upsert_change_to_and_from_null_is_an_update(spark):
    name = make_table(spark, [("a", 1, "x"), ("b", 2, None)])
    batch = spark.createDataFrame([("a", 1, None), ("b", 2, "now")], SCHEMA)
    assert tables.upsert(spark, name, batch, ["k"]).updated == 2


def test_upsert_rejects_conflicting_and_null_keys(spark):
    name = make_table(spark, [("a", 1, "x")])
    with pytest.raises(ValueError):
        tables.upsert(spark, name, spark.createDataFrame([("a", 1, "x"), ("a", 2, "x")], SCHEMA), ["k"])
    with pytest.raises(ValueError):
        tables.upsert(spark, name, spark.createDataFrame([(None, 1, "x")], SCHEMA), ["k"])
    with pytest.raises(ValueError):
        tables.upsert(spark, name, spark.createDataFrame([("a", 1, "x")], SCHEMA), [])
    assert rows(spark, name) == [("a", 1, "x")]


def test_upsert_into_empty_and_with_empty_batch(spark):
    name = make_table(spark, [])
    tables.upsert(spark, name, spark.createDataFrame([("a", 1, "x")], SCHEMA), ["k"])
    tables.upsert(spark, name, spark.createDataFrame([], SCHEMA), ["k"])
    assert rows(spark, name) == [("a", 1, "x")]


def test_merge_replaces_key_groups(spark):
    name = make_table(spark, [("a", 1, "x"), ("a", 2, "x"), ("b", 3, "x")])
    batch = spark.createDataFrame([("a", 7, "n"), ("a", 7, "n"), ("c", 8, "n")], SCHEMA)
    tables.merge(spark, name, batch, ["k"])
    tables.merge(spark, name, batch, ["k"])
    assert rows(spark, name) == [("a", 7, "n"), ("a", 7, "n"), ("b", 3, "x"), ("c", 8, "n")]
    with pytest.raises(ValueError):
        tables.merge(spark, name, batch, [])


def test_replace_strategies_agree(spark):
    batch = spark.createDataFrame([("z", 1, None), ("z", 1, None)], SCHEMA)
    for strategy in ("truncate-and-insert", "insert-from-staging"):
        name = make_table(spark, [("a", 1, "x")])
        tables.replace(spark, name, batch, strategy)
        assert rows(spark, name) == [("z", 1, None), ("z", 1, None)]
        tables.replace(spark, name, batch.limit(0), strategy)
        assert rows(spark, name) == []


def test_delete_keeps_null_predicate_rows(spark):
    name = make_table(spark, [("a", 1, "x"), ("b", None, "x"), ("c", 5, "x")])
    tables.delete_where(spark, name, F.col("v") < 3)
    tables.delete_where(spark, name, "v < 3")
    assert rows(spark, name) == [("b", None, "x"), ("c", 5, "x")]


def test_partitioned_writes_touch_only_their_partitions(spark):
    name = make_table(spark, [("a", 1, "p"), ("b", 2, "q"), ("c", 3, "r")], partition_by=["note"])
    tables.upsert(spark, name, spark.createDataFrame([("a", 9, "p"), ("d", 4, "p")], SCHEMA), ["k", "note"])
    assert sorted(tuple(r) for r in spark.table(name).select("k", "v", "note").collect()) == [
        ("a", 9, "p"), ("b", 2, "q"), ("c", 3, "r"), ("d", 4, "p")]
    tables.delete_where(spark, name, "note = 'q' OR k = 'a'")
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    assert parts == ["note=p", "note=r"]


def test_append_new_columns_reads_null_for_old_rows(spark):
    name = make_table(spark, [("a", 1, "x")])
    batch = spark.createDataFrame([("b", 2, "y", 10)], SCHEMA + ", extra bigint")
    assert tables.append_new_columns(spark, name, batch) == ["extra"]
    tables.upsert(spark, name, batch, ["k"])
    assert rows(spark, name) == [("a", 1, "x", None), ("b", 2, "y", 10)]


def test_merge_latest_is_order_independent(spark):
    schema = "k string, v int, ts int"
    name = f"{fresh_namespace(spark, 't')}.latest"
    tables.ensure_table(spark, name, spark.createDataFrame([], schema).schema)
    newer = spark.createDataFrame([("a", 2, 20), ("b", 1, 10)], schema)
    older = spark.createDataFrame([("a", 1, 10), ("a", 1, 10)], schema)
    tables.merge_latest(spark, name, newer, ["k"], "ts")
    tables.merge_latest(spark, name, older, ["k"], "ts")
    tables.merge_latest(spark, name, newer, ["k"], "ts")
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("a", 2, 20), ("b", 1, 10)]


def test_drop_partitions_and_scoped_delete(spark):
    name = make_table(spark, [("a", 1, "2024-01"), ("b", 2, "2024-02"), ("c", 3, "2024-03"), ("d", 4, None)],
                      partition_by=["note"])
    assert tables.drop_partitions(spark, name, F.col("note") < "2024-02") == 1
    tables.delete_where(spark, name, F.col("v") < 3, scope=F.col("note") == "2024-02")
    assert rows(spark, name) == [("c", 3, "2024-03"), ("d", 4, None)]
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    assert parts == ["note=2024-03", "note=__HIVE_DEFAULT_PARTITION__"]
    tables.delete_where(spark, name, "v > 100")
    assert len(rows(spark, name)) == 2


def test_merge_rejects_null_keys(spark):
    name = f"{fresh_namespace(spark, 'merge')}.t"
    rows = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    tables.ensure_table(spark, name, rows.schema)
    with pytest.raises(ValueError, match="null"):
        tables.merge(spark, name, rows, ["k"])
    assert spark.table(name).count() == 0


def test_jobs_report_what_they_did(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, logger="tidemark"):
        bar_jobs.bars_retention_trim(spark, small_dir)
        bar_jobs.daily_bars_load(spark, small_dir)
        thread_jobs.thread_store_upsert(spark, small_dir)
    text = "\n".join(caplog.messages)
    for part in ("trim_retention: table=", " before=", "load_bars: table=", "inserted=", "store_threads: table="):
        assert part in text


def test_bars_of_one_fetch_that_differ_are_rejected(spark):
    row = ("A", "2024-01-02", 1.0, 2.0, 3, dt.datetime(2024, 1, 3))
    fetched = spark.createDataFrame([row, (*row[:3], 9.0, *row[4:])], "ticker string, date string, open double, close double, volume long, fetched_at timestamp_ntz")
    table = f"{fresh_namespace(spark, 'market')}.bars"
    with pytest.raises(ValueError, match="different rows"):
        bar_jobs.load_bars(spark, table, fetched)
    assert spark.table(table).isEmpty()


def test_changed_partitions_are_written_once(spark, monkeypatch):
    name = make_table(spark, [("a", 1, "p"), ("b", 2, "p"), (None, 5, "q"), ("c", 3, "q")], partition_by=["note"])
    staged, stage = [], tables.stage
    monkeypatch.setattr(tables, "stage", lambda df, label="stage": staged.append(label) or stage(df, label))
    # Some stored rows stay, one of them without a key; then the batch has every row of its partition.
    tables.upsert(spark, name, spark.createDataFrame([("a", 9, "p"), ("c", 4, "q"), ("d", 6, "q")], SCHEMA), ["k"])
    assert Counter(map(tuple, spark.table(name).collect())) == Counter(
        [("a", 9, "p"), ("b", 2, "p"), (None, 5, "q"), ("c", 4, "q"), ("d", 6, "q")])
    tables.upsert(spark, name, spark.createDataFrame([("a", 8, "p"), ("b", 2, "p")], SCHEMA), ["k"])
    tables.merge(spark, name, spark.createDataFrame([("b", 7, "p"), ("b", 7, "p")], SCHEMA), ["k"])
    assert Counter(map(tuple, spark.table(name).collect())) == Counter(
        [("a", 8, "p"), ("b", 7, "p"), ("b", 7, "p"), (None, 5, "q"), ("c", 4, "q"), ("d", 6, "q")])
    assert staged == ["upsert-batch", "upsert-batch", "merge-batch"]


def test_merge_latest_reads_stored_rows_once(spark, monkeypatch):
    schema = "k string, v int, ts int, part int"
    name = f"{fresh_namespace(spark, 't')}.latest"
    tables.ensure_table(spark, name, spark.createDataFrame([], schema).schema, partition_by=["part"])
    tables.append(spark, name, spark.createDataFrame(
        [("old", 1, 10, 0), ("new", 1, 30, 0), ("none", 1, None, 0), ("same", 1, 20, 1), ("alone", 1, 5, 1), (None, 1, 1, 1)], schema))
    plans, swap = [], tables._swap_in
    monkeypatch.setattr(tables, "_swap_in", lambda s, n, rows, *more: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()) or swap(s, n, rows, *more))
    batch = [("old", 2, 20, 0), ("old", 0, 15, 0), ("new", 2, 20, 0), ("none", 2, 20, 0), ("same", 1, 20, 1), ("fresh", 2, None, 1)]
    for _ in range(2):
        tables.merge_latest(spark, name, spark.createDataFrame(batch, schema), ["k"], "ts")
        assert Counter(map(tuple, spark.table(name).collect())) == Counter([
            ("old", 2, 20, 0), ("new", 1, 30, 0), ("none", 2, 20, 0), ("same", 1, 20, 1), ("alone", 1, 5, 1), (None, 1, 1, 1),
            ("fresh", 2, None, 1)])
    # Whole rows come from one scan of the table and one of the batch; the other two read keys and versions.
    assert plans[0].count("ReadSchema: struct<k:string,v:int,ts:int") == plans[0].count("ReadSchema: struct<k:string,ts:int") == 2
