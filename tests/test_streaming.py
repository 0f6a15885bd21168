"""Incremental ingestion: arrival order, replays and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.jobs.common import fresh_namespace
from tidemark.operators import tables
from tidemark.session import run_dir
from tidemark.streaming import ingest

SCHEMA = "id bigint, body string, updated_at timestamp_ntz"
T0 = dt.datetime(2024, 1, 1)


def land(spark, source, rows, day):
    spark.createDataFrame(rows, SCHEMA).withColumn("day", F.lit(day)).write.mode("append").partitionBy("day").parquet(source)


def test_latest_version_wins_across_restarts_and_replays(spark):
    source, ckpt = run_dir(spark, "land"), run_dir(spark, "ckpt")
    table = f"{fresh_namespace(spark, 's')}.records"
    tables.ensure_table(spark, table, spark.createDataFrame([], SCHEMA).schema)
    schema = spark.createDataFrame([], SCHEMA).schema.add("day", "string")
    newer = [(1, "edited", T0 + dt.timedelta(days=2)), (2, "b", T0)]
    older = [(1, "original", T0)]
    land(spark, source, newer, "d2")
    ingest.ingest_latest(spark, source, schema, table, ["id"], "updated_at", ckpt, prepare=lambda d: d.drop("day"))
    land(spark, source, older, "d1")
    land(spark, source, newer, "d2")  # the same records delivered again as a new file
    ingest.ingest_latest(spark, source, schema, table, ["id"], "updated_at", ckpt, prepare=lambda d: d.drop("day"),
                         max_files_per_trigger=1)
    got = sorted((r["id"], r["body"]) for r in spark.table(table).collect())
    assert got == [(1, "edited"), (2, "b")]


def test_running_nps_counts_late_reviews_in_their_month(spark):
    schema = "review_id string, order_id string, review_score int, review_comment_title string, " \
             "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"
    source, ckpt = run_dir(spark, "reviews"), run_dir(spark, "ckpt")
    table = f"{fresh_namespace(spark, 's')}.nps"
    first = [("r1", "o1", 5, None, None, dt.datetime(2018, 1, 5), dt.datetime(2018, 1, 6))]
    late = [("r2", "o2", 1, None, None, dt.datetime(2018, 1, 20), dt.datetime(2018, 3, 1)),
            ("r3", "o3", 4, None, None, dt.datetime(2018, 2, 2), None)]
    src_schema = spark.createDataFrame([], schema).schema.add("day", "string")
    spark.createDataFrame(first, schema).withColumn("day", F.lit("a")).write.mode("append").partitionBy("day").parquet(source)
    ingest.running_review_nps(spark, source, src_schema, table, ckpt)
    assert [tuple(r) for r in spark.table(table).collect()] == [("2018-01", 1, 1, 0, 100.0)]
    spark.createDataFrame(late, schema).withColumn("day", F.lit("b")).write.mode("append").partitionBy("day").parquet(source)
    ingest.running_review_nps(spark, source, src_schema, table, ckpt)
    got = sorted(tuple(r) for r in spark.table(table).collect())
    assert got == [("2018-01", 2, 1, 1, 0.0), ("2018-02", 1, 0, 0, 0.0)]
