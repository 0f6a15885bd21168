"""Plan shapes that matter at scale, read from the physical plan text."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.jobs import bars as bar_jobs
from tidemark.jobs import warehouse as wh_jobs
from tidemark.jobs.common import fresh_namespace
from tidemark.plans import bars


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_stay_in_the_jvm_and_window_by_ticker(spark, small_dir):
    text = plan(bar_jobs.ticker_indicators_on_date(spark, small_dir))
    assert "Python" not in text and "ArrowEval" not in text
    assert "hashpartitioning(ticker" in text
    assert "RoundRobinPartitioning" not in text and "SinglePartition" not in text


def test_ticker_filter_reaches_the_scan(spark, small_dir):
    current = bar_jobs.current_bars(spark, small_dir)
    text = plan(bars.latest_bars(current, "ACQM", 10))
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,ACQM)]" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan(wh_jobs.review_nps(spark, small_dir))
    assert "ReadSchema: struct<review_score:int,review_creation_date:timestamp_ntz>" in text


def test_fact_joins_share_the_order_key(spark, small_dir):
    fact = wh_jobs.Models(spark, small_dir).fact_order_items
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(fact)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("order_id" in line for line in exchanges)


def test_partitioned_bars_prune_months(spark, small_dir):
    table = f"{fresh_namespace(spark, 'market')}.bars"
    bar_jobs.load_bars(spark, table, spark.read.parquet(os.path.join(small_dir, "price_bars.parquet")))
    text = plan(spark.table(table).filter(F.col("month") == "2024-06"))
    assert "PartitionFilters: [isnotnull(month" in text


def test_upsert_reads_only_touched_partitions(spark, small_dir):
    from tidemark.operators import tables

    table = f"{fresh_namespace(spark, 'market')}.bars"
    raw = spark.read.parquet(os.path.join(small_dir, "price_bars.parquet"))
    bar_jobs.load_bars(spark, table, raw)
    batch = bars.with_month(raw.filter(F.col("date").startswith("2024-12")).select(*bars.BARS_SCHEMA.fieldNames()))
    target, touched = tables._touched(spark, table, batch)
    assert "PartitionFilters: [isnotnull(month" in plan(target) and "(month" in plan(target).split("PartitionFilters")[1]
    assert [r["month"] for r in touched.collect()] == ["2024-12"]
