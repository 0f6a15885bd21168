"""Approximate aggregates stay within their stated errors on skewed data."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import approx


def test_distinct_within_ten_percent(spark):
    df = spark.range(200_000).select((F.col("id") % 3).alias("g"), (F.col("id") % 50_000).alias("v"))
    for r in approx.distinct_per_group(df, "g", "v", "n").collect():
        true = df.filter(F.col("g") == r["g"]).select("v").distinct().count()
        assert abs(r["n"] - true) <= 0.1 * true


def test_quantiles_within_one_percent_rank(spark):
    df = spark.range(100_000).select(F.lit("m").alias("g"), (F.col("id") * 7 % 1000).alias("v"))
    r = approx.quantiles_per_group(df, "g", "v", {"p50": 0.5, "p90": 0.9}, "n").first()
    values = sorted(x["v"] for x in df.select("v").collect())
    for name, q in (("p50", 0.5), ("p90", 0.9)):
        below = sum(1 for x in values if x <= r[name]) / len(values)
        assert abs(below - q) <= 0.011
    assert r["n"] == 100_000


def test_heavy_hitters_with_one_hot_key(spark):
    hot = spark.range(40_000).select(F.lit("hot").alias("k"))
    rest = spark.range(60_000).select((F.col("id") % 1000).cast("string").alias("k"))
    nulls = spark.range(5_000).select(F.lit(None).cast("string").alias("k"))
    got = {r["k"]: r["n"] for r in approx.heavy_hitters(hot.unionByName(rest).unionByName(nulls), "k", 0.01, "n").collect()}
    assert got == {"hot": 40_000.0}
