"""Row numbers over whole tables, and the paths they and other staged tables are written to."""

from __future__ import annotations

from tidemark.operators.numbering import number_rows
from tidemark.session import arrow_uri


def test_rows_are_numbered_over_many_ranges(spark):
    words = [f"{(k * 7919) % 5003:05d}" for k in range(5003)] + [None]
    df = spark.createDataFrame([(w, w, w) for w in words], "word string, part string, place string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = number_rows(df, ["word"], "n").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.word for r in sorted(rows, key=lambda r: r.n)] == [None, *sorted(words[:-1])]
    assert sorted(r.n for r in rows) == list(range(len(words)))
    assert all(r.part == r.word == r.place for r in rows)


def test_equal_keys_get_different_numbers_and_an_empty_table_none(spark):
    df = spark.createDataFrame([("a",)] * 50 + [("b",)], "word string")
    assert sorted((r.n, r.word) for r in number_rows(df, ["word"], "n").collect()) == [*((k, "a") for k in range(50)), (50, "b")]
    assert number_rows(df.where("false"), ["word"]).collect() == []


def test_hadoop_schemes_for_s3_are_renamed():
    assert arrow_uri("s3a://bucket/key") == "s3://bucket/key"
    assert arrow_uri("hdfs://host/key") == "hdfs://host/key" and arrow_uri("/a/s3a") == "/a/s3a"
