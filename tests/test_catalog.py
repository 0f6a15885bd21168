"""Reports on catalog tables."""

from __future__ import annotations

from tidemark.operators.tables import ensure_namespace
from tidemark.session import fresh_name, run_dir
from tidemark.sources.catalog import schema_report


def test_schema_report_counts_nulls_and_goes_on_after_an_unreadable_table(spark, caplog):
    ns = fresh_name("reported")
    ensure_namespace(spark, ns, run_dir(spark, ns))
    rows = [(1, None, float("nan"), (None, 1)), (None, "", None, None), (1, None, 2.0, ("a", None))]
    spark.createDataFrame(rows, "`a.b` int, text string, x double, s struct<login:string,id:bigint>").write.saveAsTable(f"{ns}.odd")
    spark.createDataFrame([], "d decimal(10,2), t timestamp_ntz").write.saveAsTable(f"{ns}.none")
    broken = run_dir(spark, "broken")
    spark.createDataFrame([("no Parquet",)], "x string").write.text(broken)
    spark.sql(f"CREATE TABLE {ns}.broken (x INT) USING parquet LOCATION '{broken}'")
    with caplog.at_level("INFO", logger="tidemark"):
        got = schema_report(spark, [(ns, t) for t in ("odd", "none", "broken", "absent")]).collect()
    assert [tuple(r)[1:] for r in got] == [
        ("none", 1, "d", "decimal(10,2)", 0, 0), ("none", 2, "t", "timestamp_ntz", 0, 0),
        ("odd", 1, "a.b", "int", 3, 1), ("odd", 2, "text", "string", 3, 2), ("odd", 3, "x", "double", 3, 1),
        ("odd", 4, "s", "struct<login:string,id:bigint>", 3, 1),
    ]
    assert f"{ns}.broken" in caplog.text and f"{ns}.absent" in caplog.text
