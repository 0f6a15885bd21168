"""File readers and writers on small files written by the tests."""

from __future__ import annotations

import json
import os
import zipfile

import duckdb
import pytest

from tidemark.jobs.common import fresh_namespace
from tidemark.session import run_dir
from tidemark.sources import archives, catalog


def local(spark, label):
    path = run_dir(spark, label)
    path = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(path, exist_ok=True)
    return path


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_zipped_csv_members_and_errors(spark):
    d = local(spark, "zips")
    good = os.path.join(d, "good.zip")
    _zip(good, {"a/x.csv": 'h1,h2\n1,"two, with comma"\n3,4\n', "deep/er/y.csv": "h\n1\n", "README.txt": "no"})
    rows = archives.seed_rows(archives.read_zipped_csv(spark, [good]))
    assert sorted(tuple(r) for r in rows.collect()) == [("x", 1, 2), ("x", 2, 2), ("y", 1, 1)]
    tables = archives.seed_tables(archives.read_zipped_csv(spark, [good]))
    assert sorted(tuple(r) for r in tables["x"].collect()) == [("1", "two, with comma"), ("3", "4")]
    bad = os.path.join(d, "bad.zip")
    with open(bad, "wb") as f:
        f.write(b"not a zip")  # a corrupt archive made up for the test
    empty = os.path.join(d, "empty.zip")
    _zip(empty, {"README.txt": "none"})
    twice = os.path.join(d, "twice.zip")
    _zip(twice, {"a/x.csv": "h\n1\n", "b/x.csv": "h\n2\n"})
    for path in (bad, empty, twice):
        with pytest.raises(Exception):
            archives.read_zipped_csv(spark, [path]).count()


def test_replace_seeds_drops_tables_of_absent_seeds(spark):
    d = local(spark, "seedsets")
    both, one = os.path.join(d, "both.zip"), os.path.join(d, "one.zip")
    _zip(both, {"x.csv": "a\n1\n", "y.csv": "a\n2\n"})
    _zip(one, {"x.csv": "a\n3\n"})
    ns = fresh_namespace(spark, "seeds")
    old = archives.replace_seeds(archives.read_zipped_csv(spark, [both]), d, ns)
    spark.sql(f"CREATE TABLE {ns}.other USING csv LOCATION '{old['y']}'")
    archives.replace_seeds(archives.read_zipped_csv(spark, [one]), d, ns)
    assert sorted(t.name for t in spark.catalog.listTables(ns) if not t.isTemporary) == ["other", "x"]
    assert spark.read.option("header", True).csv(old["y"]).count() == 1


def test_inventory_reports_unreadable_tables(spark):
    d = local(spark, "broken")
    with open(os.path.join(d, "part.parquet"), "wb") as f:
        f.write(b"not parquet")  # a corrupt file made up for the test
    ns = fresh_namespace(spark, "listing")
    spark.sql(f"CREATE TABLE {ns}.bad (a INT) USING parquet LOCATION '{d}'")
    spark.range(3).write.saveAsTable(f"{ns}.good")
    found = catalog.catalog_inventory(spark, [ns])
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("bad", None, None, None), ("good", 1, "id", 3)]
    assert tuple(catalog.inventory_totals(found).first()) == (1, 2, 3)


def test_replace_seeds_points_tables_at_the_new_set(spark):
    d = local(spark, "seedsets")
    first, second = os.path.join(d, "1.zip"), os.path.join(d, "2.zip")
    _zip(first, {"x.csv": "a,b\n1,2\n"})
    _zip(second, {"deep/x.csv": "a,b\n3,4\n5,6\n"})
    ns = fresh_namespace(spark, "seeds")
    old = archives.replace_seeds(archives.read_zipped_csv(spark, [first]), d, ns)["x"]
    archives.replace_seeds(archives.read_zipped_csv(spark, [second]), d, ns)
    assert sorted(tuple(r) for r in spark.table(f"{ns}.x").collect()) == [("3", "4"), ("5", "6")]
    assert sorted(tuple(r) for r in spark.read.option("header", True).csv(old).collect()) == [("1", "2")]
