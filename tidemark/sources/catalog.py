"""Catalog browsing: inventories, row counts and previews of catalog tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.reporting import report

INVENTORY_SCHEMA = (
    "namespace string, table_name string, column_count int, first_fields string, row_count bigint"
)
SCHEMA_REPORT_SCHEMA = (
    "namespace string, table_name string, position int, column_name string, data_type string, row_count bigint, null_rows bigint"
)


def scan_table(spark: SparkSession, name: str, namespace: str = "default") -> DataFrame:
    """A catalog table by name, lazily."""
    return spark.table(name if "." in name else f"{namespace}.{name}")


def catalog_inventory(
    spark: SparkSession, namespaces: list[str] | None = None, first_n: int = 5
) -> DataFrame:
    """One row per table (and per empty namespace) with column facts and row counts.

    Names, schemas and one row count per table reach the driver. A table whose
    schema or files cannot be read is reported with nulls and does not stop
    the listing.
    """
    names = namespaces if namespaces is not None else [d.name for d in spark.catalog.listDatabases()]
    listed: list[tuple[str, str | None]] = []
    readable: dict[tuple[str, str], DataFrame] = {}
    for ns in sorted(names):
        found = sorted(t.name for t in spark.catalog.listTables(ns) if not t.isTemporary)
        listed += [(ns, t) for t in found] or [(ns, None)]
        for t in found:
            try:
                readable[ns, t] = spark.table(f"{ns}.{t}")
            except Exception:
                continue
    counts = _row_counts(readable)
    rows = []
    for key in listed:
        cols = readable[key].columns if key in counts else None
        rows.append((*key, cols and len(cols), cols and ",".join(cols[:first_n]), counts.get(key)))
    inventory = spark.createDataFrame(rows, INVENTORY_SCHEMA)
    report("catalog_inventory", **inventory_totals(inventory).first().asDict())
    return inventory


def schema_report(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """One row per top-level column of the given tables (namespace, table): its place, type, and how many rows lack it.

    Each table is read once, for all its columns; one row per table reaches the driver. A table that cannot be read is
    named in the log and has no rows here. Totals are logged, too.
    """
    readable = {}
    for ns, table in sorted(set(tables)):
        try:
            readable[ns, table] = spark.table(f"{ns}.{table}")
        except Exception:
            continue
    facts = _measured(readable, lambda df: df.agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.count_if(df[f"`{c}`"].isNull()) for c in df.columns)).alias("nulls")))
    rows = [
        (*key, place, field.name, field.dataType.simpleString(), fact["n"], nulls)
        for key, fact in sorted(facts.items())
        for place, (field, nulls) in enumerate(zip(readable[key].schema.fields, fact["nulls"]), 1)
    ]
    report(
        "schema_report", namespaces=len({ns for ns, _ in facts}), tables=len(facts), columns=len(rows),
        rows=sum(f["n"] for f in facts.values()), unreadable=[".".join(k) for k in sorted(set(tables) - set(facts))])
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def _row_counts(tables: dict[tuple[str, str], DataFrame]) -> dict[tuple[str, str], int]:
    """Rows of each table that can be read."""
    return {k: r["n"] for k, r in _measured(tables, lambda df: df.agg(F.count(F.lit(1)).alias("n"))).items()}


def _measured(
    tables: dict[tuple[str, str], DataFrame], measure: Callable[[DataFrame], DataFrame]
) -> dict[tuple[str, str], Row]:
    """One row of measures for each table that can be read: in one job, or one by one if that fails."""
    if not tables:
        return {}
    keys = list(tables)
    measures = [measure(tables[key]).withColumn("i", F.lit(i)) for i, key in enumerate(keys)]
    try:
        return {keys[r["i"]]: r for r in reduce(DataFrame.unionByName, measures).collect()}
    except Exception:
        if len(keys) == 1:
            return {}
        return {k: r for key in keys for k, r in _measured({key: tables[key]}, measure).items()}


def inventory_totals(inventory: DataFrame) -> DataFrame:
    """Namespaces, tables and rows over an inventory."""
    return inventory.agg(
        F.count_distinct("namespace").alias("namespaces"),
        F.count("table_name").alias("tables"),
        F.sum("row_count").alias("rows"),
    )


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in no stated order unless ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def sql_preview(spark: SparkSession, table: str, n: int = 10) -> DataFrame:
    """``SELECT * ... LIMIT n`` against a catalog table."""
    return spark.sql(f"SELECT * FROM {table} LIMIT {int(n)}")


def row_preview(spark: SparkSession, table: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows plus the table's total row count on each row."""
    df = spark.table(table)
    report("row_preview", table=table, schema=df.schema.simpleString())
    total = df.agg(F.count(F.lit(1))).scalar()
    return df.limit(n).withColumn("row_count", total)
