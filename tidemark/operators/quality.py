"""Declared data tests. Each check returns its violations; none means a pass.

Every check is one aggregate or one anti join, so checks over large models
scale like any other shuffle; none collects the offending rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values occurring more than once: (value, occurrences)."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is null."""
    return df.filter(F.col(col).isNull())


def count_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with its null count, all computed in one pass."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return row.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, null_rows)")


def check_relationships(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-null child keys without a parent: (value, child_rows)."""
    keys = parent.select(F.col(field).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    children = (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("_k"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    return children.join(keys, "_k", "left_anti").withColumnRenamed("_k", "value")


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Non-null values outside the accepted list, with counts."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_expression(df: DataFrame, expr: Column | str) -> DataFrame:
    """Rows where the expression is false; a null result passes."""
    e = F.expr(expr) if isinstance(expr, str) else expr
    return df.filter(~F.coalesce(e, F.lit(True)))


def schema_rules(actual: StructType, declared: StructType) -> list[tuple[str, int, bool]]:
    """One rule per declared column (present with that type) and 'extra_columns'."""
    have = {f.name: f.dataType for f in actual.fields}
    rules = []
    for f in declared.fields:
        ok = f.name in have and have[f.name] == f.dataType
        rules.append((f.name, 0 if ok else 1, ok))
    declared_names = {f.name for f in declared.fields}
    extra = [f.name for f in actual.fields if f.name not in declared_names]
    rules.append(("extra_columns", 1 if extra else 0, not extra))
    return rules


def schema_matches(actual: StructType, declared: StructType) -> bool:
    return all(ok for _, _, ok in schema_rules(actual, declared))


def enforce_contract(df: DataFrame, declared: StructType) -> DataFrame:
    """Return ``df`` if its names and types are exactly the declared ones; else raise."""
    broken = [r for r, _, ok in schema_rules(df.schema, declared) if not ok]
    if broken:
        raise ValueError(f"contract broken for columns {broken}")
    return df


def report_rows(spark: SparkSession, rows: list[tuple[str, int, bool]]) -> DataFrame:
    return spark.createDataFrame(rows, "rule string, failures bigint, passed boolean")
