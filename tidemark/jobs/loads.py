"""Load jobs: append, replace, merge, upsert and delete on catalog tables."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidemark.functions import key_bucket, ntz, year_month
from tidemark.jobs.common import fresh_namespace
from tidemark.operators import tables
from tidemark.operators.dedup import latest_per_key
from tidemark.reporting import report
from tidemark.sources import files
from tidemark.sources.tables import read_table

REPLACE_FROM = dt.datetime(2017, 7, 1)
UPSERT_SPLIT = dt.datetime(2018, 4, 1)
DELETE_BEFORE = dt.datetime(2017, 6, 1)


def _table_like(spark: SparkSession, label: str, name: str, like: DataFrame) -> str:
    table = f"{fresh_namespace(spark, label)}.{name}"
    tables.ensure_table(spark, table, like.schema)
    return table


def append_load(spark: SparkSession, root: str) -> DataFrame:
    """Appending the same batch twice keeps both copies."""
    sellers = read_table(spark, root, "shop_sellers")
    table = _table_like(spark, "raw", "sellers", sellers)
    tables.append(spark, table, sellers)
    tables.append(spark, table, sellers)
    return spark.table(table)


def replace_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace all sellers with the later extracts, by both strategies in turn."""
    sellers = read_table(spark, root, "shop_sellers")
    table = _table_like(spark, "raw", "sellers", sellers)
    tables.append(spark, table, sellers)
    batch = sellers.filter(F.col("extracted_at") >= ntz(REPLACE_FROM))
    tables.replace(spark, table, batch, "truncate-and-insert")
    tables.replace(spark, table, batch, "insert-from-staging")
    return spark.table(table)


def merge_load(spark: SparkSession, root: str) -> DataFrame:
    """Payments of orders in the batch are replaced by the batch's rows."""
    payments = read_table(spark, root, "order_payments")
    first = F.substring("order_id", 1, 1)
    target = payments.filter(first.rlike("^[0-9ab]$"))
    batch = payments.filter(first.rlike("^[89a-f]$") & (F.col("payment_sequential") == 1))
    table = _table_like(spark, "raw", "payments", payments)
    tables.append(spark, table, target)
    tables.merge(spark, table, batch, ["order_id"])
    return spark.table(table)


CUSTOMER_BUCKETS = 16


def _bucketed_customers(spark: SparkSession, like: DataFrame) -> str:
    """A customers table partitioned by a hash bucket of the customer id."""
    table = f"{fresh_namespace(spark, 'raw')}.customers"
    schema = StructType([*like.schema.fields, StructField("bucket", IntegerType())])
    tables.ensure_table(spark, table, schema, partition_by=["bucket"])
    return table


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", key_bucket(["customer_id"], CUSTOMER_BUCKETS))


def _customer_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    customers = read_table(spark, root, "shop_customers")
    early = F.col("extracted_at") < ntz(UPSERT_SPLIT)
    target = latest_per_key(customers.filter(early), ["customer_id"], ["extracted_at"])
    batch = latest_per_key(customers.filter(~early), ["customer_id"], ["extracted_at"])
    return customers, target, batch


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upserts the later customer extracts into a table of the earlier ones, keyed by customer."""
    customers, target, batch = _customer_split(spark, root)
    table = _bucketed_customers(spark, customers)
    tables.append(spark, table, _with_bucket(target))
    tables.upsert(spark, table, _with_bucket(batch), ["customer_id"])
    return spark.table(table).drop("bucket")


def load_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the keyed upsert, taken before it writes."""
    customers, target, batch = _customer_split(spark, root)
    table = _bucketed_customers(spark, customers)
    tables.append(spark, table, _with_bucket(target))
    stats = tables.upsert(spark, table, _with_bucket(batch), ["customer_id"])
    return spark.createDataFrame(
        [dataclasses.astuple(stats)],
        "processed bigint, inserted bigint, updated bigint, unchanged bigint",
    )


def predicate_delete(spark: SparkSession, root: str) -> DataFrame:
    """Deletes reviews answered before mid-2017 from a copy of the review table, twice.

    The copy is partitioned by answer month, so a delete rewrites only the
    months holding matching rows and drops months it empties.
    """
    reviews = read_table(spark, root, "order_reviews")
    table = f"{fresh_namespace(spark, 'raw')}.reviews"
    schema = StructType([*reviews.schema.fields, StructField("answer_month", StringType())])
    tables.ensure_table(spark, table, schema, partition_by=["answer_month"])
    tables.append(spark, table, reviews.withColumn("answer_month", year_month("review_answer_timestamp")))
    predicate = F.col("review_answer_timestamp") < ntz(DELETE_BEFORE)
    tables.delete_where(spark, table, predicate)
    tables.delete_where(spark, table, predicate)
    return spark.table(table).drop("answer_month")


APPEND_LOAD_SQL = "SELECT * FROM shop_sellers UNION ALL SELECT * FROM shop_sellers"
REPLACE_LOAD_SQL = "SELECT * FROM shop_sellers WHERE extracted_at >= TIMESTAMP '2017-07-01'"
MERGE_LOAD_SQL = """
WITH t AS (SELECT * FROM order_payments WHERE regexp_full_match(substr(order_id, 1, 1), '[0-9ab]')),
b AS (SELECT * FROM order_payments
      WHERE regexp_full_match(substr(order_id, 1, 1), '[89a-f]') AND payment_sequential = 1)
SELECT * FROM t WHERE order_id NOT IN (SELECT order_id FROM b)
UNION ALL SELECT * FROM b
"""
_CUSTOMER_SIDES = """
WITH t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY extracted_at DESC) AS rn FROM shop_customers
             WHERE extracted_at < TIMESTAMP '2018-04-01') WHERE rn = 1),
b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY extracted_at DESC) AS rn FROM shop_customers
             WHERE extracted_at >= TIMESTAMP '2018-04-01') WHERE rn = 1)
"""
KEYED_UPSERT_SQL = _CUSTOMER_SIDES + """
SELECT * FROM b UNION ALL SELECT * FROM t WHERE customer_id NOT IN (SELECT customer_id FROM b)
"""
LOAD_STATISTICS_SQL = _CUSTOMER_SIDES + """
SELECT count(*) AS processed,
       count(*) FILTER (WHERE t.customer_id IS NULL) AS inserted,
       count(*) FILTER (WHERE t.customer_id IS NOT NULL AND
         (b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city, b.customer_state,
          b.extracted_at) IS DISTINCT FROM
         (t.customer_unique_id, t.customer_zip_code_prefix, t.customer_city, t.customer_state,
          t.extracted_at)) AS updated,
       count(*) FILTER (WHERE t.customer_id IS NOT NULL AND
         (b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city, b.customer_state,
          b.extracted_at) IS NOT DISTINCT FROM
         (t.customer_unique_id, t.customer_zip_code_prefix, t.customer_city, t.customer_state,
          t.extracted_at)) AS unchanged
FROM b LEFT JOIN t USING (customer_id)
"""
PREDICATE_DELETE_SQL = """
SELECT * FROM order_reviews
WHERE NOT coalesce(review_answer_timestamp < TIMESTAMP '2017-06-01', FALSE)
"""


def load_csv_folder(
    spark: SparkSession,
    path_glob: str,
    table: str,
    disposition: str = "replace",
    merge_key: tuple[str, ...] = (),
) -> int:
    """Reads every CSV the glob matches and loads it into ``table``.

    Column names become snake_case and types are inferred. The table is created
    if absent; ``replace`` (default) swaps all rows, ``append`` adds them and
    ``merge`` replaces rows whose ``merge_key`` occurs in the files. Returns the
    rows loaded.
    """
    batch = tables.stage(files.read_csv_glob(spark, path_glob), "csv-load")
    tables.ensure_table(spark, table, batch.schema)
    if disposition == "replace":
        tables.replace(spark, table, batch, "insert-from-staging")
    elif disposition == "append":
        tables.append(spark, table, batch)
    elif disposition == "merge":
        tables.merge(spark, table, batch, merge_key)
    else:
        raise ValueError(f"unknown disposition {disposition!r}")
    rows = batch.count()
    report("load_csv_folder", table=table, rows=rows)
    return rows


def load_seed_tables(
    spark: SparkSession,
    seeds_dir: str,
    namespace: str,
    column_types: dict | None = None,
) -> list[str]:
    """One table per seed CSV, named after the file, replacing earlier loads."""
    loaded = []
    for name, df in files.load_seeds(spark, seeds_dir, column_types).items():
        target = f"{namespace}.{name}"
        df.write.mode("overwrite").format("parquet").saveAsTable(target)
        loaded.append(target)
    return loaded
