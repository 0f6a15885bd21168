"""Warehouse jobs over the marketplace tables."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import digits_to_int, ntz
from tidemark.jobs.common import fresh_namespace
from tidemark.operators import quality, tables
from tidemark.operators.snapshot import scd2_backfill
from tidemark.plans import warehouse as wh
from tidemark.sources.tables import read_table

INCREMENTAL_SPLIT = dt.datetime(2018, 1, 1)


class Models:
    """The warehouse models over one folder of raw tables, built lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = getattr(self, f"_build_{name}")()
        return self._cache[name]

    def _build_stg_customers(self):
        return wh.stg_customers(self.raw("shop_customers"))

    def _build_stg_sellers(self):
        return wh.stg_sellers(self.raw("shop_sellers"))

    def _build_stg_geolocation(self):
        return wh.stg_geolocation(self.raw("geolocation"))

    def _build_stg_orders(self):
        return wh.stg_orders(self.raw("shop_orders"))

    def _build_stg_order_items(self):
        return wh.stg_order_items(self.raw("order_items"))

    def _build_stg_order_payments(self):
        return wh.stg_order_payments(self.raw("order_payments"))

    def _build_stg_order_reviews(self):
        return wh.stg_order_reviews(self.raw("order_reviews"))

    def _build_stg_products(self):
        return wh.stg_products(self.raw("products"), self.raw("category_translation"))

    def _build_orders_delivery_enriched(self):
        return wh.orders_delivery_enriched(self.stg_orders)

    def _build_order_payments_agg(self):
        return wh.order_payments_agg(self.stg_order_payments)

    def _build_dim_customers(self):
        return wh.dim_customers(self.stg_customers, self.stg_geolocation)

    def _build_dim_sellers(self):
        return wh.dim_sellers(self.stg_sellers, self.stg_geolocation)

    def _build_dim_products(self):
        return wh.dim_products(self.stg_products)

    def _build_dim_geography(self):
        return wh.dim_geography(self.stg_geolocation)

    def _build_dim_date(self):
        return wh.dim_date(wh.order_date_spine(self.stg_orders))

    def _build_fact_order_items(self):
        fact = wh.fact_order_items(
            self.stg_order_items, self.stg_orders, self.order_payments_agg
        )
        return quality.enforce_contract(fact, wh.FACT_SCHEMA)

    def _build_customer_snapshot(self):
        return customer_history(self.raw("shop_customers"))

    def _build_seller_snapshot(self):
        return seller_history(self.raw("shop_sellers"))


CUSTOMER_TRACKED = ["customer_city", "customer_state", "customer_zip_prefix"]
SELLER_TRACKED = ["seller_city", "seller_state", "seller_zip_prefix"]


def customer_extracts(raw: DataFrame) -> DataFrame:
    return raw.select(
        "customer_id",
        "customer_unique_id",
        digits_to_int("customer_zip_code_prefix").alias("customer_zip_prefix"),
        "customer_city",
        "customer_state",
        "extracted_at",
    )


def seller_extracts(raw: DataFrame) -> DataFrame:
    return raw.select(
        "seller_id",
        digits_to_int("seller_zip_code_prefix").alias("seller_zip_prefix"),
        "seller_city",
        "seller_state",
        "extracted_at",
    )


def customer_history(raw: DataFrame) -> DataFrame:
    """Type-2 history of city, state and zip per customer across extracts."""
    return scd2_backfill(
        customer_extracts(raw),
        ["customer_id"],
        CUSTOMER_TRACKED,
        "extracted_at",
        ["customer_id", "customer_unique_id", "customer_zip_prefix", "customer_city", "customer_state"],
    )


def seller_history(raw: DataFrame) -> DataFrame:
    return scd2_backfill(
        seller_extracts(raw),
        ["seller_id"],
        SELLER_TRACKED,
        "extracted_at",
        ["seller_id", "seller_zip_prefix", "seller_city", "seller_state"],
    )


def _model(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return getattr(Models(spark, root), name)

    job.__name__ = name
    job.__doc__ = f"The {name} model over the raw tables in ``root``."
    return job


stg_customers = _model("stg_customers")
stg_sellers = _model("stg_sellers")
stg_geolocation = _model("stg_geolocation")
stg_orders = _model("stg_orders")
stg_order_items = _model("stg_order_items")
stg_order_payments = _model("stg_order_payments")
stg_order_reviews = _model("stg_order_reviews")
stg_products = _model("stg_products")
orders_delivery_enriched = _model("orders_delivery_enriched")
order_payments_agg = _model("order_payments_agg")
dim_customers = _model("dim_customers")
dim_sellers = _model("dim_sellers")
dim_products = _model("dim_products")
dim_geography = _model("dim_geography")
dim_date = _model("dim_date")


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Builds the fact table, checks its contract and writes it as a table."""
    fact = Models(spark, root).fact_order_items
    table = f"{fresh_namespace(spark, 'marts')}.fact_order_items"
    fact.write.format("parquet").saveAsTable(table)
    return spark.table(table)


def review_nps(spark: SparkSession, root: str) -> DataFrame:
    """NPS-style review score per creation month."""
    return wh.review_nps(Models(spark, root).stg_order_reviews)


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Items and revenue per purchase month and product category."""
    m = Models(spark, root)
    return wh.monthly_category_revenue(m.fact_order_items, m.dim_products)


def seller_late_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Delivered and late items, late share and mean delivery days per seller."""
    m = Models(spark, root)
    return wh.seller_late_delivery(m.fact_order_items, m.dim_sellers)


def top_nations_by_order_value(spark: SparkSession, root: str) -> DataFrame:
    """The ten nations with the largest total order value."""
    return wh.top_nations_by_order_value(
        read_table(spark, root, "orders"),
        read_table(spark, root, "customer"),
        read_table(spark, root, "nation"),
    )


def _snapshot_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        history = getattr(Models(spark, root), name)
        table = f"{fresh_namespace(spark, 'snapshots')}.{name}"
        history.write.format("parquet").saveAsTable(table)
        return spark.table(table)

    job.__name__ = name
    job.__doc__ = f"Writes the {name} history table in a snapshots namespace."
    return job


customer_snapshot = _snapshot_job("customer_snapshot")
seller_snapshot = _snapshot_job("seller_snapshot")


# ---------------------------------------------------------------- data tests

UNIQUE_TESTS = [
    ("stg_orders", "order_id"),
    ("stg_customers", "customer_id"),
    ("stg_sellers", "seller_id"),
    ("stg_products", "product_id"),
    ("dim_customers", "customer_id"),
    ("dim_sellers", "seller_id"),
    ("dim_products", "product_id"),
]
NOT_NULL_TESTS = [
    ("stg_orders", "order_id"),
    ("stg_orders", "customer_id"),
    ("stg_order_items", "order_item_id"),
    ("stg_customers", "customer_id"),
    ("stg_sellers", "seller_id"),
    ("stg_products", "product_id"),
    ("dim_customers", "customer_id"),
    ("dim_sellers", "seller_id"),
    ("dim_products", "product_id"),
    ("dim_geography", "zip_prefix"),
    ("fact_order_items", "order_item_id"),
    ("fact_order_items", "item_revenue"),
]
RELATIONSHIP_TESTS = [
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_payments", "order_id", "stg_orders", "order_id"),
    ("stg_order_reviews", "order_id", "stg_orders", "order_id"),
    ("fact_order_items", "order_id", "stg_orders", "order_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unique_violations_of(m) -> DataFrame:
    return _union(
        [
            quality.check_unique(getattr(m, model), col).select(
                F.lit(model).alias("model"),
                F.lit(col).alias("column_name"),
                F.col("value").cast("string").alias("value"),
                "occurrences",
            )
            for model, col in UNIQUE_TESTS
        ]
    )


def not_null_violations_of(m) -> DataFrame:
    by_model: dict[str, list[str]] = {}
    for model, col in NOT_NULL_TESTS:
        by_model.setdefault(model, []).append(col)
    return _union(
        [
            quality.count_nulls(getattr(m, model), cols).select(
                F.lit(model).alias("model"), "column_name", "null_rows"
            )
            for model, cols in by_model.items()
        ]
    )


def orphan_key_violations_of(m) -> DataFrame:
    return _union(
        [
            quality.check_relationships(getattr(m, child), col, getattr(m, parent), field).select(
                F.lit(child).alias("model"),
                F.lit(col).alias("column_name"),
                F.col("value").cast("string").alias("value"),
                "child_rows",
            )
            for child, col, parent, field in RELATIONSHIP_TESTS
        ]
    )


def order_status_violations_of(m) -> DataFrame:
    return quality.check_accepted_values(
        m.stg_orders, "order_status", wh.ACCEPTED_ORDER_STATUSES
    ).select(F.col("value").alias("order_status"), "rows")


def negative_revenue_violations_of(m) -> DataFrame:
    return quality.check_expression(m.fact_order_items, F.col("item_revenue") >= 0)


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring more than once in the seven uniqueness tests."""
    return unique_violations_of(Models(spark, root))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the twelve not-null tested columns."""
    return not_null_violations_of(Models(spark, root))


def orphan_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Child keys without a parent in the five relationship tests."""
    return orphan_key_violations_of(Models(spark, root))


def order_status_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staged order statuses outside the accepted eight, with counts."""
    return order_status_violations_of(Models(spark, root))


def negative_revenue_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose item revenue is negative."""
    return negative_revenue_violations_of(Models(spark, root))


def contract_report(spark: SparkSession, fact: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per contract rule: the declared columns, extras, and column tests."""
    schema_part = quality.report_rows(spark, quality.schema_rules(fact.schema, wh.FACT_SCHEMA))
    orphans = quality.check_relationships(fact, "order_id", orders, "order_id").agg(
        F.coalesce(F.sum("child_rows"), F.lit(0)).cast("long").alias("order_id_relationship")
    )
    counts = fact.agg(
        F.count_if(F.col("order_item_id").isNull()).alias("order_item_id_not_null"),
        F.count_if(F.col("item_revenue").isNull()).alias("item_revenue_not_null"),
        F.count_if(~F.coalesce(F.col("item_revenue") >= 0, F.lit(True))).alias(
            "item_revenue_non_negative"
        ),
    )
    data_part = counts.withColumn("order_id_relationship", orphans.scalar()).selectExpr(
        "stack(4, 'order_id_relationship', order_id_relationship, "
        "'order_item_id_not_null', order_item_id_not_null, "
        "'item_revenue_not_null', item_revenue_not_null, "
        "'item_revenue_non_negative', item_revenue_non_negative) AS (rule, failures)"
    ).withColumn("passed", F.col("failures") == 0)
    return schema_part.unionByName(data_part)


def fact_contract_report(spark: SparkSession, root: str) -> DataFrame:
    """The fact table checked against its 14-column contract and column tests."""
    m = Models(spark, root)
    return contract_report(spark, m.fact_order_items, m.stg_orders)


def fact_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """First build before the split date, then upsert the later batch.

    The batch carries a column the table lacks (payment rows per order); it is
    added to the table first, so earlier rows read it as null.
    """
    m = Models(spark, root)
    items = m.stg_order_items
    early = F.col("shipping_limit_ts") < ntz(INCREMENTAL_SPLIT)
    keys = ["order_id", "order_item_id"]

    def build(cond):
        part = wh.fact_order_items(items.filter(cond), m.stg_orders, m.order_payments_agg)
        return quality.enforce_contract(part, wh.FACT_SCHEMA).dropDuplicates()

    first = build(early)
    batch = build(~early | F.col("shipping_limit_ts").isNull()).join(
        m.order_payments_agg.select("order_id", "payment_rows"), "order_id", "left"
    )
    table = f"{fresh_namespace(spark, 'marts')}.fact_order_items"
    tables.ensure_table(spark, table, wh.FACT_SCHEMA)
    tables.append(spark, table, first)
    tables.append_new_columns(spark, table, batch)
    tables.upsert(spark, table, batch, keys)
    return spark.table(table)


def build_warehouse(
    spark: SparkSession, root: str, namespace: str | None = None, threads: int = 4
) -> DataFrame:
    """Builds every model and runs the 26 declared tests; returns the report.

    Staging models are temporary views (Catalyst inlines them); intermediate
    models, marts and snapshots are written as tables and later models read the
    written tables. A failing test does not stop the build.
    """
    ns = namespace or fresh_namespace(spark, "warehouse")
    m = Models(spark, root)
    staging = [
        "stg_customers", "stg_sellers", "stg_geolocation", "stg_orders",
        "stg_order_items", "stg_order_payments", "stg_order_reviews", "stg_products",
    ]
    taken = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in staging}
    for name in staging:
        getattr(m, name).createOrReplaceTempView(name)
        m._cache[name] = spark.table(name)
    # Models that depend only on staging are written concurrently (independent
    # Spark jobs share the executors); the fact table then reads the written
    # payment aggregate.
    independent = [
        "orders_delivery_enriched", "order_payments_agg", "dim_customers", "dim_sellers",
        "dim_products", "dim_geography", "dim_date", "customer_snapshot", "seller_snapshot",
    ]

    def write(name: str) -> None:
        getattr(m, name).write.format("parquet").saveAsTable(f"{ns}.{name}")

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(write, independent))
    for name in independent:
        m._cache[name] = spark.table(f"{ns}.{name}")
    write("fact_order_items")
    m._cache["fact_order_items"] = spark.table(f"{ns}.fact_order_items")

    def one(test, frame, count_col=None):
        if count_col is None:
            return frame.groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("failures"))
        return frame.select("model", "column_name", F.col(count_col).alias("failures"))

    expected = spark.createDataFrame(
        [("unique", a, b) for a, b in UNIQUE_TESTS]
        + [("not_null", a, b) for a, b in NOT_NULL_TESTS]
        + [("relationships", a, b) for a, b, _, _ in RELATIONSHIP_TESTS]
        + [("accepted_values", "stg_orders", "order_status"), ("expression", "fact_order_items", "item_revenue")],
        "test string, model string, column_name string",
    )
    found = _union(
        [
            one("unique", unique_violations_of(m)).withColumn("test", F.lit("unique")),
            one("not_null", not_null_violations_of(m), "null_rows").withColumn("test", F.lit("not_null")),
            one("relationships", orphan_key_violations_of(m)).withColumn("test", F.lit("relationships")),
            order_status_violations_of(m)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit("stg_orders").alias("model"), F.lit("order_status").alias("column_name"), "failures")
            .withColumn("test", F.lit("accepted_values")),
            negative_revenue_violations_of(m)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit("fact_order_items").alias("model"), F.lit("item_revenue").alias("column_name"), "failures")
            .withColumn("test", F.lit("expression")),
        ]
    )
    report = expected.join(found, ["test", "model", "column_name"], "left").select(
        "test", "model", "column_name",
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
    )
    # The report no longer needs the views; names that the caller had used get their views back.
    for name in staging:
        spark.catalog.dropTempView(name)
        if name in taken:
            taken[name].createOrReplaceTempView(name)
    return report.withColumn("passed", F.col("failures") == 0)


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Builds the whole warehouse and returns the 26-test report."""
    return build_warehouse(spark, root)


# ---------------------------------------------------------------- DuckDB statements
# The same models stated independently in DuckDB SQL over the raw tables, used
# by the tests to check the Spark results.


def _zip(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]+') THEN TRY_CAST({col} AS INTEGER) END"


STG_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, {_zip('customer_zip_code_prefix')} AS customer_zip_prefix,
       customer_city, customer_state
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS rn
      FROM shop_customers) WHERE rn = 1
"""

STG_SELLERS_SQL = f"""
SELECT seller_id, {_zip('seller_zip_code_prefix')} AS seller_zip_prefix, seller_city, seller_state
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY extracted_at DESC) AS rn
      FROM shop_sellers) WHERE rn = 1
"""

STG_GEOLOCATION_SQL = f"""
SELECT {_zip('geolocation_zip_code_prefix')} AS zip_prefix, geolocation_city AS city,
       geolocation_state AS state, CAST(geolocation_lat AS DOUBLE) AS lat,
       CAST(geolocation_lng AS DOUBLE) AS lng
FROM geolocation
"""

STG_ORDERS_SQL = """
SELECT order_id, customer_id, lower(order_status) AS order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_ts,
       CAST(order_approved_at AS TIMESTAMP) AS order_approved_ts,
       CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_ts,
       CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_ts,
       CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date
FROM shop_orders
"""

STG_ORDER_ITEMS_SQL = """
SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
       CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_ts,
       CAST(price AS DECIMAL(18,3)) AS price, CAST(freight_value AS DECIMAL(18,3)) AS freight_value
FROM order_items
"""

STG_ORDER_PAYMENTS_SQL = """
SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_sequential,
       lower(payment_type) AS payment_type,
       CAST(payment_installments AS INTEGER) AS payment_installments,
       CAST(payment_value AS DECIMAL(18,3)) AS payment_value
FROM order_payments
"""

STG_ORDER_REVIEWS_SQL = """
SELECT review_id, order_id, CAST(review_score AS INTEGER) AS review_score,
       review_comment_title, review_comment_message,
       CAST(review_creation_date AS TIMESTAMP) AS review_creation_ts,
       CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_ts
FROM order_reviews
"""

STG_PRODUCTS_SQL = """
SELECT p.product_id,
       coalesce(t.product_category_name_english, p.product_category_name) AS product_category,
       CAST(round_even(p.product_weight_g, 0) AS INTEGER) AS product_weight_g,
       CAST(round_even(p.product_length_cm, 0) AS INTEGER) AS product_length_cm,
       CAST(round_even(p.product_height_cm, 0) AS INTEGER) AS product_height_cm,
       CAST(round_even(p.product_width_cm, 0) AS INTEGER) AS product_width_cm
FROM products p LEFT JOIN category_translation t
  ON p.product_category_name = t.product_category_name
"""

ORDERS_DELIVERY_ENRICHED_SQL = f"""
SELECT order_id, order_purchase_ts, order_estimated_delivery_date, order_delivered_customer_ts,
       CAST(CAST(order_delivered_customer_ts AS DATE) - CAST(order_purchase_ts AS DATE) AS BIGINT)
         AS days_to_delivery,
       CAST(CAST(order_delivered_customer_ts AS DATE) - order_estimated_delivery_date AS BIGINT)
         AS days_late
FROM ({STG_ORDERS_SQL})
"""

ORDER_PAYMENTS_AGG_SQL = f"""
SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,3)) AS total_payment_value,
       CAST(max(payment_installments) AS INTEGER) AS max_installments,
       min(payment_type) AS primary_payment_type, count(*) AS payment_rows
FROM ({STG_ORDER_PAYMENTS_SQL}) GROUP BY order_id
"""

DIM_CUSTOMERS_SQL = f"""
SELECT c.*, g.lat, g.lng FROM ({STG_CUSTOMERS_SQL}) c
LEFT JOIN (SELECT zip_prefix, avg(lat) AS lat, avg(lng) AS lng FROM ({STG_GEOLOCATION_SQL})
           GROUP BY zip_prefix) g ON c.customer_zip_prefix = g.zip_prefix
"""

DIM_SELLERS_SQL = f"""
SELECT s.*, g.lat, g.lng FROM ({STG_SELLERS_SQL}) s
LEFT JOIN (SELECT zip_prefix, avg(lat) AS lat, avg(lng) AS lng FROM ({STG_GEOLOCATION_SQL})
           GROUP BY zip_prefix) g ON s.seller_zip_prefix = g.zip_prefix
"""

DIM_PRODUCTS_SQL = f"""
SELECT *, CAST(product_length_cm AS DOUBLE) * product_height_cm * product_width_cm / 1000000.0
          AS product_volume_m3
FROM ({STG_PRODUCTS_SQL})
"""

DIM_GEOGRAPHY_SQL = f"""
SELECT zip_prefix, city, state, avg(lat) AS lat, avg(lng) AS lng
FROM ({STG_GEOLOCATION_SQL}) GROUP BY zip_prefix, city, state
"""

FACT_ORDER_ITEMS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
       o.order_purchase_ts, i.price, i.freight_value,
       CAST(i.price + i.freight_value AS DECIMAL(18,3)) AS item_revenue,
       p.total_payment_value, p.max_installments, p.primary_payment_type,
       d.days_to_delivery, d.days_late
FROM ({STG_ORDER_ITEMS_SQL}) i
LEFT JOIN ({STG_ORDERS_SQL}) o ON i.order_id = o.order_id
LEFT JOIN ({ORDER_PAYMENTS_AGG_SQL}) p ON i.order_id = p.order_id
LEFT JOIN ({ORDERS_DELIVERY_ENRICHED_SQL}) d ON i.order_id = d.order_id
"""

REVIEW_NPS_SQL = f"""
SELECT strftime(review_creation_ts, '%Y-%m') AS year_month, count(*) AS reviews,
       count(*) FILTER (WHERE review_score = 5) AS promoters,
       count(*) FILTER (WHERE review_score IN (1, 2, 3)) AS detractors,
       100.0 * (count(*) FILTER (WHERE review_score = 5)
                - count(*) FILTER (WHERE review_score IN (1, 2, 3))) / count(*) AS nps
FROM ({STG_ORDER_REVIEWS_SQL}) GROUP BY 1
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT strftime(f.order_purchase_ts, '%Y-%m') AS year_month, p.product_category,
       count(*) AS items, CAST(sum(f.item_revenue) AS DECIMAL(38,3)) AS revenue
FROM ({FACT_ORDER_ITEMS_SQL}) f LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON f.product_id = p.product_id
WHERE f.order_purchase_ts IS NOT NULL
GROUP BY 1, 2
"""

SELLER_LATE_DELIVERY_SQL = f"""
SELECT f.seller_id, s.seller_state, count(*) AS delivered_items,
       count(*) FILTER (WHERE f.days_late > 0) AS late_items,
       (count(*) FILTER (WHERE f.days_late > 0)) / count(*) AS late_share,
       avg(f.days_to_delivery) AS mean_days_to_delivery
FROM ({FACT_ORDER_ITEMS_SQL}) f LEFT JOIN ({DIM_SELLERS_SQL}) s ON f.seller_id = s.seller_id
WHERE f.days_late IS NOT NULL
GROUP BY f.seller_id, s.seller_state
"""

TOP_NATIONS_BY_ORDER_VALUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, nation) AS INTEGER) AS rank, nation, total_value
FROM (SELECT n.n_name AS nation,
             CAST(sum(CAST(o.o_totalprice AS DECIMAL(38,10))) AS DOUBLE) AS total_value
      FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
      JOIN nation n ON c.c_nationkey = n.n_nationkey GROUP BY n.n_name)
ORDER BY total_value DESC, nation LIMIT 10
"""

_MODEL_SQL = {
    "stg_orders": STG_ORDERS_SQL,
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_sellers": STG_SELLERS_SQL,
    "stg_products": STG_PRODUCTS_SQL,
    "stg_order_items": STG_ORDER_ITEMS_SQL,
    "stg_order_payments": STG_ORDER_PAYMENTS_SQL,
    "stg_order_reviews": STG_ORDER_REVIEWS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_sellers": DIM_SELLERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_geography": DIM_GEOGRAPHY_SQL,
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
}

UNIQUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, "
    f"count(*) AS occurrences FROM ({_MODEL_SQL[model]}) WHERE {col} IS NOT NULL "
    f"GROUP BY {col} HAVING count(*) > 1"
    for model, col in UNIQUE_TESTS
)

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, '{col}' AS column_name, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_rows FROM ({_MODEL_SQL[model]})"
    for model, col in NOT_NULL_TESTS
)

ORPHAN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS model, '{col}' AS column_name, CAST(c.{col} AS VARCHAR) AS value, "
    f"count(*) AS child_rows FROM ({_MODEL_SQL[child]}) c "
    f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
    f"(SELECT {field} FROM ({_MODEL_SQL[parent]}) WHERE {field} IS NOT NULL) GROUP BY c.{col}"
    for child, col, parent, field in RELATIONSHIP_TESTS
)

ORDER_STATUS_VIOLATIONS_SQL = f"""
SELECT order_status, count(*) AS rows FROM ({STG_ORDERS_SQL})
WHERE order_status IS NOT NULL AND order_status NOT IN
  ({", ".join(f"'{s}'" for s in wh.ACCEPTED_ORDER_STATUSES)})
GROUP BY order_status
"""

NEGATIVE_REVENUE_VIOLATIONS_SQL = f"""
SELECT * FROM ({FACT_ORDER_ITEMS_SQL}) WHERE NOT coalesce(item_revenue >= 0, TRUE)
"""

FACT_CONTRACT_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{f.name}' AS rule, 0::BIGINT AS failures, TRUE AS passed" for f in wh.FACT_SCHEMA.fields]
    + ["SELECT 'extra_columns', 0::BIGINT, TRUE"]
    + [
        f"SELECT rule, failures, failures = 0 FROM (SELECT 'order_id_relationship' AS rule, "
        f"CAST(count(*) AS BIGINT) AS failures FROM ({FACT_ORDER_ITEMS_SQL}) f "
        f"WHERE f.order_id IS NOT NULL AND f.order_id NOT IN (SELECT order_id FROM shop_orders))",
        f"SELECT 'order_item_id_not_null', count(*) FILTER (WHERE order_item_id IS NULL), "
        f"count(*) FILTER (WHERE order_item_id IS NULL) = 0 FROM ({FACT_ORDER_ITEMS_SQL})",
        f"SELECT 'item_revenue_not_null', count(*) FILTER (WHERE item_revenue IS NULL), "
        f"count(*) FILTER (WHERE item_revenue IS NULL) = 0 FROM ({FACT_ORDER_ITEMS_SQL})",
        f"SELECT 'item_revenue_non_negative', count(*) FILTER (WHERE item_revenue < 0), "
        f"count(*) FILTER (WHERE item_revenue < 0) = 0 FROM ({FACT_ORDER_ITEMS_SQL})",
    ]
)

_SNAPSHOT_TEMPLATE = """
WITH r AS (SELECT DISTINCT ON ({key}, extracted_at) {cols}, extracted_at FROM ({staged})),
l AS (SELECT *, lag({tracked_row}) OVER (PARTITION BY {key} ORDER BY extracted_at) AS prev,
             row_number() OVER (PARTITION BY {key} ORDER BY extracted_at) AS rn FROM r),
o AS (SELECT * FROM l WHERE rn = 1 OR prev IS DISTINCT FROM {tracked_row})
SELECT {cols}, sha256({key} || '|' || CAST(extracted_at AS VARCHAR)) AS scd_id,
       extracted_at AS updated_at, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY {key} ORDER BY extracted_at) AS valid_to
FROM o
"""

CUSTOMER_SNAPSHOT_SQL = _SNAPSHOT_TEMPLATE.format(
    key="customer_id",
    cols="customer_id, customer_unique_id, customer_zip_prefix, customer_city, customer_state",
    tracked_row="ROW(customer_city, customer_state, customer_zip_prefix)",
    staged=f"SELECT *, {_zip('customer_zip_code_prefix')} AS customer_zip_prefix FROM shop_customers",
)

SELLER_SNAPSHOT_SQL = _SNAPSHOT_TEMPLATE.format(
    key="seller_id",
    cols="seller_id, seller_zip_prefix, seller_city, seller_state",
    tracked_row="ROW(seller_city, seller_state, seller_zip_prefix)",
    staged=f"SELECT *, {_zip('seller_zip_code_prefix')} AS seller_zip_prefix FROM shop_sellers",
)

FACT_INCREMENTAL_LOAD_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM ({FACT_ORDER_ITEMS_SQL})),
p AS ({ORDER_PAYMENTS_AGG_SQL})
SELECT f.*, CASE WHEN i.late THEN p.payment_rows END AS payment_rows
FROM f
JOIN (SELECT DISTINCT order_id, order_item_id, shipping_limit_date >= TIMESTAMP '2018-01-01' AS late
      FROM order_items) i USING (order_id, order_item_id)
LEFT JOIN p USING (order_id)
"""

WAREHOUSE_BUILD_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'unique' AS test, '{m}' AS model, '{c}' AS column_name, "
        f"(SELECT count(*) FROM ({UNIQUE_VIOLATIONS_SQL}) v WHERE v.model = '{m}' AND v.column_name = '{c}') AS failures"
        for m, c in UNIQUE_TESTS
    ]
    + [
        f"SELECT 'not_null', '{m}', '{c}', (SELECT null_rows FROM ({NOT_NULL_VIOLATIONS_SQL}) v "
        f"WHERE v.model = '{m}' AND v.column_name = '{c}')"
        for m, c in NOT_NULL_TESTS
    ]
    + [
        f"SELECT 'relationships', '{m}', '{c}', (SELECT count(*) FROM ({ORPHAN_KEY_VIOLATIONS_SQL}) v "
        f"WHERE v.model = '{m}' AND v.column_name = '{c}')"
        for m, c, _, _ in RELATIONSHIP_TESTS
    ]
    + [
        f"SELECT 'accepted_values', 'stg_orders', 'order_status', (SELECT count(*) FROM ({ORDER_STATUS_VIOLATIONS_SQL}))",
        f"SELECT 'expression', 'fact_order_items', 'item_revenue', (SELECT count(*) FROM ({NEGATIVE_REVENUE_VIOLATIONS_SQL}))",
    ]
)
WAREHOUSE_BUILD_SQL = f"SELECT test, model, column_name, failures, failures = 0 AS passed FROM ({WAREHOUSE_BUILD_SQL})"

DIM_DATE_SQL = """
WITH b AS (SELECT date_trunc('year', min(CAST(order_purchase_timestamp AS DATE))) AS s,
                  date_trunc('year', max(order_estimated_delivery_date)) + INTERVAL 1 YEAR AS e
           FROM shop_orders)
SELECT CAST(d AS DATE) AS date_day, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
       day(d) AS day, strftime(d, '%Y-%m') AS year_month, strftime(d, '%W') AS week_of_year,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM b, range(b.s, b.e, INTERVAL 1 DAY) t(d)
"""


def customer_geography_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Customers and sellers per state without geolocation points for their zip."""
    m = Models(spark, root)
    return wh.geography_coverage(m.stg_customers, m.stg_sellers, m.stg_geolocation)


def order_fulfilment_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders approved, shipped, delivered and canceled per purchase month, with lags."""
    return wh.fulfilment_funnel(Models(spark, root).stg_orders)


CUSTOMER_GEOGRAPHY_COVERAGE_SQL = f"""
WITH z AS (SELECT DISTINCT zip_prefix FROM ({STG_GEOLOCATION_SQL}) WHERE zip_prefix IS NOT NULL),
s AS (SELECT 'customer' AS entity, customer_state AS state, customer_zip_prefix AS zip FROM ({STG_CUSTOMERS_SQL})
      UNION ALL SELECT 'seller', seller_state, seller_zip_prefix FROM ({STG_SELLERS_SQL}))
SELECT entity, state, count(*) AS entities,
       count(*) FILTER (WHERE zip IS NULL OR zip NOT IN (SELECT zip_prefix FROM z)) AS without_geo,
       1.0 - (count(*) FILTER (WHERE zip IS NULL OR zip NOT IN (SELECT zip_prefix FROM z))) / count(*) AS coverage_share
FROM s GROUP BY entity, state
"""

ORDER_FULFILMENT_FUNNEL_SQL = f"""
SELECT strftime(order_purchase_ts, '%Y-%m') AS year_month, count(*) AS orders,
       count(order_approved_ts) AS approved, count(order_delivered_carrier_ts) AS shipped,
       count(order_delivered_customer_ts) AS delivered,
       count(*) FILTER (WHERE order_status = 'canceled') AS canceled,
       avg(epoch(order_approved_ts) - epoch(order_purchase_ts)) / 3600.0 AS mean_approval_hours,
       avg(CAST(order_delivered_carrier_ts AS DATE) - CAST(order_purchase_ts AS DATE)) AS mean_days_to_carrier,
       avg(CAST(order_delivered_customer_ts AS DATE) - CAST(order_purchase_ts AS DATE)) AS mean_days_to_delivery
FROM ({STG_ORDERS_SQL}) GROUP BY 1
"""


def customer_moves(spark: SparkSession, root: str) -> DataFrame:
    """Per extract time: customers seen for the first time and customers who moved."""
    history = Models(spark, root).customer_snapshot
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy("valid_from")) == 1
    return (
        history.withColumn("_first", first)
        .groupBy(F.col("valid_from").alias("extracted_at"))
        .agg(
            F.count_if(F.col("_first")).alias("new_customers"),
            F.count_if(~F.col("_first")).alias("moved_customers"),
        )
    )


CUSTOMER_MOVES_SQL = f"""
SELECT valid_from AS extracted_at, count(*) FILTER (WHERE rn = 1) AS new_customers,
       count(*) FILTER (WHERE rn > 1) AS moved_customers
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS rn
      FROM ({CUSTOMER_SNAPSHOT_SQL}))
GROUP BY valid_from
"""
