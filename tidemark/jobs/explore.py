"""Exploration jobs: row counts, approximate statistics and top groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import approx
from tidemark.plans import warehouse as wh
from tidemark.sources.tables import read_table

COUNTED_TABLES = [
    "price_bars",
    "shop_customers",
    "shop_sellers",
    "geolocation",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "category_translation",
    "issues",
    "issue_comments",
]


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count; each count is its own aggregate."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every marketplace, bar and issue table, repeats included."""
    return row_counts({t: read_table(spark, root, t) for t in COUNTED_TABLES})


def approx_unique_buyers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per customer state (HyperLogLog++, 2% relative error)."""
    customers = read_table(spark, root, "shop_customers")
    return approx.distinct_per_group(
        customers, "customer_state", "customer_unique_id", "unique_buyers", rsd=0.02
    )


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per purchase month (rank error well under 1%)."""
    orders = wh.orders_delivery_enriched(wh.stg_orders(read_table(spark, root, "shop_orders")))
    delivered = orders.filter(F.col("days_to_delivery").isNotNull()).withColumn(
        "year_month", wh.year_month("order_purchase_ts")
    )
    return approx.quantiles_per_group(
        delivered, "year_month", "days_to_delivery", {"p50_days": 0.5, "p90_days": 0.9}, "orders"
    )


def approx_hot_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers holding at least 1% of all order item rows, with their item counts."""
    items = read_table(spark, root, "order_items")
    return approx.heavy_hitters(items, "seller_id", 0.01, "est_items")


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in COUNTED_TABLES
)
