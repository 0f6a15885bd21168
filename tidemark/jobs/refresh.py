"""Keeping a stored warehouse up to date with later deliveries of the marketplace's tables.

The stored tables are the two snapshot histories, with open versions in a partition of their own, and the fact table,
partitioned by a bucket of the order id. A delivery reads and rewrites only the open versions and the buckets it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import key_bucket
from tidemark.jobs.warehouse import CUSTOMER_TRACKED, SELLER_TRACKED, Models, customer_extracts, seller_extracts
from tidemark.operators import tables
from tidemark.operators.snapshot import continue_history, store_history
from tidemark.reporting import report

FACT_KEYS = ["order_id", "order_item_id"]


def _facts(delivery: Models, buckets: int) -> DataFrame:
    return delivery.fact_order_items.dropDuplicates().withColumn("order_bucket", key_bucket(["order_id"], buckets))


def store_warehouse(spark: SparkSession, namespace: str, delivery: Models, buckets: int = 16) -> None:
    """Writes ``customer_snapshot``, ``seller_snapshot`` and ``fact_order_items`` from a first delivery.

    ``buckets`` is fixed with the fact table; about a gigabyte each is a good size.
    """
    store_history(spark, f"{namespace}.customer_snapshot", delivery.customer_snapshot)
    store_history(spark, f"{namespace}.seller_snapshot", delivery.seller_snapshot)
    facts = _facts(delivery, buckets)
    facts.write.format("parquet").partitionBy("order_bucket").saveAsTable(f"{namespace}.fact_order_items")
    spark.sql(f"ALTER TABLE {namespace}.fact_order_items SET TBLPROPERTIES ('order_buckets' = '{buckets}')")


def refresh_warehouse(spark: SparkSession, namespace: str, delivery: Models) -> DataFrame:
    """Applies a later delivery, which holds all rows so far, to the stored tables.

    Returns ``table_name``, ``rows_before``, ``inserted``, ``updated`` and ``rows_after`` per table, and reports them. In the
    histories, inserted versions are those opened and updated ones those closed. The tables then equal
    those built from the delivery in one go; applying it again changes nothing.
    """
    rows = []
    for name, extracts, key, tracked in [
        ("customer_snapshot", customer_extracts(delivery.raw("shop_customers")), "customer_id", CUSTOMER_TRACKED),
        ("seller_snapshot", seller_extracts(delivery.raw("shop_sellers")), "seller_id", SELLER_TRACKED),
    ]:
        before = spark.table(f"{namespace}.{name}").count()
        stats = continue_history(spark, f"{namespace}.{name}", extracts, [key], tracked, "extracted_at")
        rows.append((name, before, stats.opened, stats.closed, before + stats.opened))
    name = f"{namespace}.fact_order_items"
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {name} ('order_buckets')").first()["value"])
    before = spark.table(name).count()
    loaded = tables.upsert(spark, name, _facts(delivery, buckets), FACT_KEYS)
    rows.append(("fact_order_items", before, loaded.inserted, loaded.updated, before + loaded.inserted))
    for table, was, inserted, updated, now in rows:
        report("refresh_warehouse", table=table, rows_before=was, inserted=inserted, updated=updated, rows_after=now)
    return spark.createDataFrame(rows, "table_name string, rows_before long, inserted long, updated long, rows_after long")


def stored_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """A stored table without the column it is partitioned by."""
    return spark.table(f"{namespace}.{name}").drop("is_open", "order_bucket")
