"""The marketplace warehouse: staging models, intermediate models and marts.

Staging models rename and cast the raw extracts and keep one current row per
entity where the raw table holds several extracts. Marts join on ``order_id``
or the zip prefix. Where a mart adds attributes from a finer table, the finer
table is aggregated to the join key first, as the declared grain requires, so
every join is many-to-one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidemark.functions import (
    digits_to_int,
    round_half_even_int,
    week_of_year_monday,
    year_month,
)
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.topk import top_groups

MONEY = "decimal(18,3)"
TOTAL = "decimal(38,3)"

ACCEPTED_ORDER_STATUSES = [
    "approved",
    "created",
    "delivered",
    "shipped",
    "canceled",
    "invoiced",
    "processing",
    "unavailable",
]

FACT_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_item_id", IntegerType()),
        StructField("product_id", StringType()),
        StructField("seller_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_purchase_ts", TimestampNTZType()),
        StructField("price", DecimalType(18, 3)),
        StructField("freight_value", DecimalType(18, 3)),
        StructField("item_revenue", DecimalType(18, 3)),
        StructField("total_payment_value", DecimalType(38, 3)),
        StructField("max_installments", IntegerType()),
        StructField("primary_payment_type", StringType()),
        StructField("days_to_delivery", LongType()),
        StructField("days_late", LongType()),
    ]
)


# ---------------------------------------------------------------- staging


def stg_customers(raw: DataFrame) -> DataFrame:
    """Latest extract per customer; zip prefix as an integer; text as stored."""
    latest = latest_per_key(raw, ["customer_id"], ["extracted_at"])
    return latest.select(
        "customer_id",
        "customer_unique_id",
        digits_to_int("customer_zip_code_prefix").alias("customer_zip_prefix"),
        "customer_city",
        "customer_state",
    )


def stg_sellers(raw: DataFrame) -> DataFrame:
    latest = latest_per_key(raw, ["seller_id"], ["extracted_at"])
    return latest.select(
        "seller_id",
        digits_to_int("seller_zip_code_prefix").alias("seller_zip_prefix"),
        "seller_city",
        "seller_state",
    )


def stg_geolocation(raw: DataFrame) -> DataFrame:
    return raw.select(
        digits_to_int("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
        F.col("geolocation_lat").cast("double").alias("lat"),
        F.col("geolocation_lng").cast("double").alias("lng"),
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        "customer_id",
        F.lower("order_status").alias("order_status"),
        F.col("order_purchase_timestamp").cast("timestamp_ntz").alias("order_purchase_ts"),
        F.col("order_approved_at").cast("timestamp_ntz").alias("order_approved_ts"),
        F.col("order_delivered_carrier_date").cast("timestamp_ntz").alias("order_delivered_carrier_ts"),
        F.col("order_delivered_customer_date").cast("timestamp_ntz").alias("order_delivered_customer_ts"),
        F.col("order_estimated_delivery_date").cast("date").alias("order_estimated_delivery_date"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").cast("timestamp_ntz").alias("shipping_limit_ts"),
        F.col("price").cast(MONEY).alias("price"),
        F.col("freight_value").cast(MONEY).alias("freight_value"),
    )


def stg_order_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        F.col("payment_sequential").cast("int").alias("payment_sequential"),
        F.lower("payment_type").alias("payment_type"),
        F.col("payment_installments").cast("int").alias("payment_installments"),
        F.col("payment_value").cast(MONEY).alias("payment_value"),
    )


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    return raw.select(
        "review_id",
        "order_id",
        F.col("review_score").cast("int").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        F.col("review_creation_date").cast("timestamp_ntz").alias("review_creation_ts"),
        F.col("review_answer_timestamp").cast("timestamp_ntz").alias("review_answer_ts"),
    )


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """English category where a translation exists, else the original name.

    The translation is a lookup table of one row per category; adaptive
    execution broadcasts it when its measured size allows.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    joined = products.join(names, "product_category_name", "left")
    return joined.select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name").alias(
            "product_category"
        ),
        round_half_even_int("product_weight_g").alias("product_weight_g"),
        round_half_even_int("product_length_cm").alias("product_length_cm"),
        round_half_even_int("product_height_cm").alias("product_height_cm"),
        round_half_even_int("product_width_cm").alias("product_width_cm"),
    )


# ---------------------------------------------------------------- intermediate


def _delivery_days(orders: DataFrame) -> DataFrame:
    delivered = F.to_date("order_delivered_customer_ts")
    return orders.withColumn(
        "days_to_delivery",
        F.datediff(delivered, F.to_date("order_purchase_ts")).cast("long"),
    ).withColumn(
        "days_late", F.datediff(delivered, F.col("order_estimated_delivery_date")).cast("long")
    )


def orders_delivery_enriched(orders: DataFrame) -> DataFrame:
    """Calendar days from purchase to delivery and from the estimate to delivery."""
    return _delivery_days(orders).select(
        "order_id",
        "order_purchase_ts",
        "order_estimated_delivery_date",
        "order_delivered_customer_ts",
        "days_to_delivery",
        "days_late",
    )


def order_payments_agg(payments: DataFrame) -> DataFrame:
    """Per order: exact total, most installments, first type by byte order, rows."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(TOTAL).alias("total_payment_value"),
        F.max("payment_installments").cast("int").alias("max_installments"),
        F.min("payment_type").alias("primary_payment_type"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


# ---------------------------------------------------------------- marts


def zip_positions(geo: DataFrame) -> DataFrame:
    """Mean position per zip prefix over all raw points, repeats included.

    Aggregated before the join so that customers and sellers meet at most one
    row per zip.
    """
    return (
        geo.filter(F.col("zip_prefix").isNotNull())
        .groupBy("zip_prefix")
        .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    )


def dim_customers(customers: DataFrame, geo: DataFrame) -> DataFrame:
    pos = zip_positions(geo).withColumnRenamed("zip_prefix", "customer_zip_prefix")
    return customers.join(pos, "customer_zip_prefix", "left").select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_prefix",
        "customer_city",
        "customer_state",
        "lat",
        "lng",
    )


def dim_sellers(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    pos = zip_positions(geo).withColumnRenamed("zip_prefix", "seller_zip_prefix")
    return sellers.join(pos, "seller_zip_prefix", "left").select(
        "seller_id", "seller_zip_prefix", "seller_city", "seller_state", "lat", "lng"
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Staged products plus the package volume in cubic metres.

    The sides are multiplied as decimals, so a product beyond the int (or long)
    range keeps its true value.
    """
    sides = [F.col(c).cast("decimal(10,0)") for c in ("product_length_cm", "product_height_cm", "product_width_cm")]
    volume = (sides[0] * sides[1] * sides[2]).cast("double") / F.lit(1_000_000.0)
    return products.withColumn("product_volume_m3", volume)


def dim_geography(geo: DataFrame) -> DataFrame:
    """Mean position per (zip, city, state) as spelled in the raw points."""
    return geo.groupBy("zip_prefix", "city", "state").agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng")
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``."""
    days = max((end - start).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def order_date_spine(orders: DataFrame) -> DataFrame:
    """One row per day of the years the orders cover.

    From January 1 of the earliest purchase's year up to, not including,
    January 1 after the latest estimated delivery. The bounds are one
    aggregate and the days are generated from them inside Spark.
    """
    bounds = orders.agg(
        F.trunc(F.min(F.to_date("order_purchase_ts")), "year").alias("start"),
        F.add_months(F.trunc(F.max("order_estimated_delivery_date"), "year"), 12).alias("end"),
    )
    days = F.sequence(F.col("start"), F.date_sub(F.col("end"), 1))
    return bounds.filter(F.col("start").isNotNull()).select(F.explode(days).alias("date_day"))


def dim_date(spine: DataFrame) -> DataFrame:
    d = F.col("date_day")
    return spine.select(
        d,
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        year_month(d).alias("year_month"),
        week_of_year_monday(d).alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def fact_order_items(
    items: DataFrame, orders: DataFrame, payments_agg: DataFrame
) -> DataFrame:
    """One row per staged item with order, payment and delivery attributes.

    The delivery days derive from the same order rows, so orders are joined
    once. All joins are on ``order_id`` and many-to-one, so the item grain
    holds; payment totals repeat on each item of an order.
    """
    order_side = _delivery_days(orders).select(
        "order_id", "customer_id", "order_purchase_ts", "days_to_delivery", "days_late"
    )
    pay = payments_agg.select(
        "order_id", "total_payment_value", "max_installments", "primary_payment_type"
    )
    joined = items.join(order_side, "order_id", "left").join(pay, "order_id", "left")
    return joined.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        "order_purchase_ts",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).cast(MONEY).alias("item_revenue"),
        "total_payment_value",
        "max_installments",
        "primary_payment_type",
        "days_to_delivery",
        "days_late",
    )


def review_nps(reviews: DataFrame, by=None) -> DataFrame:
    """Reviews, promoters (5), detractors (1-3) and the score per group.

    The group is the creation month ``year_month`` unless ``by`` (a column
    name or Column, or a list of them) says otherwise.
    ``nps = 100 * (promoters - detractors) / reviews``; a null score counts in
    reviews only.
    """
    score = F.col("review_score")
    if by is None:
        by = [year_month("review_creation_ts").alias("year_month")]
    elif not isinstance(by, (list, tuple)):
        by = [by]
    agg = reviews.groupBy(*by).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(score == 5).alias("promoters"),
        F.count_if(score.isin(1, 2, 3)).alias("detractors"),
    )
    return agg.withColumn(
        "nps",
        F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("reviews"),
    )


def monthly_category_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Items and exact revenue per purchase month and product category.

    The fact rows are first summed per (month, product), which is where the
    volume is; only those partial sums meet the product dimension.
    """
    per_product = (
        fact.filter(F.col("order_purchase_ts").isNotNull())
        .groupBy(year_month("order_purchase_ts").alias("year_month"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("item_revenue").alias("revenue"),
        )
    )
    cats = products.select("product_id", "product_category")
    joined = per_product.join(cats, "product_id", "left")
    return joined.groupBy("year_month", "product_category").agg(
        F.sum("items").cast("long").alias("items"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
    )


def seller_late_delivery(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered and late items per seller, late share and mean delivery days.

    The aggregate runs before the join to the seller dimension, and its map-side
    partial aggregation keeps a seller with a large share of the items from
    landing on one task.
    """
    delivered = fact.filter(F.col("days_late").isNotNull())
    per_seller = delivered.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_items"),
        F.count_if(F.col("days_late") > 0).alias("late_items"),
        F.avg("days_to_delivery").alias("mean_days_to_delivery"),
    )
    states = sellers.select("seller_id", "seller_state")
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "delivered_items",
        "late_items",
        (F.col("late_items") / F.col("delivered_items")).alias("late_share"),
        "mean_days_to_delivery",
    )


def top_nations_by_order_value(
    orders: DataFrame, customers: DataFrame, nations: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` nations whose customers' orders have the largest total value.

    Orders are summed per customer before the customer join, so the join sees
    one row per customer instead of one per order. Sums are exact decimals, so
    the totals do not depend on the order in which partitions are added.
    """
    exact = F.col("o_totalprice").cast("decimal(38,10)")
    per_customer = orders.groupBy("o_custkey").agg(F.sum(exact).alias("v"))
    with_nation = per_customer.join(
        customers.select("c_custkey", "c_nationkey"),
        per_customer["o_custkey"] == customers["c_custkey"],
    ).join(nations.select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey"))
    top = top_groups(with_nation.select(F.col("n_name").alias("nation"), "v"), "nation", "v", n, "total_value")
    return top.select("rank", "nation", F.col("total_value").cast("double").alias("total_value"))



def geography_coverage(customers: DataFrame, sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Per entity kind and state: how many have a zip prefix with geolocation points.

    The points are reduced to their distinct zip prefixes before the semi-join
    test, so each customer or seller meets at most one row.
    """
    zips = geo.filter(F.col("zip_prefix").isNotNull()).select("zip_prefix").distinct().withColumn(
        "_known", F.lit(True)
    )

    def side(df: DataFrame, kind: str, zip_col: str, state_col: str) -> DataFrame:
        marked = df.join(zips.withColumnRenamed("zip_prefix", zip_col), zip_col, "left")
        return marked.groupBy(F.col(state_col).alias("state")).agg(
            F.count(F.lit(1)).alias("entities"),
            F.count_if(F.col("_known").isNull()).alias("without_geo"),
        ).withColumn("entity", F.lit(kind))

    both = side(customers, "customer", "customer_zip_prefix", "customer_state").unionByName(
        side(sellers, "seller", "seller_zip_prefix", "seller_state")
    )
    return both.select(
        "entity",
        "state",
        "entities",
        "without_geo",
        (F.lit(1.0) - F.col("without_geo") / F.col("entities")).alias("coverage_share"),
    )


def fulfilment_funnel(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders reaching approval, carrier and customer, and lags.

    Lags are means over the orders that reached the step: hours to approval,
    days from purchase to carrier and calendar days to delivery.
    """
    o = _delivery_days(orders)
    hours = F.timestamp_diff("SECOND", F.col("order_purchase_ts"), F.col("order_approved_ts")) / 3600.0
    to_carrier = F.datediff(F.to_date("order_delivered_carrier_ts"), F.to_date("order_purchase_ts"))
    return o.groupBy(year_month("order_purchase_ts").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_approved_ts").alias("approved"),
        F.count("order_delivered_carrier_ts").alias("shipped"),
        F.count("order_delivered_customer_ts").alias("delivered"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled"),
        F.avg(hours).alias("mean_approval_hours"),
        F.avg(to_carrier).alias("mean_days_to_carrier"),
        F.avg("days_to_delivery").alias("mean_days_to_delivery"),
    )
