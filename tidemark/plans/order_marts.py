"""Marts about orders as wholes: the core dashboard, products bought together and returning buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import year_month
from tidemark.plans.warehouse import TOTAL

# Pairs of products are formed within blocks of an order of at most this many products.
BASKET_BLOCK = 500


def core_kpis(fact: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, items, revenue, delivery and review figures in total and per value of four dimensions.

    ``mean_days_to_delivery``, ``mean_days_late`` and ``nps`` count each order of a group once, and its reviews with it, however many of
    its items belong to the group. So items are first added up per group and order, then orders per group. Reviews are counted per order
    beforehand. In each dimension, items and revenue add up to the total.
    """
    per_order = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.count_if(F.col("review_score") == 5) - F.count_if(F.col("review_score").isin(1, 2, 3))).alias("balance"))
    rows = (
        fact.join(per_order, "order_id", "left")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(products.select("product_id", "product_category"), "product_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    )
    values = {
        "total": F.lit(None).cast("string"), "purchase_month": year_month("order_purchase_ts"), "customer_state": F.col("customer_state"),
        "product_category": F.col("product_category"), "seller_state": F.col("seller_state"),
    }
    groups = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in values.items()]))
    of_order = ["days_to_delivery", "days_late", "reviews", "balance"]
    orders = rows.select(groups.alias("g"), "order_id", "item_revenue", *of_order).groupBy("g.dimension", "g.value", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("item_revenue").alias("revenue"), *[F.max(c).alias(c) for c in of_order])
    return orders.groupBy("dimension", "value").agg(
        F.count("order_id").alias("orders"), F.sum("items").alias("items"), F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.avg("days_to_delivery").alias("mean_days_to_delivery"), F.avg("days_late").alias("mean_days_late"),
        (F.lit(100.0) * F.sum("balance") / F.sum("reviews")).alias("nps"))


def products_bought_together(items: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every pair of products that share an order, with how often, and their lift over chance.

    An order with more than ``block`` products is split into blocks of about that size, and each two blocks are paired on their own,
    so that no task forms all pairs of a large order.
    """
    baskets = items.select("order_id", "product_id").distinct()
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = baskets.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def side(name: str, low: Column, high: Column) -> DataFrame:
        return placed.withColumn("other", others).where(low <= high).select("order_id", low.alias("low"), high.alias("high"), F.col("product_id").alias(name))

    own, other = F.col("own"), F.col("other")
    met = side("x", own, other).join(side("y", other, own), ["order_id", "low", "high"])
    # Within one block each pair meets twice, between two blocks once.
    met = met.where((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
    pairs = met.groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")).agg(F.count(F.lit(1)).alias("orders_both"))
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.count(F.lit(1)).alias("n"))
    for p in "ab":
        pairs = pairs.join(bought.select(F.col("product_id").alias(f"product_{p}"), F.col("n").alias(f"orders_{p}")), f"product_{p}")
    pairs = pairs.withColumn("n", total.scalar())
    lift = F.col("orders_both") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def repeat_buyer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first order: how many of its buyers ordered again in each later month.

    A buyer's months are gathered as a set, which is as small as the number of months, so a buyer with very
    many orders is combined before the shuffle.
    """
    ts = F.col("order_purchase_ts")
    placed = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id").where(ts.isNotNull())
    buyers = placed.groupBy("customer_unique_id").agg(F.collect_set((F.year(ts) * 12 + F.month(ts) - 1).cast("int")).alias("months"))
    first = F.array_min("months")
    seen = buyers.select(first.alias("first"), F.explode("months").alias("month"))
    counts = seen.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("buyers"))
    sizes = buyers.groupBy(first.alias("first")).agg(F.count(F.lit(1)).alias("cohort_size"))
    month = F.date_format(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)), "yyyy-MM")
    return counts.join(sizes, "first").select(
        month.alias("cohort_month"), "months_since", "buyers", "cohort_size", (F.col("buyers") / F.col("cohort_size")).alias("share"))
