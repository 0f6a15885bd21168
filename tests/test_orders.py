"""Marts about whole orders and the lateness model."""

from __future__ import annotations

import datetime as dt
import itertools
import logging
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidemark.jobs.warehouse import Models
from tidemark.plans import order_marts


@pytest.mark.parametrize("block", [3, 500])
def test_pairs_of_products_match_brute_force_with_a_large_order(spark, block):
    rng = random.Random(4)
    rows = [(f"o{rng.randrange(40)}", f"p{rng.randrange(25)}") for _ in range(300)] + [("big", f"p{k}") for k in range(60)]
    got = order_marts.products_bought_together(spark.createDataFrame(rows + rows[:50], "order_id string, product_id string"), block).collect()
    baskets: dict[str, set[str]] = {}
    for order, product in rows:
        baskets.setdefault(order, set()).add(product)
    bought = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    assert {(r.product_a, r.product_b): r.orders_both for r in got} == both and len(got) == len(both)
    for r in got:
        assert (r.orders_a, r.orders_b) == (bought[r.product_a], bought[r.product_b])
        assert r.lift == pytest.approx(r.orders_both * len(baskets) / (r.orders_a * r.orders_b))


def test_an_order_of_thousands_of_products_is_paired_in_blocks(spark):
    rows = spark.range(2500).select(F.lit("o").alias("order_id"), F.col("id").cast("string").alias("product_id"))
    assert order_marts.products_bought_together(rows).agg(F.count("*"), F.max("orders_both")).first()[:] == (2500 * 2499 // 2, 1)
