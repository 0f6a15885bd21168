"""Warehouse models on hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import quality
from tidemark.plans import warehouse as wh


def test_zip_and_measure_casts(spark):
    customers = spark.createDataFrame(
        [("c1", "u1", "01037", "São Paulo ", "SP", dt.datetime(2017, 1, 1)),
         ("c1", "u1", "02000", "SAO PAULO", "SP", dt.datetime(2018, 1, 1)),
         ("c2", "u2", "12a45", "x", "RJ", dt.datetime(2017, 1, 1))],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, extracted_at timestamp_ntz",
    )
    got = {r["customer_id"]: r for r in wh.stg_customers(customers).collect()}
    assert got["c1"]["customer_zip_prefix"] == 2000 and got["c1"]["customer_city"] == "SAO PAULO"
    assert got["c2"]["customer_zip_prefix"] is None
    products = spark.createDataFrame(
        [("p1", "cama", 2.5, 3.5, 2.0, None), ("p2", "unknown", 1e5, 2e5, 3e5, 4e5), ("p3", None, None, None, None, None)],
        "product_id string, product_category_name string, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double",
    )
    translation = spark.createDataFrame([("cama", "bed")], "product_category_name string, product_category_name_english string")
    dims = {r["product_id"]: r for r in wh.dim_products(wh.stg_products(products, translation)).collect()}
    assert dims["p1"]["product_category"] == "bed" and dims["p1"]["product_weight_g"] == 2
    assert dims["p1"]["product_length_cm"] == 4 and dims["p1"]["product_volume_m3"] is None
    assert dims["p2"]["product_category"] == "unknown"
    assert dims["p2"]["product_volume_m3"] == pytest.approx(2e5 * 3e5 * 4e5 / 1e6)
    assert dims["p3"]["product_category"] is None


def test_delivery_days_are_calendar_days(spark):
    orders = spark.createDataFrame(
        [("o1", "c", "DELIVERED", dt.datetime(2018, 1, 1, 23), None, None, dt.datetime(2018, 1, 2, 1), dt.date(2018, 1, 5)),
         ("o2", "c", None, dt.datetime(2018, 1, 1), None, None, None, dt.date(2018, 1, 5))],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date date",
    )
    staged = wh.stg_orders(orders)
    got = {r["order_id"]: r for r in wh.orders_delivery_enriched(staged).collect()}
    assert got["o1"]["days_to_delivery"] == 1 and got["o1"]["days_late"] == -3
    assert got["o2"]["days_to_delivery"] is None and got["o2"]["days_late"] is None
    assert {r["order_status"] for r in staged.collect()} == {"delivered", None}


def test_payments_first_type_not_largest(spark):
    payments = spark.createDataFrame(
        [("o1", 1, "VOUCHER", 1, decimal.Decimal("90.00")), ("o1", 2, "credit_card", 3, decimal.Decimal("10.00"))],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(10,2)",
    )
    r = wh.order_payments_agg(wh.stg_order_payments(payments)).first()
    assert r["primary_payment_type"] == "credit_card" and r["max_installments"] == 3
    assert r["total_payment_value"] == decimal.Decimal("100.000") and r["payment_rows"] == 2


def test_dim_date_weeks_and_weekends(spark):
    d = {r["date_day"]: r for r in wh.dim_date(wh.date_spine(spark, dt.date(2016, 1, 1), dt.date(2016, 3, 2))).collect()}
    assert len(d) == 61 and dt.date(2016, 3, 2) not in d
    assert d[dt.date(2016, 1, 1)]["week_of_year"] == "00"
    assert d[dt.date(2016, 1, 4)]["week_of_year"] == "01"
    assert d[dt.date(2016, 2, 29)]["year_month"] == "2016-02"
    assert d[dt.date(2016, 1, 2)]["is_weekend"] and not d[dt.date(2016, 1, 4)]["is_weekend"]
    assert wh.date_spine(spark, dt.date(2016, 1, 2), dt.date(2016, 1, 1)).count() == 0


def test_fact_keeps_item_grain_and_contract(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p", "s", dt.datetime(2018, 1, 1), decimal.Decimal("1.10"), decimal.Decimal("0.00")),
         ("o1", 1, "p", "s", dt.datetime(2018, 1, 1), decimal.Decimal("1.10"), decimal.Decimal("0.00")),
         ("o9", 1, "p", "s", dt.datetime(2018, 1, 1), decimal.Decimal("0.00"), decimal.Decimal("0.00"))],
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(10,2), freight_value decimal(10,2)",
    )
    orders = spark.createDataFrame(
        [("o1", "c", "delivered", dt.datetime(2018, 1, 1), None, None, None, dt.date(2018, 1, 9))],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date date",
    )
    payments = spark.createDataFrame([], "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(10,2)")
    fact = wh.fact_order_items(wh.stg_order_items(items), wh.stg_orders(orders), wh.order_payments_agg(wh.stg_order_payments(payments)))
    assert fact.count() == 3
    assert quality.schema_matches(fact.schema, wh.FACT_SCHEMA)
    with pytest.raises(ValueError):
        quality.enforce_contract(fact.withColumn("extra", F.lit(1)), wh.FACT_SCHEMA)
    with pytest.raises(ValueError):
        quality.enforce_contract(fact.withColumn("price", F.col("price").cast("double")), wh.FACT_SCHEMA)
    rules = dict((r, ok) for r, _, ok in quality.schema_rules(fact.drop("days_late").schema, wh.FACT_SCHEMA))
    assert rules["days_late"] is False and rules["extra_columns"] is True


def test_checks_find_planted_violations(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), (None, "y"), (None, "y"), ("b", "RETURNED")], "k string, s string")
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    assert quality.check_not_null(df, "s").count() == 1
    parent = spark.createDataFrame([("a",)], "k string")
    assert sorted(tuple(r) for r in quality.check_relationships(df, "k", parent, "k").collect()) == [("b", 1)]
    assert [tuple(r) for r in quality.check_accepted_values(df, "s", ["x", "y"]).collect()] == [("RETURNED", 1)]
    nums = spark.createDataFrame([(1,), (-1,), (None,)], "v int")
    assert quality.check_expression(nums, "v >= 0").count() == 1
    assert {r["column_name"]: r["null_rows"] for r in quality.count_nulls(df, ["k", "s"]).collect()} == {"k": 2, "s": 1}


def test_review_nps_counts_null_scores_in_reviews_only(spark):
    reviews = spark.createDataFrame(
        [(5, dt.datetime(2018, 1, 3)), (3, dt.datetime(2018, 1, 4)), (4, dt.datetime(2018, 1, 5)), (None, dt.datetime(2018, 1, 6))],
        "review_score int, review_creation_ts timestamp_ntz",
    )
    r = wh.review_nps(reviews).first()
    assert (r["reviews"], r["promoters"], r["detractors"], r["nps"]) == (4, 1, 1, 0.0)


def test_zip_in_two_cities(spark):
    geo = spark.createDataFrame(
        [("01037", "Rio", "RJ", 1.0, 10.0), ("01037", "rio ", "RJ", 3.0, 30.0), ("01037", "Rio", "RJ", 1.0, 10.0),
         ("02000", "Sao", "SP", 5.0, 50.0)],
        "geolocation_zip_code_prefix string, geolocation_city string, geolocation_state string, "
        "geolocation_lat double, geolocation_lng double",
    )
    staged = wh.stg_geolocation(geo)
    customers = spark.createDataFrame(
        [("c1", "u1", 1037, "Rio", "RJ"), ("c2", "u2", 9999, "X", "XX"), ("c3", "u3", None, "Y", "YY")],
        "customer_id string, customer_unique_id string, customer_zip_prefix int, customer_city string, customer_state string",
    )
    got = {r["customer_id"]: (r["lat"], r["lng"]) for r in wh.dim_customers(customers, staged).collect()}
    assert got["c1"] == (pytest.approx(5 / 3), pytest.approx(50 / 3))
    assert got["c2"] == (None, None) and got["c3"] == (None, None)
    places = sorted((r["zip_prefix"], r["city"]) for r in wh.dim_geography(staged).collect())
    assert places == [(1037, "Rio"), (1037, "rio "), (2000, "Sao")]
