"""Device-sales reports, the seeded sample and the synthesizer."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from millrace.plans import devices
from millrace.sources.landing import LANDING_SCHEMAS


def _sales(spark, rows):
    # Made-up device sales for the test; each case overrides a few fields.
    base = dict(customer_id=1, age=30, gender="Male", loyalty_member="No", product_type="Phone", sku="S1",
                rating=3, order_status="Completed", payment_method="PayPal", total_price=10.0, unit_price=10.0,
                quantity=1, purchase_date="2024-09-03", shipping_type="Standard", addons="Accessory",
                addons_cnt=1.0, addon_total=5.0)
    cols = [c.split(" ")[0] for c in LANDING_SCHEMAS["device_sales"].split(", ")]
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows], LANDING_SCHEMAS["device_sales"])


def test_one_addon_filter(spark):
    df = _sales(spark, [{"addons": "a"}, {"addons": "a,b"}, {"addons": None}, {"addons": ""}, {"addons": "Accessory,"},
                        {"addons": " , a"}, {"addons": "a", "purchase_date": "2024-9-3"}, {"addons": "a", "purchase_date": "2024-09-04"}])
    got = sorted((r["addons"], r["purchase_date"]) for r in devices.one_addon_sales(df).collect())
    assert got == [(" , a", dt.date(2024, 9, 3)), ("Accessory,", dt.date(2024, 9, 3)), ("a", dt.date(2024, 9, 3)),
                   ("a", dt.date(2024, 9, 3))]


def test_price_spread_groupings(spark):
    df = _sales(spark, [{"age": 30, "gender": "Male", "unit_price": 10.0}, {"age": 30, "gender": "Male", "unit_price": 15.0},
                        {"age": None, "gender": "Female", "unit_price": 7.0}])
    rows = {(r["grouping"], r["age"], r["gender"]): r["unit_price_diff"]
            for r in devices.price_spread(devices.one_addon_sales(df)).collect()}
    assert rows == {("gender", None, "Male"): 5.0, ("gender", None, "Female"): 0.0, ("age", 30, None): 5.0,
                    ("age", None, None): 0.0, ("age_gender", 30, "Male"): 5.0, ("age_gender", None, "Female"): 0.0}


def test_payment_reports_ignore_case(spark):
    df = _sales(spark, [{"payment_method": "PayPal"}, {"payment_method": "Paypal"}, {"payment_method": "Cash", "customer_id": 2},
                        {"payment_method": None, "customer_id": 3, "addon_total": None}, {"payment_method": "cash"}])
    assert sorted(r[0] or "" for r in devices.payment_methods(df).collect()) == ["", "cash", "paypal"]
    mix = dict(devices.payment_mix(df).collect())
    assert mix == {"paypal": 2, "cash": 2}
    summary = {r["customer_id"]: r for r in devices.customer_summary(df).collect()}
    assert summary[1]["preferred_payment_method"] == "paypal"
    assert summary[3]["preferred_payment_method"] is None and summary[3]["addon_spend"] == 0.0


def test_addon_items_and_periods(spark):
    df = _sales(spark, [{"addons": "Accessory, Impulse Item,", "purchase_date": "2023-9-30"},
                        {"addons": "Accessory,Accessory", "purchase_date": "2024-09-01", "addon_total": 1.0},
                        {"addons": None, "purchase_date": "n/a"}])
    assert dict(devices.addon_item_counts(df).collect()) == {"Accessory": 3, "Impulse Item": 1}
    assert dict(devices.addons_by_period(df, "month").collect()) == {9: 6.0}
    assert sorted(tuple(r) for r in devices.addons_by_period(df, "year_month").collect()) == [(2023, 9, 5.0), (2024, 9, 1.0)]


def test_sample_is_seeded_and_partition_free(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/device_sales.parquet")
    a = sorted(r[0] for r in devices.sample_customers(sales, 10, 5).collect())
    b = sorted(r[0] for r in devices.sample_customers(sales.repartition(7), 10, 5).collect())
    c = sorted(r[0] for r in devices.sample_customers(sales, 10, 6).collect())
    assert a == b and len(set(a)) == 10 and a != c


def test_materialised_copies_are_released(spark, small_dir):
    import glob

    from millrace.session import checkpoint_root
    devices.price_spread_materialized_job(spark, small_dir).collect()
    root = checkpoint_root(spark).removeprefix("file:")
    assert glob.glob(f"{root}/millrace/price_spread_modes-*") and not glob.glob(f"{root}/millrace/kept_sales-*")
