"""Sales mart, day refresh, order totals and previews on hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.plans import shop
from millrace.sources.landing import LANDING_SCHEMAS

TS = dt.datetime


def _orders(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMAS["shop_orders"])


def _lines(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMAS["order_details"])


def test_mart_counts_lines_and_averages_order_total(spark):
    orders = _orders(spark, [(1, 7, TS(2024, 3, 1, 10), Decimal("50.00"), "Completed", None)])
    lines = _lines(spark, [(10, 1, 5, 1, Decimal("10.00"), Decimal("10.00")),
                           (11, 1, 5, 4, Decimal("10.00"), Decimal("40.00")),
                           (11, 1, 5, 4, Decimal("10.00"), Decimal("40.00"))])
    row = shop.sales_mart(orders, lines).first()
    assert (row["order_date_sk"], row["total_orders"], row["total_quantity"]) == (dt.date(2024, 3, 1), 2, 5)
    assert row["total_amount"] == Decimal("50.00") and row["avg_order_amount"] == Decimal("50.000000")
    assert shop.sales_mart(orders, lines, distinct_orders=True).first()["total_orders"] == 1
    assert shop.sales_mart(orders, lines, int_key=True).first()["order_date_sk"] == 20240301


def test_more_lines_make_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(shop, "LINES_PER_TASK", 10)
    orders = _orders(spark, [(i, 7, TS(2024, 3, 1), Decimal("1.00"), None, None) for i in range(200)])
    lines = _lines(spark, [(i, i, 5, 1, Decimal("1"), Decimal("1")) for i in range(200)] * 2)
    joined = shop.order_lines(orders, lines)
    assert joined.rdd.getNumPartitions() == 40 and joined.count() == 200


def test_mart_average_rounds_half_away_from_zero(spark):
    orders = _orders(spark, [(1, 7, TS(2024, 3, 1), Decimal("0.01"), None, None),
                             (2, 7, TS(2024, 3, 1), Decimal("0.02"), None, None),
                             (3, 7, TS(2024, 3, 1), Decimal("0.02"), None, None)])
    lines = _lines(spark, [(1, 1, 5, 1, Decimal("1"), Decimal("1")), (2, 2, 5, 1, Decimal("1"), Decimal("1")),
                           (3, 3, 5, 1, Decimal("1"), Decimal("1"))])
    # mean 0.05 / 3 = 0.0166666... -> 0.016667
    assert shop.sales_mart(orders, lines).first()["avg_order_amount"] == Decimal("0.016667")


def test_null_keys_form_their_own_groups(spark):
    orders = _orders(spark, [(1, None, None, Decimal("5.00"), None, None)])
    lines = _lines(spark, [(1, 1, None, 2, Decimal("2.50"), Decimal("5.00")), (2, 99, 1, 1, Decimal("1"), Decimal("1"))])
    rows = shop.sales_mart(orders, lines).collect()
    assert len(rows) == 1 and rows[0]["order_date_sk"] is None and rows[0]["product_id"] is None


def test_day_refresh_replaces_only_that_day(spark, scratch):
    orders = _orders(spark, [(1, 7, TS(2024, 3, 1, 9), Decimal("10.00"), None, None),
                             (2, 8, TS(2024, 3, 2, 9), Decimal("20.00"), None, None)])
    lines = _lines(spark, [(1, 1, 5, 1, Decimal("10"), Decimal("10.00")), (2, 2, 6, 2, Decimal("10"), Decimal("20.00"))])
    path = f"{scratch}/mart"
    shop.write_mart(shop.sales_mart(orders, lines), path)
    changed = _lines(spark, [(1, 1, 5, 3, Decimal("10"), Decimal("30.00")), (2, 2, 6, 2, Decimal("10"), Decimal("20.00"))])
    day = shop.refresh_mart_day(spark, orders, changed, path, dt.date(2024, 3, 1)).collect()
    assert [(r["total_quantity"], r["total_amount"]) for r in day] == [(3, Decimal("30.00"))]
    stored = {r["order_date_sk"]: r["total_quantity"] for r in shop.read_mart(spark, path).collect()}
    assert stored == {dt.date(2024, 3, 1): 3, dt.date(2024, 3, 2): 2}
    shop.refresh_mart_day(spark, orders, changed, path, dt.date(2024, 3, 1))
    assert shop.read_mart(spark, path).count() == 2
    # A day whose orders are gone is emptied.
    shop.refresh_mart_day(spark, orders.filter("order_id = 2"), changed, path, dt.date(2024, 3, 1))
    assert {r["order_date_sk"] for r in shop.read_mart(spark, path).collect()} == {dt.date(2024, 3, 2)}


def test_order_totals_and_defaults(spark):
    orders = _orders(spark, [(1, 7, None, Decimal("30.00"), None, None), (3, 7, TS(2024, 1, 1), Decimal("1.00"), "Odd", None)])
    lines = _lines(spark, [(1, 1, 5, 1, Decimal("10"), Decimal("10.00")), (1, 1, 5, 1, Decimal("10"), Decimal("10.00")),
                           (2, 1, 5, 2, Decimal("10"), Decimal("20.00")), (9, None, 5, 1, Decimal("1"), Decimal("1.00"))])
    got = {r["order_id"]: r for r in shop.order_totals(orders, lines).collect()}
    assert got[1]["total_amount"] == Decimal("30.00") and got[1]["line_count"] == 2 and got[1]["matches"]
    assert got[3]["total_amount"] == Decimal("0.00") and got[3]["line_count"] == 0 and not got[3]["matches"]
    stamp = dt.datetime(2025, 1, 2, 3, 4, 5)
    filled = {r["order_id"]: r for r in shop.fill_order_defaults(orders, stamp).collect()}
    assert filled[1]["status"] == "Pending" and filled[1]["order_date"] == stamp
    assert filled[3]["status"] == "Odd" and filled[3]["order_date"] == TS(2024, 1, 1)


def test_head_tail_and_date_ranges(spark):
    orders = _orders(spark, [(i, 1, TS(2022, 2, 3), Decimal("1"), None, TS(2022, 2, 4)) for i in range(1, 8)])
    ht = shop.head_tail(orders, "order_id", 5).collect()
    assert sorted(r["order_id"] for r in ht if r["end"] == "head") == [1, 2, 3, 4, 5]
    assert sorted(r["order_id"] for r in ht if r["end"] == "tail") == [3, 4, 5, 6, 7]
    days = shop.date_ranges(orders.limit(1)).collect()
    assert [(r["day"], r["day_no"]) for r in days] == [(dt.date(2022, 2, 3), 1), (dt.date(2022, 2, 4), 2)]


def test_reconcile_order_totals(spark):
    orders = _orders(spark, [(1, 7, None, Decimal("30.00"), "Completed", None),
                             (2, 7, None, Decimal("9.99"), None, None),
                             (3, 8, None, Decimal("5.00"), None, None)])
    lines = _lines(spark, [(1, 1, 5, 1, Decimal("10"), Decimal("10.00")), (1, 1, 5, 1, Decimal("10"), Decimal("10.00")),
                           (2, 1, 5, 2, Decimal("10"), Decimal("20.00")), (3, 3, 6, 1, Decimal("5"), Decimal("5.00"))])
    got = {r["order_id"]: (r["total_amount"], r["changed"]) for r in shop.reconcile_order_totals(orders, lines).collect()}
    assert got == {1: (Decimal("30.00"), False), 2: (Decimal("9.99"), False), 3: (Decimal("5.00"), False)}
    fixed = shop.reconcile_order_totals(orders.filter("order_id = 1").withColumn("total_amount", F.lit(Decimal("1.00"))), lines)
    assert [(r["total_amount"], r["changed"]) for r in fixed.collect()] == [(Decimal("30.00"), True)]
