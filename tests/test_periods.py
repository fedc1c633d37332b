"""Daily summaries, the repeat-purchase curve and the as-of join on made-up rows and on the test tables."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from millrace.operators.asof import latest_before
from millrace.plans import messages, periods
from millrace.sources.landing import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_are_within_the_stated_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    for name in ("shop_orders", "order_details"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}/{name}.parquet'")
    want = {r[:2]: r[2:] for r in con.execute(periods.MART_PERIODS_SQL).fetchall()}
    rows = periods.mart_periods_job(spark, path).collect()
    assert {(r["period"], r["first_day"]) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        lines, customers, amounts = want[r["period"], r["first_day"]]
        assert r["line_count"] == lines
        assert abs(r["customers"] - customers) <= 0.05 * customers
        for side in (sum(a <= r["median_amount"] for a in amounts), sum(a >= r["median_amount"] for a in amounts)):
            assert side >= 0.48 * lines


def test_any_span_is_answered_from_the_summaries(spark, small_dir):
    orders, lines = (read_table(spark, small_dir, n) for n in ("shop_orders", "order_details"))
    summaries = periods.daily_summaries(orders, lines).cache()
    span = (dt.date(2023, 3, 17), dt.date(2023, 5, 2))
    spans = spark.createDataFrame([("a", *span), ("none", dt.date(1990, 1, 1), dt.date(1990, 1, 9))],
                                  "name string, first_day date, last_day date")
    rows = periods.span_sales(summaries, spans).collect()
    within = lines.distinct().join(orders.filter(F.to_date("order_date").between(*span)), "order_id")
    assert [(r["name"], r["line_count"]) for r in rows] == [("a", within.count())]


def test_repeat_curve_of_the_hand_worked_example(spark):
    day = lambda n: dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=n)
    # Three customers order again after 0, 2 and 5 days; one has waited for 3 days when the table ends.
    orders = [(1, 1, day(0)), (2, 1, day(0)), (3, 2, day(0)), (4, 2, day(2)), (5, 2, day(4)), (6, 3, day(1)), (7, 3, day(6)),
              (8, 4, day(3)), (9, None, day(30)), (10, 4, None)]
    rows = periods.repeat_purchase_curve(spark.createDataFrame(orders, "order_id long, user_id long, order_date timestamp_ntz"))
    assert [tuple(r) for r in rows.orderBy("days").collect()] == [(0, 4, 1, 0.75), (2, 3, 1, 0.5), (5, 1, 1, 0.0)]


def test_purchases_find_the_login_before_them(spark):
    at = lambda hour: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
    rows = [("login", 10), ("login", 12), ("purchase", 9), ("purchase", 11), ("purchase", 12), ("purchase", 12 + 24 * 9)]
    activity = [(0, i, "u", action, at(hour)) for i, (action, hour) in enumerate(rows)] + [(1, 0, "U", "purchase", at(20))]
    found = messages.login_before_purchase(spark.createDataFrame(
        activity, "kafka_partition int, kafka_offset long, user_id string, action string, timestamp timestamp_ntz"))
    assert {(r["user_id"], r["purchase_time"]): r["seconds_since_login"] for r in found.collect()} == {
        ("u", at(9)): None, ("u", at(11)): 3600, ("u", at(12)): 0, ("u", at(12 + 24 * 9)): 24 * 9 * 3600, ("U", at(20)): None}


@pytest.mark.parametrize("block", ["hour", "day", "year"])
def test_as_of_join_equals_a_plain_search(spark, block):
    draw = random.Random(4)
    when = lambda: draw.choice([None, *(dt.datetime(2024, 1, 1) + dt.timedelta(minutes=draw.randrange(6000)) for _ in range(30))])
    left = [(i, draw.choice([None, "a", "a", "a", "b", "c"]), when()) for i in range(400)]
    right = [(draw.choice([None, "a", "a", "b"]), when(), draw.randrange(5)) for _ in range(150)]
    found = latest_before(spark.createDataFrame(left, "id long, k string, t timestamp_ntz"),
                          spark.createDataFrame(right, "k string, s timestamp_ntz, v int"), "k", "t", "s", block=block).collect()
    assert len(found) == len(left)
    for r in found:
        earlier = [(s, v) for k, s, v in right if k is not None and k == r["k"] and s and r["t"] and s <= r["t"]]
        assert (tuple(r["latest"]) if r["latest"] else None) == max(earlier, default=None)
