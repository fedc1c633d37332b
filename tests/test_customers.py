"""Customer mart rules on small hand-made tables."""

import datetime as dt
from decimal import Decimal

from millrace.plans import customers
from millrace.sources.landing import LANDING_SCHEMAS


def _tables(spark):
    # Made-up shop rows for the test.
    t = {
        "shop_users": [(1, "A", "B", "a@x", None, None, "Gold"), (2, "C", "D", "c@x", None, None, "bronze"),
                       (3, "E", "F", "e@x", None, None, None)],
        "customer_contacts": [(1, "sms", 2), (1, "email", 1), (1, None, 3), (1, "email", 1), (9, "post", 1)],
        "shop_orders": [(100, 1, dt.datetime(2024, 1, 2), Decimal("30.00"), None, None),
                        (101, 2, dt.datetime(2024, 1, 1), Decimal("5.00"), None, None),
                        (102, 99, dt.datetime(2024, 1, 1), Decimal("5.00"), None, None)],
        "order_details": [(1000, 100, 10, 2, Decimal("10"), Decimal("20")), (1000, 100, 10, 2, Decimal("10"), Decimal("20")),
                          (1001, 100, 11, 1, Decimal("10"), Decimal("10")), (1002, 101, 12, 1, Decimal("5"), Decimal("5")),
                          (1003, 102, 10, 1, Decimal("5"), Decimal("5"))],
        "catalog_products": [(10, "Lamp", None, 1, Decimal("10.00"), 1, None, "Lamp|"),
                             (11, "Lamp", None, 2, Decimal("0.01"), 1, None, "Lamp|"),
                             (12, "Cup", None, None, Decimal("5.00"), 1, None, "Cup|")],
        "product_categories": [(1, "Home", None), (2, "Garden", None)],
        "customer_feedback": [(1, "product", "1000.0", None, 8, "nice"), (2, "product", "1000", None, 4, None),
                              (3, "product", "n/a", None, 9, "x"), (4, "service", None, 1, 6, "ok"),
                              (5, "service", None, 1, None, "later"), (6, "product", "1001.5", None, 9, "y")],
    }
    return {k: spark.createDataFrame(v, LANDING_SCHEMAS[k]) for k, v in t.items()}


def test_contact_lists_in_preference_order(spark):
    got = {r["customer_id"]: (r["contacts"], r["contact_count"]) for r in customers.contact_lists(_tables(spark)["customer_contacts"]).collect()}
    assert got == {1: ("email, email, sms", 3), 9: ("post", 1)}


def test_mart_reduces_one_to_many_sides(spark):
    rows = customers.customer_mart(_tables(spark)).collect()
    by_key = {(r["user_id"], r["order_detail_id"]): r for r in rows}
    assert set(by_key) == {(1, 1000), (1, 1001), (2, 1002), (3, None)}
    first = by_key[(1, 1000)]
    assert (first["discount"], first["contacts"], first["product_rating"], first["review"]) == (5, "email, email, sms", 8, "nice")
    assert (first["service_rating"], first["service_comment"]) == (None, "later")
    assert by_key[(2, 1002)]["discount"] == 0 and by_key[(2, 1002)]["category_name"] is None


def test_metrics(spark):
    got = {r["user_id"]: r for r in customers.customer_metrics(_tables(spark)).collect()}
    # 2 x 10.00 + 1 x 0.01 = 20.01; 5% off = 19.0095 -> 19.01 (half to even)
    assert (got[1]["purchase_count"], got[1]["net_spend"], got[1]["review_count"]) == (2, Decimal("19.01"), 1)
    assert (got[3]["purchase_count"], got[3]["net_spend"], got[3]["review_count"]) == (0, Decimal("0.00"), 0)


def test_ratings_popularity_and_shares(spark):
    t = _tables(spark)
    ratings = {r["product_name"]: (r["avg_rating"], r["rating_count"]) for r in customers.product_ratings(t).collect()}
    assert ratings == {"Lamp": (Decimal("8.00"), 1), "Cup": (None, 0)}
    by_id = {r["product_id"]: r["rating_count"] for r in customers.product_ratings(t, by_id=True).collect()}
    assert by_id == {10: 1, 11: 0, 12: 0}
    assert dict(customers.category_popularity(t).collect()) == {"Home": 2, "Garden": 1}
    shares = {(r["user_id"], r["category_name"]): r["share_pct"] for r in customers.category_shares(t).collect()}
    assert shares == {(1, "Home"): Decimal("99.95"), (1, "Garden"): Decimal("0.05"),
                      (99, "Home"): Decimal("100.00"), (99, "Garden"): Decimal("0.00")}


def test_first_purchases_ranked(spark):
    t = _tables(spark)
    got = [(r["user_id"], r["rank"], r["order_detail_id"]) for r in
           customers.first_purchases(t["shop_orders"], t["order_details"], 1).orderBy("user_id").collect()]
    assert got == [(1, 1, 1000), (2, 1, 1002), (99, 1, 1003)]


def test_shares_add_up_to_100(spark, small_dir):
    from millrace.sources.landing import read_tables
    shares = customers.category_shares(read_tables(spark, small_dir, customers.MART_TABLES)).toPandas()
    totals = shares.groupby("user_id")["share_pct"].apply(lambda s: float(sum(s)))
    per_user = shares.groupby("user_id").size()
    assert ((totals - 100).abs() <= 0.005 * per_user + 1e-9).all()
