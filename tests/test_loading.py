"""Constraint audit, guarded loads, serial ids, profiles and stores."""

from pyspark.sql import functions as F

from millrace.operators.ids import assign_serial_ids, next_id_after
from millrace.operators.profile import profile_table
from millrace.operators.quality import SHOP_RULES, audit_table, check_rows
from millrace.sources.landing import LANDING_SCHEMAS


def _users(spark):
    # Made-up users for the test, including deliberately invalid ones.
    return spark.createDataFrame([
        (1, "A", "B", "a@x", "123", None, "Gold"),
        (2, None, "B", "b@x", None, None, None),
        (3, "C", "D", "c@x", "1" * 21, None, "Gold"),
        (4, "E", "F", "dup@x", None, None, "gold"),
        (5, "G", "H", "dup@x", None, None, None),
        (6, "I", "J", "dup@x", None, None, "None"),
        (6, "K", "L", " dup@x", None, None, "Silver"),
    ], LANDING_SCHEMAS["shop_users"])


def test_check_rows_reasons_in_rule_order(spark):
    got = {(r["user_id"], r["first_name"]): r["reason"] for r in check_rows(_users(spark), SHOP_RULES["shop_users"]).collect()}
    assert got[(1, "A")] is None
    assert got[(2, None)] == "not_null"
    assert got[(3, "C")] == "length:phone"
    assert got[(4, "E")] == "domain:loyalty_status"
    assert got[(5, "G")] == "unique:email" and got[(6, "I")] == "unique:email"
    assert got[(6, "K")] is None


def test_audit_counts_every_rule(spark):
    users = _users(spark)
    audit = {r["rule"]: r["violations"] for r in audit_table("shop_users", users, SHOP_RULES["shop_users"], {}).collect()}
    assert audit == {"pk": 2, "not_null:first_name": 1, "not_null:last_name": 0, "not_null:email": 0,
                     "unique:email": 3, "length:phone": 1, "domain:loyalty_status": 1}


def test_foreign_keys_count_orphans(spark):
    cats = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 9), (3, "c", None)],
                                 LANDING_SCHEMAS["product_categories"])
    audit = {r["rule"]: r["violations"] for r in audit_table(
        "product_categories", cats, SHOP_RULES["product_categories"], {"product_categories": cats}).collect()}
    assert audit["fk:parent_category_id"] == 1 and audit["pk"] == 2


def test_serial_ids_continue_without_gaps(spark):
    target = spark.range(1, 41).withColumnRenamed("id", "product_id")
    batch = spark.range(0, 1000, 1, 7).withColumn("x", F.col("id") % 3)
    start = next_id_after(target, "product_id")
    ids = [r[0] for r in assign_serial_ids(batch, start).select("new_id").collect()]
    assert sorted(ids) == list(range(41, 1041))
    again = [r[0] for r in assign_serial_ids(batch.repartition(3), start).select("new_id").collect()]
    assert sorted(again) == sorted(ids)


def test_profile(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "a bigint, b string")
    rows = {r["column_name"]: r for r in profile_table("t", df).collect()}
    assert (rows["a"]["position"], rows["a"]["data_type"], rows["a"]["row_count"], rows["a"]["non_null_count"]) == (1, "bigint", 2, 2)
    assert (rows["b"]["position"], rows["b"]["non_null_count"]) == (2, 1)
