"""Odd values that jobs must read exactly: payloads, references, times, repeated keys, stored results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from millrace.plans import devices, messages, shop
from millrace.plans.customers import purchase_ref_id
from millrace.sources.broker import bad_messages, decode_topic
from millrace.sources.landing import LANDING_SCHEMAS


def test_only_one_json_object_is_a_payload(spark):
    # Made-up payloads; only the first three are single JSON objects with the right types.
    payloads = ['{"user_id": "u", "action": "x"}', "{}", ' {"other": [1, {"a": "}"}]} ', '{"user_id":"u"} x',
                '{"user_id":"u"}{"user_id":"v"}', '{"user_id":"u"},{"user_id":"v"}', "{'user_id':'u'}", '{"user_id": 5}',
                '{"user_id":"u"', "[]", "null", "", None, '{"timestamp": "2024-01-01T00:00:00\\n"}']
    rows = [("user_activity", 0, i, dt.datetime(2024, 1, 1), None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, LANDING_SCHEMAS["broker_messages"])
    assert {r["kafka_offset"] for r in decode_topic(df, "user_activity").collect()} == {0, 1, 2}
    assert {r["kafka_offset"] for r in bad_messages(df).collect()} == set(range(3, len(payloads)))
    nan = spark.createDataFrame([("transactions", 0, 1, None, None, '{"amount": NaN}')], LANDING_SCHEMAS["broker_messages"])
    assert decode_topic(nan, "transactions").isEmpty()


def test_purchase_references_are_whole_numbers(spark):
    refs = ["123.0", "123", "122.9999999", "12345678901234567890", "x", None]
    df = spark.createDataFrame([(r,) for r in refs], "ref string")
    assert [r[0] for r in df.select(purchase_ref_id(F.col("ref"))).collect()] == [123, 123, None, None, None, None]


def test_mart_job_returns_what_it_stored(spark, small_dir, scratch):
    target = f"{scratch}/mart"
    shop.sales_mart_job(spark, small_dir, target)
    again = shop.sales_mart_job(spark, small_dir, target)
    stored = spark.read.parquet(target)
    assert again.count() == stored.count() > 0
    assert [r[0] for r in again.select("load_date").distinct().collect()] == [r[0] for r in stored.select("load_date").distinct().collect()]


def test_quarantine_is_replaced(spark, small_dir, scratch):
    counts = [messages.bad_messages_job(spark, small_dir, f"{scratch}/bad").count() for _ in range(2)]
    assert counts[0] == counts[1]


def test_checkpoint_mode_computes_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(x):
        seen.add(1)
        return x

    kept = devices._materialize(spark.range(50).select(counted("id").alias("id")), "checkpoint")
    kept.count()
    kept.count()
    assert seen.value == 50
