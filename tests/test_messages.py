"""Broker decoding, activity ranking, suspicious transactions and the ledger."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F
from millrace.plans import messages
from millrace.sources.broker import bad_messages, decode_topic
from millrace.sources.landing import LANDING_SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def _msgs(spark, topic, payloads):
    rows = [(topic, 0, i, T0 + dt.timedelta(seconds=i), None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, LANDING_SCHEMAS["broker_messages"])


def test_decoding_checks_field_types(spark):
    # Made-up payloads, several of them deliberately malformed.
    payloads = ['{"transaction_id": 1, "user_id": 2, "amount": 3.5, "timestamp": "2023-02-02T13:29:23.744058", "location": "x"}',
                '{"transaction_id": 1, "amount": "3.5"}', '{"transaction_id": 1.0}', '{"location": 5}',
                '{"timestamp": "2023-02-02 13:29:23"}', '{"transaction_id": 1, "ti', '{}', '[1]', None,
                '{"ts": "2023-01-01T00:00:00", "note": "xxx"}', '{"transaction_id": 99999999999}', '{"amount": 7}']
    df = _msgs(spark, "transactions", payloads)
    good = {r["kafka_offset"] for r in decode_topic(df, "transactions").collect()}
    assert good == {0, 6, 9, 11}
    bad = {r["kafka_offset"] for r in bad_messages(df).collect()}
    assert bad == set(range(len(payloads))) - good
    row = decode_topic(df, "transactions").filter("kafka_offset = 0").first()
    assert (row["transaction_id"], row["user_id"], row["amount"], row["location"]) == (1, 2, 3.5, "x")
    assert row["timestamp"] == dt.datetime(2023, 2, 2, 13, 29, 23, 744058)


def test_account_values_are_exact_decimals(spark):
    df = _msgs(spark, "account_ops", ['{"account": "A", "seq": 1, "time": "2024-01-01T00:00:00", "kind": "open", "value": 0.1}'])
    assert decode_topic(df, "account_ops").first()["value"] == Decimal("0.10")


def test_suspicious_rule_boundaries(spark):
    cases = [(1000.00, "12:00:00"), (1000.01, "12:00:00"), (10.0, "22:59:59"), (10.0, "23:00:00"),
             (10.0, "04:59:59"), (10.0, "05:00:00"), (None, "01:00:00"), (2000.0, None)]
    payloads = [json.dumps({k: v for k, v in {"transaction_id": 1000 + i, "user_id": 7 if i else 8, "amount": a,
                                              "timestamp": f"2024-01-01T{t}" if t else None}.items()})
                for i, (a, t) in enumerate(cases)]
    tx = messages.parsed(_msgs(spark, "transactions", payloads), "transactions")
    holders = spark.createDataFrame([(7, "Ann", "Addr", None)], LANDING_SCHEMAS["card_holders"])
    got = {r["kafka_offset"]: r for r in messages.suspicious(tx, holders).collect()}
    assert sorted(got) == [1, 3, 4, 6, 7]
    assert got[1]["name"] == "Ann"
    unknown = messages.suspicious(tx, holders.limit(0)).collect()
    assert all(r["name"] is None for r in unknown)
    for r in messages.as_json_messages(messages.suspicious(tx, holders)).collect():
        value = json.loads(r["value"])
        if "timestamp" in value:
            assert dt.datetime.fromisoformat(value["timestamp"]) == got[r["kafka_offset"]]["timestamp"]
        assert value.get("amount") == got[r["kafka_offset"]]["amount"]


def test_top_users_ties_go_to_first_seen(spark):
    users = ["b", "a", "a", "b", "c", "d"]
    payloads = [json.dumps({"user_id": u, "action": "click"}) for u in users]
    top = messages.top_users(messages.parsed(_msgs(spark, "user_activity", payloads), "user_activity")).collect()
    assert [(r["rank"], r["user_id"], r["actions"]) for r in top] == [(1, "b", 2), (2, "a", 2), (3, "c", 1)]


def _ops(spark, rows):
    return spark.createDataFrame(
        [("A", i + 1, T0 + dt.timedelta(minutes=i), k, None if v is None else Decimal(str(v))) for i, (k, v) in enumerate(rows)],
        "account string, seq bigint, time timestamp_ntz, kind string, value decimal(18,2)")


def test_operations_keep_earliest_copy(spark):
    payload = '{"account": "A", "seq": 1, "time": "2024-01-01T00:00:00", "kind": "open", "value": 5}'
    df = _msgs(spark, "account_ops", [payload, payload])
    ops = messages.account_operations(messages.parsed(df, "account_ops")).collect()
    assert len(ops) == 1
