"""Decoding of landed broker messages into typed records, with bad messages set aside.

Each payload is parsed once, keeping only the topic's known fields, each as a VARIANT
(so unknown and oversized fields are skipped by the parser instead of being copied).
Every known field's JSON type is then checked (an integer must be a JSON integer, a
number any JSON number, a text a JSON string, a time an ISO local date-time string)
and only then extracted.  Unknown fields are
ignored and absent or JSON-null fields give NULL.  A payload that is not a JSON
object, or gives a known field the wrong type, is bad; bad messages stay selectable
instead of failing the job.

A message is one (topic, partition, offset): repeated rows of it count once, while a
redelivery at another offset is another message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field name and declared type of each topic's payload, in output order.
TOPIC_FIELDS: dict[str, list[tuple[str, str]]] = {
    "transactions": [("transaction_id", "int"), ("user_id", "bigint"), ("amount", "double"),
                     ("timestamp", "timestamp"), ("location", "string")],
    "user_activity": [("user_id", "string"), ("action", "string"), ("timestamp", "timestamp")],
    "account_ops": [("account", "string"), ("seq", "bigint"), ("time", "timestamp"), ("kind", "string"),
                    ("value", "decimal(18,2)")],
}

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

# ISO local date-time: date 'T' hours:minutes, optional seconds and fraction, no zone.
ISO_LOCAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a row are identical."""
    return messages.dropDuplicates(MESSAGE_KEY)


def _with_parsed(messages: DataFrame, topics: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``_j``: the payload parsed once into the known fields of
    ``topics`` (as VARIANTs), or null if it is not one JSON object.

    The payload is read as the first item of an array whose second one is a marker. Text after
    the object, a second object or a cut one changes what follows it, so the marker shows them all.

    The parse sits behind a one-row generator so that every later field reference reads
    the same parsed struct instead of being rewritten into a parse of its own.
    """
    names: list[str] = []
    for topic in topics:
        names += [n for n, _ in TOPIC_FIELDS[topic] if n not in names]
    fields = ", ".join(f"`{n}`: variant" for n in names)
    items = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit(',{"_end":true}]')),
                        f"array<struct<{fields}, `_end`: boolean>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    rows = messages.select(*keep, F.inline(F.array(F.struct(items.alias("_items")))))
    whole = (F.size("_items") == 2) & F.get("_items", F.lit(1))["_end"]
    return rows.select(*keep, F.when(whole, F.get("_items", F.lit(0))).alias("_j"))


def _type_ok(kind: Column, declared: str, raw: Column) -> Column:
    """Whether a present, non-null JSON value has the declared type."""
    if declared in ("int", "bigint"):
        ok = kind == "BIGINT"
        if declared == "int":
            ok = ok & F.try_variant_get(raw, "$", "bigint").between(-(2 ** 31), 2 ** 31 - 1)
        return ok
    if declared == "double" or declared.startswith("decimal"):
        return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    if declared == "string":
        return kind == "STRING"
    if declared == "timestamp":
        text = F.try_variant_get(raw, "$", "string")
        return (kind == "STRING") & text.rlike(ISO_LOCAL_DATE_TIME) & \
            text.try_cast("timestamp_ntz").isNotNull()
    raise ValueError(declared)


def _value(raw: Column, declared: str) -> Column:
    if declared == "timestamp":
        return F.try_variant_get(raw, "$", "string").try_cast("timestamp_ntz")
    return F.try_variant_get(raw, "$", declared)


def _decoded(parsed, topic: str) -> tuple:
    """(good condition, typed field columns) for one topic over its parsed struct."""
    good = parsed.isNotNull()
    values = []
    for name, declared in TOPIC_FIELDS[topic]:
        raw = parsed[name]
        kind = F.schema_of_variant(raw)
        present = kind.isNotNull() & (kind != "VOID")
        good = good & (~present | F.coalesce(_type_ok(kind, declared, raw), F.lit(False)))
        values.append(F.when(present, _value(raw, declared)).alias(name))
    return good, values


def decode_topic(messages: DataFrame, topic: str, keep_bad: bool = False,
                 payload_kind: str | None = None) -> DataFrame:
    """Typed records of one topic.

    ``payload_kind`` names the payload layout in ``TOPIC_FIELDS`` when the broker topic
    is named differently (it defaults to the topic name).  Returns ``kafka_partition,
    kafka_offset, arrival_time`` plus the payload fields, and with ``keep_bad`` also
    ``payload`` and ``is_bad``; otherwise only good messages.
    """
    kind = payload_kind or topic
    picked = _with_parsed(messages.filter(F.col("topic") == topic), [kind],
                          ["topic", "kafka_partition", "kafka_offset", "arrival_time", "payload"])
    good, values = _decoded(F.col("_j"), kind)
    decoded = picked.select("topic", "kafka_partition", "kafka_offset", "arrival_time", "payload",
                            (~good).alias("is_bad"), *values)
    cols = ["kafka_partition", "kafka_offset", "arrival_time"] + [n for n, _ in TOPIC_FIELDS[kind]]
    if keep_bad:
        return decoded.select("topic", *cols, "payload", "is_bad")
    return decoded.filter(~F.col("is_bad")).select(*cols)


def bad_messages(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Messages of the known topics whose payload cannot be decoded under the topic's schema.

    One pass over the messages: each row is checked against the rules of its own topic.
    """
    topics = topics or list(TOPIC_FIELDS)
    parsed = _with_parsed(messages.filter(F.col("topic").isin(topics)), topics,
                          ["topic", "kafka_partition", "kafka_offset", "payload"])
    good = F.lit(False)
    for topic in reversed(topics):
        good = F.when(F.col("topic") == topic, _decoded(F.col("_j"), topic)[0]).otherwise(good)
    return parsed.filter(~good).select("topic", "kafka_partition", "kafka_offset", "payload")
