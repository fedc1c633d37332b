"""Batch jobs over the landed broker messages: decoding, activity ranking, suspicious
card transactions and the account ledger.

The same transforms serve the streaming jobs in ``millrace.streaming``; only the
source and the sink differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.operators.asof import latest_before
from millrace.operators.ledger import ledger
from millrace.operators.topk import counts_with_first_seen, top_k
from millrace.session import ensure_checkpoint_dir, work_path
from millrace.sources.broker import bad_messages, decode_topic
from millrace.sources.landing import read_table
from millrace.sources.stores import ParquetStore

ARRIVAL_ORDER = ["arrival_time", "kafka_partition", "kafka_offset"]
NIGHT_HOURS = [23, 0, 1, 2, 3, 4]
HOLDER_COLUMNS = ["name", "registration_address", "last_known_location"]
TRANSACTION_COLUMNS = ["kafka_partition", "kafka_offset", "transaction_id", "user_id", "amount", "timestamp",
                       "location"]


def parsed(messages: DataFrame, topic: str) -> DataFrame:
    """Good messages of one topic, one row per (partition, offset).

    Copies of a message are identical, so they decode identically: decoding first and
    de-duplicating the typed rows keeps the raw payloads out of the shuffle, and a
    whole-row distinct is a hash aggregate (a key-subset de-duplication carrying text
    columns would fall back to a sort-based aggregate).
    """
    return decode_topic(messages, topic).distinct()


def top_users(activity: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` users with the most activity messages; ties to the earliest first message."""
    counts = counts_with_first_seen(activity, "user_id", ARRIVAL_ORDER, "actions")
    return top_k(counts, "user_id", "actions", k)


def flag_suspicious(transactions: DataFrame, threshold: float = 1000.0,
                    hours: list[int] | None = None) -> DataFrame:
    """Transactions above ``threshold`` (strictly) or made in one of ``hours``."""
    hours = NIGHT_HOURS if hours is None else hours
    rule = (F.col("amount") > threshold) | F.hour("timestamp").isin(hours)
    return transactions.filter(F.coalesce(rule, F.lit(False)))


def enrich_with_holders(flagged: DataFrame, holders: DataFrame) -> DataFrame:
    """Left join to the card holders; unknown users keep NULL holder fields."""
    return (flagged.join(holders.select("user_id", *HOLDER_COLUMNS), "user_id", "left")
            .select(*TRANSACTION_COLUMNS, *HOLDER_COLUMNS))


def suspicious(transactions: DataFrame, holders: DataFrame, threshold: float = 1000.0,
               hours: list[int] | None = None) -> DataFrame:
    return enrich_with_holders(flag_suspicious(transactions, threshold, hours), holders)


def refreshed_holders(holders: DataFrame, arrivals: DataFrame, transactions: DataFrame) -> DataFrame:
    """Card holders with newly arrived ones added and last known locations from the transactions.

    The first arrival of an unknown user counts. A location comes from the user's latest transaction by event
    time that names one, so an older transaction that arrives late changes nothing.
    """
    details = F.struct(*HOLDER_COLUMNS)
    fresh = (arrivals.filter(F.col("user_id").isNotNull()).join(holders.select("user_id"), "user_id", "left_anti")
             .groupBy("user_id").agg(F.min_by(details, "arrival_no").alias("holder")).select("user_id", "holder.*"))
    everyone = holders.select("user_id", *HOLDER_COLUMNS, F.lit("existing").alias("source")).unionByName(
        fresh.withColumn("source", F.lit("appended")))
    seen = (transactions.filter(F.col("timestamp").isNotNull() & (F.col("location") != ""))
            .groupBy("user_id").agg(F.max_by("location", F.struct("timestamp", *ARRIVAL_ORDER)).alias("seen_at")))
    return everyone.join(seen, "user_id", "left").select(
        "user_id", "name", "registration_address",
        F.coalesce("seen_at", "last_known_location").alias("last_known_location"), "source")


def json_value():
    """A flagged transaction with its holder details as one JSON object text.

    NULL fields are left out; the time keeps its microseconds."""
    payload = F.struct("transaction_id", "user_id", "amount", "timestamp", "location", *HOLDER_COLUMNS)
    return F.to_json(payload, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def as_json_messages(flagged: DataFrame) -> DataFrame:
    """Each flagged transaction as the JSON message published for it."""
    return flagged.select("kafka_partition", "kafka_offset", json_value().alias("value"))


def account_operations(ops: DataFrame) -> DataFrame:
    """Distinct operations: one per (account, seq), taken from its earliest arrival."""
    first = F.min_by(F.struct("time", "kind", "value"), F.struct(*ARRIVAL_ORDER))
    return (ops.filter(F.col("account").isNotNull() & F.col("seq").isNotNull() & F.col("time").isNotNull())
            .groupBy("account", "seq").agg(first.alias("op"))
            .select("account", "seq", "op.time", "op.kind", "op.value"))


def ledger_statement(entries: DataFrame, bucket: str = "day") -> DataFrame:
    """Accepted deposits then accepted withdrawals per account, numbered from 1.

    Line numbers are assigned without one window over a whole account: rows are
    numbered inside (account, section, day) groups and shifted by the running count of
    the groups before them, which is a window over the small per-day counts only.  The
    kept rows are checkpointed once, since both the counts and the numbering read them
    and the ledger fold behind them should not run twice.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    kept = (entries.filter(F.col("accepted") & F.col("kind").isin("deposit", "withdraw"))
            .withColumn("section_no", F.when(F.col("kind") == "deposit", 0).otherwise(1))
            .withColumn("_bucket", F.to_date("time"))
            .checkpoint(eager=True))
    sizes = kept.groupBy("account", "section_no", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("account").orderBy("section_no", "_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("account", "section_no", "_bucket",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("account", "section_no", "_bucket").orderBy("time", "seq")
    numbered = (kept.withColumn("_rn", F.row_number().over(inner))
                .join(offsets, ["account", "section_no", "_bucket"]))
    return numbered.select(
        "account", (F.col("_offset") + F.col("_rn")).cast("int").alias("line"),
        F.when(F.col("section_no") == 0, "Deposit").otherwise("Withdraw").alias("section"),
        "seq", F.date_format("time", "yyyy-MM-dd HH:mm:ss").alias("time_text"), "value", "balance_after")


def final_balances(entries: DataFrame) -> DataFrame:
    """Closing balance (after the last operation by time, seq) and accept/reject counts."""
    return entries.groupBy("account").agg(
        F.max_by("balance_after", F.struct("time", "seq")).alias("balance"),
        F.count_if(F.col("accepted")).alias("accepted_ops"),
        F.count_if(~F.col("accepted")).alias("rejected_ops"))


# ---- jobs ---------------------------------------------------------------------------------

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "broker_messages")


def parse_transactions_job(spark, folder):
    return parsed(_messages(spark, folder), "transactions")


def parse_activity_job(spark, folder):
    return parsed(_messages(spark, folder), "user_activity")


def parse_account_ops_job(spark, folder):
    return parsed(_messages(spark, folder), "account_ops")


def bad_messages_job(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write the undecodable messages to a quarantine table and return them."""
    # Only the (few) bad rows are de-duplicated, so payloads of good messages never shuffle.
    bad = bad_messages(_messages(spark, folder)).distinct()
    path = quarantine or work_path(spark, "bad_messages")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.schema("topic string, kafka_partition int, kafka_offset bigint, payload string").parquet(path)


def top_users_job(spark, folder, k: int = 3):
    return top_users(parsed(_messages(spark, folder), "user_activity"), k)


def suspicious_job(spark, folder):
    return suspicious(parsed(_messages(spark, folder), "transactions"), read_table(spark, folder, "card_holders"))


def suspicious_json_job(spark, folder):
    return as_json_messages(suspicious_job(spark, folder))


def refresh_card_holders_job(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Replace the stored client table by the refreshed one and return it."""
    fresh = refreshed_holders(read_table(spark, folder, "card_holders"),
                              read_table(spark, folder, "card_holder_arrivals"),
                              parsed(_messages(spark, folder), "transactions"))
    target = ParquetStore(spark, target_root or work_path(spark, "client_store"))
    target.write(fresh, "clients")
    return target.read("clients")


def ledger_job(spark, folder):
    return ledger(account_operations(parsed(_messages(spark, folder), "account_ops")))


def login_before_purchase(activity: DataFrame) -> DataFrame:
    """Each purchase with its user's latest login up to then and the whole seconds in between.

    Users are compared as written; purchases without a login before them have NULLs. Redelivered messages
    are rows of their own.
    """
    known = activity.filter("user_id IS NOT NULL AND timestamp IS NOT NULL")
    purchases = known.filter("action = 'purchase'").select(
        "kafka_partition", "kafka_offset", "user_id", F.col("timestamp").alias("purchase_time"))
    logins = known.filter("action = 'login'").select("user_id", F.col("timestamp").alias("login_time"))
    found = latest_before(purchases, logins, "user_id", "purchase_time", "login_time")
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return found.select(*purchases.columns, "latest.login_time").withColumn(
        "seconds_since_login", F.floor((micros("purchase_time") - micros("login_time")) / 1_000_000))


def login_before_purchase_job(spark, folder):
    return login_before_purchase(parsed(_messages(spark, folder), "user_activity"))


def ledger_statement_job(spark, folder):
    return ledger_statement(ledger_job(spark, folder))


def final_balances_job(spark, folder):
    return final_balances(ledger_job(spark, folder))


# ---- the same results as DuckDB statements (used by tests) ----------------------------

_ISO = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?$"
_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "timestamp": "TIMESTAMP",
              "string": "VARCHAR", "decimal(18,2)": "DECIMAL(18,2)"}


def _duck_field_ok(name: str, declared: str) -> str:
    t = f"json_type(j, '$.{name}')"
    text = f"(j ->> '$.{name}')"
    if declared in ("int", "bigint"):
        ok = f"{t} IN ('UBIGINT', 'BIGINT')"
        if declared == "int":
            ok += f" AND TRY_CAST({text} AS HUGEINT) BETWEEN -2147483648 AND 2147483647"
    elif declared == "double" or declared.startswith("decimal"):
        ok = f"{t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
    elif declared == "string":
        ok = f"{t} = 'VARCHAR'"
    else:
        ok = f"{t} = 'VARCHAR' AND regexp_full_match({text}, '{_ISO}') AND TRY_CAST({text} AS TIMESTAMP) IS NOT NULL"
    return f"({t} IS NULL OR {t} = 'NULL' OR ({ok}))"


def _duck_decode(topic: str) -> str:
    from millrace.sources.broker import TOPIC_FIELDS
    fields = TOPIC_FIELDS[topic]
    good = " AND ".join(["j IS NOT NULL", "json_type(j) = 'OBJECT'"]
                        + [_duck_field_ok(n, d) for n, d in fields])
    values = ", ".join(f"TRY_CAST(j ->> '$.{n}' AS {_SQL_TYPES[d]}) AS \"{n}\"" for n, d in fields)
    return f"""SELECT topic, kafka_partition, kafka_offset, arrival_time, payload,
  COALESCE({good}, false) AS good, {values}
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j
      FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM broker_messages WHERE topic = '{topic}'))"""


def _duck_parsed(topic: str) -> str:
    from millrace.sources.broker import TOPIC_FIELDS
    cols = ", ".join(f'"{n}"' for n, _ in TOPIC_FIELDS[topic])
    return f"SELECT kafka_partition, kafka_offset, arrival_time, {cols} FROM ({_duck_decode(topic)}) WHERE good"


PARSE_TRANSACTIONS_SQL = _duck_parsed("transactions")
PARSE_ACTIVITY_SQL = _duck_parsed("user_activity")
PARSE_ACCOUNT_OPS_SQL = _duck_parsed("account_ops")
BAD_MESSAGES_SQL = "\nUNION ALL\n".join(
    f"SELECT topic, kafka_partition, kafka_offset, payload FROM ({_duck_decode(t)}) WHERE NOT good"
    for t in ["transactions", "user_activity", "account_ops"])

TOP_USERS_SQL = f"""WITH a AS ({PARSE_ACTIVITY_SQL}),
c AS (SELECT user_id, COUNT(*) AS actions,
      min(strftime(arrival_time, '%Y%m%d%H%M%S%f') || lpad(CAST(kafka_partition AS VARCHAR), 10, '0')
          || lpad(CAST(kafka_offset AS VARCHAR), 20, '0')) AS first_seen
      FROM a WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY actions DESC, first_seen, user_id) AS INTEGER) AS rank, user_id, actions
FROM c ORDER BY actions DESC, first_seen, user_id LIMIT 3"""

SUSPICIOUS_SQL = f"""WITH t AS ({PARSE_TRANSACTIONS_SQL})
SELECT t.kafka_partition, t.kafka_offset, t.transaction_id, t.user_id, t.amount, t."timestamp", t.location,
       h.name, h.registration_address, h.last_known_location
FROM t LEFT JOIN card_holders h ON h.user_id = t.user_id
WHERE COALESCE(t.amount > 1000, false) OR COALESCE(hour(t."timestamp") IN (23, 0, 1, 2, 3, 4), false)"""

_FIRST_COPIES = f"""p AS ({PARSE_ACCOUNT_OPS_SQL}),
d AS (SELECT DISTINCT ON (account, seq) * FROM p
      WHERE account IS NOT NULL AND seq IS NOT NULL AND "time" IS NOT NULL
      ORDER BY account, seq, arrival_time, kafka_partition, kafka_offset)"""

# Balances of the operations in d, one after another.
_BALANCES = """o AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY "time", seq) AS rn FROM d),
s AS (SELECT *, CASE WHEN value IS NULL THEN false WHEN kind = 'open' THEN rn = 1 AND value >= 0
        WHEN kind = 'deposit' THEN value > 0 WHEN kind = 'withdraw' THEN value > 0 AND value < 0 ELSE false END AS ok
      FROM o WHERE rn = 1),
l(account, rn, seq, "time", kind, value, accepted, bal) AS (
  SELECT account, rn, seq, "time", kind, value, ok,
         CAST(CASE WHEN ok AND kind = 'open' THEN value WHEN ok AND kind = 'deposit' THEN value ELSE 0 END AS DECIMAL(18,2))
  FROM s
  UNION ALL
  SELECT o.account, o.rn, o.seq, o."time", o.kind, o.value, x.ok,
         CAST(CASE WHEN NOT x.ok THEN l.bal WHEN o.kind = 'deposit' THEN l.bal + o.value ELSE l.bal - o.value END AS DECIMAL(18,2))
  FROM l JOIN o ON o.account = l.account AND o.rn = l.rn + 1,
  LATERAL (SELECT CASE WHEN o.value IS NULL THEN false WHEN o.kind = 'deposit' THEN o.value > 0
                  WHEN o.kind = 'withdraw' THEN o.value > 0 AND o.value < l.bal ELSE false END AS ok) x)"""

LEDGER_SQL = f"""WITH RECURSIVE {_FIRST_COPIES},
{_BALANCES}
SELECT account, seq, "time", kind, value, accepted, bal AS balance_after FROM l"""

LEDGER_ORDERED_SQL = f"""WITH RECURSIVE {_FIRST_COPIES.replace("d AS", "every AS")},
marked AS (SELECT *, COALESCE("time" < max("time") OVER (PARTITION BY account ORDER BY arrival_time, kafka_partition, kafka_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOURS, false) AS late FROM every),
d AS (SELECT * FROM marked WHERE NOT late),
{_BALANCES}
SELECT account, seq, accepted, false AS late, bal AS balance_after FROM l
UNION ALL SELECT account, seq, false, true, NULL FROM marked WHERE late"""

ACTIVITY_SESSIONS_SQL = f"""WITH a AS (SELECT user_id, "timestamp" AS t FROM ({PARSE_ACTIVITY_SQL})
           WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
b AS (SELECT *, COALESCE(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) >= INTERVAL 6 HOURS, true) AS first FROM a),
c AS (SELECT *, sum(CAST(first AS INTEGER)) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, COUNT(*) AS message_count FROM c GROUP BY user_id, session"""

LEDGER_STATEMENT_SQL = f"""WITH e AS ({LEDGER_SQL})
SELECT account, CAST(row_number() OVER (PARTITION BY account ORDER BY CASE WHEN kind = 'deposit' THEN 0 ELSE 1 END,
         "time", seq) AS INTEGER) AS line,
       CASE WHEN kind = 'deposit' THEN 'Deposit' ELSE 'Withdraw' END AS section, seq,
       strftime("time", '%Y-%m-%d %H:%M:%S') AS time_text, value, balance_after
FROM e WHERE accepted AND kind IN ('deposit', 'withdraw')"""

FINAL_BALANCES_SQL = f"""WITH e AS ({LEDGER_SQL})
SELECT account, arg_max(balance_after, ("time", seq)) AS balance,
       COUNT(*) FILTER (WHERE accepted) AS accepted_ops, COUNT(*) FILTER (WHERE NOT accepted) AS rejected_ops
FROM e GROUP BY account"""

ACTIVITY_COUNTS_SQL = f"""SELECT user_id, COUNT(*) AS actions, min(arrival_time) AS first_arrival
FROM ({PARSE_ACTIVITY_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id"""

LEDGER_STREAM_SQL = f"""WITH RECURSIVE p AS ({PARSE_ACCOUNT_OPS_SQL}),
d AS (SELECT DISTINCT ON (account, seq) * FROM p
      WHERE account IS NOT NULL AND seq IS NOT NULL AND "time" IS NOT NULL
      ORDER BY account, seq, arrival_time, kafka_partition, kafka_offset),
o AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY arrival_time, kafka_partition, kafka_offset) AS rn FROM d),
l(account, rn, seq, accepted, late, bal, lt, ls) AS (
  SELECT account, rn, seq,
         COALESCE(CASE WHEN kind = 'open' THEN value >= 0 WHEN kind = 'deposit' THEN value > 0 ELSE false END, false),
         false,
         CAST(CASE WHEN kind IN ('open', 'deposit') AND COALESCE(CASE WHEN kind = 'open' THEN value >= 0 ELSE value > 0 END, false)
              THEN value ELSE 0 END AS DECIMAL(18,2)), "time", seq
  FROM o WHERE rn = 1
  UNION ALL
  SELECT o.account, o.rn, o.seq, x.ok AND NOT x.late, x.late,
         CAST(CASE WHEN x.late OR NOT x.ok THEN l.bal WHEN o.kind = 'deposit' THEN l.bal + o.value ELSE l.bal - o.value END AS DECIMAL(18,2)),
         CASE WHEN x.late THEN l.lt ELSE o."time" END, CASE WHEN x.late THEN l.ls ELSE o.seq END
  FROM l JOIN o ON o.account = l.account AND o.rn = l.rn + 1,
  LATERAL (SELECT (o."time", o.seq) < (l.lt, l.ls) AS late,
                  COALESCE(CASE WHEN o.kind = 'deposit' THEN o.value > 0
                                WHEN o.kind = 'withdraw' THEN o.value > 0 AND o.value < l.bal ELSE false END, false) AS ok) x)
SELECT account, seq, accepted, late, bal AS balance_after FROM l"""

LOGIN_BEFORE_PURCHASE_SQL = f"""WITH a AS ({PARSE_ACTIVITY_SQL})
SELECT p.kafka_partition, p.kafka_offset, p.user_id, p."timestamp" AS purchase_time, l."timestamp" AS login_time,
       CAST(floor(epoch_us(p."timestamp" - l."timestamp") / 1000000) AS BIGINT) AS seconds_since_login
FROM (SELECT * FROM a WHERE action = 'purchase' AND user_id IS NOT NULL AND "timestamp" IS NOT NULL) p
ASOF LEFT JOIN (SELECT DISTINCT user_id, "timestamp" FROM a WHERE action = 'login') l
ON p."timestamp" >= l."timestamp" AND p.user_id = l.user_id"""

REFRESH_CARD_HOLDERS_SQL = f"""WITH t AS ({PARSE_TRANSACTIONS_SQL}),
seen AS (SELECT DISTINCT ON (user_id) user_id, location FROM t WHERE "timestamp" IS NOT NULL AND location <> ''
         ORDER BY user_id, "timestamp" DESC, arrival_time DESC, kafka_partition DESC, kafka_offset DESC),
fresh AS (SELECT DISTINCT ON (user_id) * FROM card_holder_arrivals WHERE user_id IS NOT NULL
          AND user_id NOT IN (SELECT user_id FROM card_holders) ORDER BY user_id, arrival_no),
h AS (SELECT *, 'existing' AS source FROM card_holders
      UNION ALL SELECT user_id, name, registration_address, last_known_location, 'appended' FROM fresh)
SELECT h.user_id, name, registration_address, COALESCE(seen.location, last_known_location) AS last_known_location, source
FROM h LEFT JOIN seen ON seen.user_id = h.user_id"""

LEDGER_DIVERGENCE_SQL = f"""WITH b AS ({LEDGER_SQL}), s AS ({LEDGER_STREAM_SQL}),
j AS (SELECT b.account, b.seq, b."time", s.late, b.balance_after AS batch, s.balance_after AS live,
      b.accepted <> s.accepted OR b.balance_after <> s.balance_after AS diverges
      FROM b JOIN s ON s.account = b.account AND s.seq = b.seq)
SELECT account, COUNT(*) AS operations, COUNT(*) FILTER (WHERE late) AS late_ops,
       COUNT(*) FILTER (WHERE diverges) AS diverging_ops,
       arg_min(seq, ("time", seq)) FILTER (WHERE diverges) AS first_diverging_seq,
       arg_max(batch, ("time", seq)) AS batch_balance, arg_max(live, ("time", seq)) AS live_balance,
       CAST(arg_max(live, ("time", seq)) - arg_max(batch, ("time", seq)) AS DECIMAL(18,2)) AS difference
FROM j GROUP BY account"""
