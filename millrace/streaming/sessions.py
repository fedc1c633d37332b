"""Sessions of user activity, kept up to date however late a message arrives.

Built-in session windows drop what comes after the watermark, or repeat all sessions in every micro-batch.
Here the state holds all users' sessions; a message that falls between two of them may join them. Every
micro-batch writes only the sessions that it changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.streaming.jobs import decoded_stream
from millrace.streaming.state import start_with_state

PAUSE_HOURS = 6
USER_GROUPS = 512    # a user's group is part of the checkpoint: a changed number needs a new one
SESSION = ["user_id", "start_us", "end_us", "messages"]
CHANGE_SCHEMA = "user_id string, start_us long, end_us long, messages long"
STATE_SCHEMA = "users array<string>, sessions array<long>"    # start, end and number of messages, for one user after another


def merge_sessions(sessions: pd.DataFrame, pause: int) -> pd.DataFrame:
    """Join each user's sessions that are less than ``pause`` apart."""
    sessions = sessions[SESSION].sort_values(["user_id", "start_us"], ignore_index=True)
    user, reach = sessions["user_id"], sessions.groupby("user_id")["end_us"].cummax()
    first = (user != user.shift()) | (sessions["start_us"] - reach.shift(fill_value=0) >= pause)
    return sessions.groupby(first.cumsum()).agg(
        {"user_id": "first", "start_us": "first", "end_us": "max", "messages": "sum"}).reset_index(drop=True)


def _add_messages(pause_us: int, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge new messages into the sessions of a group of users; yields the sessions that changed."""
    users, numbers = state.get if state.exists else ([], [])
    before = pd.DataFrame(np.array(numbers, np.int64).reshape(-1, 3), columns=SESSION[1:]).assign(user_id=list(users))[SESSION]
    new = [merge_sessions(batch.assign(end_us=batch["start_us"], messages=1), pause_us) for batch in batches]
    now = merge_sessions(pd.concat([before, *new]), pause_us)
    state.update((now["user_id"].tolist(), now[SESSION[1:]].to_numpy().ravel().tolist()))
    both = now.merge(before, how="outer", on=SESSION, indicator="side")
    # A session that now begins earlier, or went into the one before it, is no session any more.
    gone = both[both["side"] == "right_only"].assign(messages=0)
    yield pd.concat([both[both["side"] == "left_only"], gone]).drop_duplicates(["user_id", "start_us"])[SESSION]


def run_sessions(messages: DataFrame, checkpoint: str, out: str, pause_hours: float = PAUSE_HOURS, available_now: bool = True):
    """Keep the sessions of ``out`` up to date; ``current_sessions`` reads them."""
    activity = decoded_stream(messages, "user_activity").filter("user_id IS NOT NULL AND timestamp IS NOT NULL")
    # Users share groups, as a call for each user would take longer than all the rest.
    changes = activity.select(F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("user_group"), "user_id",
                              F.unix_micros(F.col("timestamp").cast("timestamp")).alias("start_us")).groupBy(
        "user_group").applyInPandasWithState(partial(_add_messages, round(pause_hours * 3_600_000_000)), CHANGE_SCHEMA,
                                             STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id:012d}")

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append")
    return start_with_state(writer, messages.sparkSession, available_now)


def current_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Each session as the last micro-batch that changed it left it."""
    changes = spark.read.schema(CHANGE_SCHEMA + ", batch_id bigint").parquet(out)
    last = changes.groupBy("user_id", "start_us").agg(F.max_by(F.struct("end_us", "messages"), "batch_id").alias("last"))
    as_time = lambda column: F.timestamp_micros(column).cast("timestamp_ntz")
    return last.filter("last.messages > 0").select(
        "user_id", as_time("start_us").alias("session_start"), as_time("last.end_us").alias("session_end"),
        F.col("last.messages").alias("message_count"))
