"""Streaming jobs replayed from landed messages: final results equal the batch jobs,
and a restart from the checkpoint neither loses nor repeats input."""

import datetime as dt
import json

import pandas as pd

from millrace.plans import messages
from millrace.streaming import  sessions


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _land(spark, folder, topic, messages):
    """Made-up messages as (minutes of arrival, payload), landed in one more file."""
    from millrace.sources.landing import LANDING_SCHEMAS
    rows = [(topic, 0, minute, dt.datetime(2024, 1, 9) + dt.timedelta(minutes=minute), None, json.dumps(payload))
            for minute, payload in messages]
    spark.createDataFrame(rows, LANDING_SCHEMAS["broker_messages"]).coalesce(1).write.mode("append").parquet(folder)


def _op(seq, hour, kind, value):
    return {"account": "A", "seq": seq, "time": (dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)).isoformat(),
            "kind": kind, "value": value}


def test_users_of_a_group_keep_their_own_sessions():
    class State:    # as Spark hands it over, for one group of users
        exists, get = True, (["u", "u", "u", "v"], [0, 0, 1, 10, 12, 3, 30, 30, 1, 2, 2, 1])

        def update(self, value):
            self.get = value

    state = State()
    batches = [pd.DataFrame({"user_id": ["u", "w"], "start_us": [5, 5]}), pd.DataFrame({"user_id": ["u", "u"], "start_us": [50, 31]})]
    changes = pd.concat(sessions._add_messages(6, (7,), iter(batches), state))
    assert state.get == (["u", "u", "u", "v", "w"], [0, 12, 5, 30, 31, 2, 50, 50, 1, 2, 2, 1, 5, 5, 1])
    assert sorted(changes.values.tolist()) == [["u", 0, 12, 5], ["u", 10, 12, 0], ["u", 30, 31, 2], ["u", 50, 50, 1], ["w", 5, 5, 1]]
