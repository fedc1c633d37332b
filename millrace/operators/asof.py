"""As-of join: for every row, the latest row of another table that is not after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = "day"


def latest_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, block: str = BLOCK) -> DataFrame:
    """Each row of ``left`` with ``latest``: the ``right`` row of its ``key`` with the greatest time up to its own.

    ``latest`` is a struct that begins with ``right_time``; it is NULL where there is none. Of several rows of
    one time the greatest by the other columns counts. A NULL key or time matches nothing.

    Both tables are sorted within (key, time block) only, so a key with a long history is spread over tasks.
    From block to block passes one row, the latest so far; ``block`` is a unit of ``date_trunc``.
    """
    match = F.struct(right_time, *(c for c in right.columns if c not in (key, right_time)))
    events = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.struct("*").alias("_row")).unionByName(
        right.filter(F.col(right_time).isNotNull() & F.col(key).isNotNull()).select(
            F.col(key).alias("_key"), F.col(right_time).alias("_time"), match.alias("_match")), allowMissingColumns=True)
    events = events.withColumn("_block", F.date_trunc(block, "_time"))
    # In a range frame, rows of the same time see each other.
    inside = Window.partitionBy("_key", "_block").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_here", F.max("_match").over(inside)).filter("_row IS NOT NULL")
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    passed = events.groupBy("_key", "_block").agg(F.max("_match").alias("_last")).withColumn(
        "_before", F.max("_last").over(earlier)).filter("_before IS NOT NULL AND _block IS NOT NULL")
    return found.join(passed.drop("_last"), ["_key", "_block"], "left").select(
        "_row.*", F.when(F.col("_time").isNotNull() & F.col("_key").isNotNull(), F.coalesce("_here", "_before")).alias("latest"))
