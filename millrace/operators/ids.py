"""Serial ids for new rows without a global ordering.

The batch is checkpointed so its partitioning is fixed; each partition's row count
is then gathered (one small row per partition), turned into running offsets, and
each row's id is ``start + partition offset + position inside the partition``.  No
shuffle, no single-task window, and a retried task reproduces the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir


def next_id_after(target: DataFrame, id_col: str) -> int:
    """Largest id already used (0 for an empty table)."""
    value = target.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_serial_ids(batch: DataFrame, start_after: int, id_col: str = "new_id") -> DataFrame:
    """Give every row of ``batch`` a distinct id in ``start_after + 1 .. start_after + n``."""
    ensure_checkpoint_dir(batch.sparkSession)
    staged = batch.checkpoint(eager=True)
    positioned = staged.select("*", F.spark_partition_id().alias("_pid"),
                               F.monotonically_increasing_id().alias("_mid"))
    sizes = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], start_after
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_n"]
    # One row per partition: bounded by the partition count, safe to broadcast.
    offset_df = batch.sparkSession.createDataFrame(offsets, "_pid int, _offset bigint")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (positioned.join(F.broadcast(offset_df), "_pid")
            .withColumn(id_col, F.col("_offset") + within + 1)
            .drop("_pid", "_mid", "_offset"))
