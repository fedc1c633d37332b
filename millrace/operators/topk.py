"""Top-k by count with a first-seen tie-break."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def counts_with_first_seen(df: DataFrame, key: str, order: list[str], count_name: str) -> DataFrame:
    """Per non-NULL ``key``: its row count and the smallest ``order`` tuple (first seen).

    Partial aggregation on the map side keeps a hot key down to one row per task.
    """
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias(count_name), F.min(F.struct(*order)).alias("first_seen")))


def top_k(counts: DataFrame, key: str, count_name: str, k: int) -> DataFrame:
    """The ``k`` keys with the highest count (ties to the earliest first-seen), ranked 1..k.

    The limit is a distributed top-k: each partition keeps its own best ``k`` rows, so
    only ``k`` rows per partition reach the final merge.
    """
    best = counts.orderBy(F.desc(count_name), F.asc("first_seen"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(count_name), F.asc("first_seen"), F.asc(key))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), key, count_name)
