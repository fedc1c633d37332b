"""Exact-duplicate removal that reuses the partitioning of a later key.

``distinct`` over all columns is planned as a hash aggregate clustered on every
column.  When the caller will group or join on a key that is one of those
columns, hash-partitioning on that key first satisfies both requirements, so the
table is shuffled once instead of twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame, cluster_on: str | None = None) -> DataFrame:
    """One row per distinct row of ``df`` (NULL equals NULL).

    ``cluster_on`` names a column the next operator groups or joins on; the shuffle
    for the de-duplication is then the one that operator needs anyway.
    """
    if cluster_on is not None:
        df = df.repartition(cluster_on)
    return df.dropDuplicates()
