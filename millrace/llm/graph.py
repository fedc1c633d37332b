"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir


#: A vertex with more than one in so many of all edges is a hub.
HUB_SHARE = 1_000
#: A task takes about so many small rows, such as edges; fewer rows are still spread over some tasks.
TASK_ROWS = 100_000
LEAST_TASKS = 12


def packed(rows: DataFrame, n: int) -> DataFrame:
    """``rows``, about ``n`` small ones, in no more partitions than they need.

    Each task leaves files and log entries of several kilobytes, far more than its share of a short list.
    """
    return rows.coalesce(max(LEAST_TASKS, n // TASK_ROWS))


def _stars(edges: DataFrame, larger: bool, n: int) -> DataFrame:
    """Link every neighbour of a vertex (only its larger ones, or it and its smaller ones) to the
    smallest vertex around it.

    ``n`` is about the number of edges. Fewer than twice ``HUB_SHARE`` vertices can be hubs, so theirs
    go to every task and no task gets all edges of one.
    """
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("degree"))
    hubs = F.broadcast(packed(least.filter(F.col("degree") > n / HUB_SHARE).drop("degree"), n))
    others = least.filter(F.col("degree") <= n / HUB_SHARE).drop("degree")
    joined = edges.join(hubs, "a").union(edges.join(hubs, "a", "left_anti").join(others, "a"))
    if larger:
        out = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return packed(packed(out.filter("a <> b"), n).distinct(), n)


def components(edges: DataFrame) -> DataFrame:
    """Vertices of ``edges`` (columns a, b: long) with the smallest vertex of their component.

    Returns vertex, root; a graph without edges gives no rows. Each round halves the way to the
    root for most vertices, shuffles only the edges, and is checkpointed in the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    state = F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")
    before = edges.agg(*state).first()
    edges = packed(edges, before["n"])
    while before["n"]:
        edges = _stars(_stars(edges, True, before["n"]).checkpoint(), False, before["n"]).checkpoint()
        now = edges.agg(*state).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(
        packed(edges.select("b", "b").distinct(), before["n"]))
