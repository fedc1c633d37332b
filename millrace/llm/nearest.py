"""Nearest vectors by inner product, through balanced posting lists.

Vectors get one more component that makes all lengths equal, so the largest inner product becomes the
smallest distance. Centroids are fitted on a sample; every vector goes to the list of its nearest
centroid and, near a boundary, to those of the next ones too. A query walks a neighbour graph over the
centroids, held in memory, and reads the lists whose centroids are at most a ratio farther than the
nearest. That ratio is set so that the sample's own neighbours are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.session import ensure_checkpoint_dir

NEIGHBOURS = 20
SAMPLE = 10_000       # vectors, about, on which centroids and the ratio are fitted
LIST_SAMPLE = 128     # sampled vectors per list
REPLICAS = 3          # lists a boundary vector may be in
BOUNDARY = 1.01       # a list is a vector's own if so many times the nearest distance reaches it
RECALL = 0.98         # of the sample's neighbours
DEGREE = 16           # neighbours of a centroid in the graph
BLOCK = 8_192         # vectors or queries of one list that a task holds
ROUNDS = 12


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (x ** 2).sum(1)[:, None] + (y ** 2).sum(1) - 2 * x @ y.T))


@dataclass
class CentroidIndex:
    """Centroids (lifted by one component), how many sampled vectors each has, their neighbour graph, the
    longest length, the ratio."""

    centroids: np.ndarray
    sizes: np.ndarray
    graph: np.ndarray
    longest: float
    ratio: float = 1.0

    def lift(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Bring vectors to one length by a further component, queries by scaling."""
        lengths = np.linalg.norm(vectors, axis=1)
        if queries:
            return np.c_[vectors * (self.longest / lengths)[:, None], np.zeros(len(vectors))]
        return np.c_[vectors, np.sqrt(np.maximum(0, self.longest ** 2 - lengths ** 2))]

    def search(self, lifted: np.ndarray, ratio: float, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Walk the graph from each row's nearest centroids outwards.

        A row walks over centroids within ``ratio`` times its nearest distance, and on until their lists
        have ``least`` sampled vectors. Returns the distances met (else infinite) and what was walked.
        """
        n, k = len(lifted), len(self.centroids)
        met = np.full((n, k), np.inf)
        entries = np.unique(np.linspace(0, k - 1, min(k, DEGREE)).astype(int))
        met[:, entries] = _distances(lifted, self.centroids[entries])
        walked, read = np.zeros((n, k), bool), np.zeros(n, int)
        rows = np.arange(n)
        while len(rows):
            ahead = np.where(walked[rows], np.inf, met[rows])
            nearest = ahead.argmin(1)
            gap = ahead[np.arange(len(rows)), nearest]
            go = (gap < np.inf) & ((gap <= ratio * met[rows].min(1)) | (read[rows] < least))
            rows, nearest = rows[go], nearest[go]
            walked[rows, nearest] = True
            read[rows] += self.sizes[nearest]
            around = self.graph[nearest]
            gaps = self.centroids[around] - lifted[rows][:, None]
            met[rows[:, None], around] = np.sqrt((gaps ** 2).sum(2))
        return met, walked

    def homes(self, lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and lists: each vector's nearest list and those that are about as near."""
        met, _ = self.search(lifted, BOUNDARY)
        most = min(REPLICAS, met.shape[1])
        return np.nonzero((met <= BOUNDARY * met.min(1)[:, None]) & (met <= np.partition(met, most - 1, 1)[:, most - 1:most]))

    def probes(self, lifted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and lists that each query reads; together they hold more than ``k`` vectors, if so many exist."""
        return np.nonzero(self.search(lifted, self.ratio, max(LIST_SAMPLE, 2 * k))[1])


def balanced_centroids(x: np.ndarray, k: int, rounds: int = ROUNDS, seed: int = 1) -> np.ndarray:
    """k-means whose smallest clusters keep moving into the largest ones."""
    draw = np.random.default_rng(seed)
    centroids = x[draw.choice(len(x), k, replace=False)].copy()
    for turn in range(rounds):
        own = _distances(x, centroids).argmin(1)
        sizes = np.bincount(own, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        centroids[sizes > 0] = (sums / np.maximum(1, sizes)[:, None])[sizes > 0]
        order = np.argsort(sizes, kind="stable")
        for small, large in zip(order[:k // 8], order[::-1]) if turn < rounds - 2 else ():
            if sizes[large] > 2 * len(x) / k and 2 * sizes[small] < len(x) / k:
                centroids[small] = x[draw.choice(np.flatnonzero(own == large))]
    return centroids


def build_index(sample: np.ndarray, longest: float, neighbours: int = NEIGHBOURS, recall: float = RECALL) -> CentroidIndex:
    """Fit centroids and the smallest ratio that finds ``recall`` of the sample's own neighbours."""
    index = CentroidIndex(sample[:0], np.zeros(0, int), np.zeros((0, 0), int), longest)
    x = index.lift(sample)
    index.centroids = balanced_centroids(x, max(1, len(x) // LIST_SAMPLE))
    k = len(index.centroids)
    index.graph = np.argsort(_distances(index.centroids, index.centroids), 1, kind="stable")[:, :DEGREE]
    index.graph = np.concatenate([index.graph, (np.arange(k)[:, None] + 1) % k], 1)
    home = _distances(x, index.centroids).argmin(1)
    index.sizes = np.bincount(home, minlength=k)
    asked = np.arange(0, len(x), max(1, len(x) // 256))
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-scores, 1)[:, :min(neighbours, len(x) - 1)]
    if best.size:
        centre = _distances(index.lift(sample[asked], queries=True), index.centroids)
        needed = np.take_along_axis(centre, home[best], 1) / centre.min(1)[:, None]
        index.ratio = float(np.quantile(needed, recall)) + 1e-9
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _place(index, k: int | None):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                fitted = index.value
                lifted = fitted.lift(_matrix(part.column("vector")), k is not None)
                rows, lists = fitted.homes(lifted) if k is None else fitted.probes(lifted, k)
                yield pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int64)), *(c.take(pa.array(rows)) for c in part.columns)],
                                                 ["list", "id", "vector"])
    return place


def _nearest(k: int):
    def nearest(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if candidates.num_rows and queries.num_rows:
            ids, vectors = candidates.column("id").to_numpy(), _matrix(candidates.column("vector").combine_chunks())
            asked, wanted = queries.column("id").to_numpy(), _matrix(queries.column("vector").combine_chunks())
            for lo in range(0, len(asked), 256):
                scores = wanted[lo:lo + 256] @ vectors.T
                scores[asked[lo:lo + 256, None] == ids] = -np.inf
                least = np.partition(scores, -min(k, len(ids)), 1)[:, -min(k, len(ids))]
                for i, row in enumerate(scores):
                    # Scores are summed again in one fixed order, so equal vectors tie exactly.
                    near = np.flatnonzero((row >= least[i] - 1e-9 * (1 + abs(least[i]))) & (row > -np.inf))
                    exact = (vectors[near] * wanted[lo + i]).sum(1)
                    top = np.lexsort((ids[near], -exact))[:k]
                    out["query_id"].append(np.full(len(top), asked[lo + i]))
                    out["vec_id"].append(ids[near][top])
                    out["score"].append(exact[top])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({n: np.concatenate(v or [np.zeros(0, kinds[n])]) for n, v in out.items()})
    return nearest


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias(name))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id",
                    vector_col: str = "embedding", sample: int = SAMPLE) -> DataFrame:
    """The ``k`` vectors found nearest to each query by inner product in double precision.

    Both tables have an integer id and an array of numbers. Returns query_id, rank (from 1), vec_id and
    score, nearest first, ties to the smaller id; a query never meets its own id. Rows take no part if
    their id or vector is null, if the vector is all zeros, holds a null or non-finite component, or is not of
    the commonest length. Of queries with the same id the smallest vector counts. The search is approximate; its index is fitted on about
    ``sample`` vectors chosen by a hash and holds every vector. Lists are met in blocks of bounded size,
    so no list or vector is too common.
    """
    ensure_checkpoint_dir(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
            F.col("id").isNotNull() & F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))

    spark, everything = vectors.sparkSession, usable(vectors)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    sizes = everything.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n"), F.max(square).alias("longest")).orderBy(
        F.desc("n"), "d").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    everything = everything.filter(F.size("vector") == sizes["d"])
    asked = usable(queries).filter(F.size("vector") == sizes["d"]).groupBy("id").agg(F.min("vector").alias("vector"))
    share = int((1 << 30) * min(1.0, sample / sizes["n"]))
    chosen = everything.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).orderBy("id", "vector").select("vector").limit(2 * sample)
    fitted = build_index(np.array([r[0] for r in chosen.collect()] or [everything.first()["vector"]]), float(np.sqrt(sizes["longest"])), k)
    index = spark.sparkContext.broadcast(fitted)

    placed = [df.mapInArrow(_place(index, q), "list long, id long, vector array<double>").checkpoint()
              for df, q in ((everything, None), (asked, k))]
    grid = _blocks(placed[0], "rows").join(_blocks(placed[1], "columns"), "list")
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    left = placed[0].join(grid, "list").select("list", own("rows").alias("row"), spread("columns").alias("column"), "id", "vector")
    right = placed[1].join(grid, "list").select("list", spread("rows").alias("row"), own("columns").alias("column"), "id", "vector")
    key = ("list", "row", "column")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_nearest(k), "query_id long, vec_id long, score double")
    # A vector that is in several lists has one rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).distinct().select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding of a landing folder."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
