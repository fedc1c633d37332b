"""Rank all documents for each of many queries, term by term.

Terms are dealt to owners by how common they are. Bundles of queries visit the owners one after another,
rarest terms first, and carry the documents found so far with their sums. An owner adds what its terms
are worth. A document leaves a bundle once all terms to come could not lift it among the best.

Documents are dealt into blocks, and a bundle visits each owner once for every block, so no task holds
the postings of a common term or the documents of a query whole. All sums are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType
from pyspark.sql.window import Window

from millrace.llm.words import ALPHANUMERIC, pieces, words_of
from millrace.session import ensure_checkpoint_dir

TOP = 10
OWNERS = (256, 16)         # the first owner has terms in at most one of 256 documents, the next in one of 16, the last all others
BLOCK = 4096               # documents in a block, about
BUNDLE = 512               # queries in a bundle, about
FILTER_BITS = 1 << 22      # of the filter that keeps terms of no query out of the shuffle
GAIN = 1_000_000           # one occurrence or many: a term adds less than its weight times this


def _term_counts(wanted=None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece.column("text"), ALPHANUMERIC)
            rows, terms = words.rows, words.hashes
            if wanted is not None:
                asked = wanted.value[terms & np.uint64(FILTER_BITS - 1)]
                rows, terms = rows[asked], terms[asked]
            order = np.lexsort((terms, rows))
            rows, terms = rows[order], terms[order]
            new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(terms, prepend=np.uint64(0)) != 0))
            times = np.diff(new, append=len(rows))
            offsets = pa.array(np.searchsorted(rows[new], np.arange(piece.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(words.counts.astype(np.int64)),
                 pa.ListArray.from_arrays(offsets, pa.array(terms[new].view(np.int64))),
                 pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64)))], ["id", "n", "terms", "times"])
    return count


def _counted(rows: DataFrame, wanted=None) -> DataFrame:
    whole = ArrayType(LongType())
    schema = StructType([rows.schema["id"]]).add("n", "long").add("terms", whole).add("times", whole)
    return rows.mapInArrow(_term_counts(wanted), schema)


def _filter_of(terms: DataFrame) -> np.ndarray:
    """Which remainders of term hashes occur: a table of fixed size, whatever the number of terms."""
    bit = F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    out = np.zeros((FILTER_BITS >> 15, 1 << 15), bool)
    for r in parts:
        out[r["part"] - 1] = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")
    return out.ravel()


def _owned(owner: int, common):
    """The postings of one owner's terms; ``common`` names the terms of all owners but the first."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, owners = common.value
        for batch in batches:
            terms, first = _flat(batch.column("terms"))
            of = np.zeros(len(terms), np.int64)
            if len(names):
                at = np.minimum(np.searchsorted(names, terms), len(names) - 1)
                of = np.where(names[at] == terms, owners[at], 0)
            mine = np.flatnonzero(of == owner)
            offsets = pa.array(np.searchsorted(mine, first).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(_flat(batch.column(c))[0][mine])) for c in ("terms", "times")]
            out = pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("block", "place", "doc_id", "m")), *lists],
                                             ["block", "place", "doc_id", "m", "terms", "times"])
            yield out.filter(pa.array(np.diff(np.asarray(offsets)) > 0))
    return pick


def _flat(column) -> tuple[np.ndarray, np.ndarray]:
    """All items of a list column, and where each row's begin."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


def _visit(owner: int, top: int):
    """Add what one owner's terms are worth to the documents that a bundle carries, in one block."""
    def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        terms, first = _flat(postings["terms"])
        row = np.repeat(np.arange(postings.num_rows), np.diff(first))
        times, m = _flat(postings["times"])[0], postings["m"].to_numpy()[row]
        order = np.argsort(terms, kind="stable")
        terms, row, gain = terms[order], row[order], ((1_000_000_000 * times) // (1000 * times + 8 * m))[order]
        (carried, from_), docs, sums = _flat(bundle["places"]), _flat(bundle["docs"])[0], _flat(bundle["sums"])[0]
        here = postings["place"].to_numpy()
        places, at = np.unique(np.concatenate((here, carried)), return_inverse=True)
        ids = np.zeros(len(places), np.int64)
        ids[at] = np.concatenate((postings["doc_id"].to_numpy(), docs))
        row, carried = at[:len(here)][row], at[len(here):]
        (asked, start), weights, owners = _flat(bundle["asked"]), _flat(bundle["weights"])[0], _flat(bundle["owners"])[0]
        lo, hi = np.searchsorted(terms, asked, "left"), np.searchsorted(terms, asked, "right")
        to_come = np.concatenate(([0], np.cumsum(np.where(owners > owner, weights, 0)))) * GAIN
        mine = np.flatnonzero((owners == owner) & (hi > lo))
        turns = np.searchsorted(mine, start)
        found = []
        for i in range(bundle.num_rows):
            score = np.zeros(len(places), np.int64)
            score[carried[from_[i]:from_[i + 1]]] = sums[from_[i]:from_[i + 1]]
            for k in mine[turns[i]:turns[i + 1]].tolist():
                score[row[lo[k]:hi[k]]] += weights[k] * gain[lo[k]:hi[k]]
            best = np.flatnonzero(score)
            if len(best) > top:
                least = np.partition(score[best], -top)[-top]
                best = best[score[best] + to_come[start[i + 1]] - to_come[start[i]] >= least]
            found.append((best, score[best]))
        offsets = pa.array(np.cumsum([0, *(len(best) for best, _ in found)]).astype(np.int32))
        best, score = (np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else (carried, sums)
        for name, values in (("places", places[best]), ("docs", ids[best]), ("sums", score)):
            bundle = bundle.set_column(bundle.column_names.index(name), name, pa.ListArray.from_arrays(offsets, pa.array(values)))
        return bundle
    return visit


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the greatest score above 0 for each query.

    ``docs`` has doc_id (whole numbers) and text, ``queries`` item_id and text. Returns item_id, rank (from 1),
    doc_id and score; equal scores by ascending doc_id. Terms are runs of ASCII letters, digits and all
    non-ASCII characters, A-Z in lower case. A query's repeated terms count each time; texts of one
    item_id are one query, an exact copy of a row counts once. Rows of ``docs`` that repeat an id are ranked
    each on its own; those without one count in the statistics and are never found. Null and empty texts
    have no terms: they are found by no query, or find nothing.
    Other columns are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    asked = _counted(queries.select(F.col("item_id").alias("id"), F.col("text").cast("string")).distinct()).select(
        "id", F.explode(F.arrays_zip("terms", "times")).alias("t")).groupBy("id", F.col("t.terms").alias("term")).agg(
        F.sum("t.times").alias("times")).checkpoint()
    wanted = spark.sparkContext.broadcast(_filter_of(asked))
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("place"), F.col("doc_id").cast("long").alias("doc_id")).alias("id"),
                       F.col("text").cast("string").alias("text"))
    counted = _counted(rows, wanted).filter("n > 0").checkpoint()
    size = counted.agg(F.count("*").alias("docs"), F.sum("n").alias("words")).first()
    n_docs, n_words = size["docs"], size["words"] or 1
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    owner = sum((F.when(F.col("df") * part > n_docs, 1).otherwise(0) for part in OWNERS), F.lit(0)).cast("long")
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    terms = asked.join(holding, "term").select(
        "id", "term", (F.col("times") * weight).alias("weight"), owner.alias("owner")).checkpoint()
    # A document has n_words / n_docs terms on average, so at most OWNERS[0] times as many are common.
    names = terms.filter("owner > 0").select("term", "owner").distinct().orderBy("term").toPandas()
    common = spark.sparkContext.broadcast((names["term"].to_numpy(np.int64), names["owner"].to_numpy(np.int64)))

    blocks = max(1, n_docs // BLOCK)
    per_query = terms.groupBy("id").agg(F.collect_list(F.struct("term", "weight", "owner")).alias("t"))
    bundles = max(1, per_query.count() // BUNDLE)
    none = F.array().cast("array<bigint>")
    carried = per_query.select(
        F.pmod(F.xxhash64("id"), F.lit(bundles)).alias("bundle"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        "id", F.col("t.term").alias("asked"), F.col("t.weight").alias("weights"), F.col("t.owner").alias("owners"),
        none.alias("places"), none.alias("docs"), none.alias("sums"))
    postings = counted.filter("id.doc_id IS NOT NULL").select(F.pmod("id.place", F.lit(blocks)).cast("int").alias("block"), "id.*",
                              F.expr(f"25 + (75 * n * {n_docs}L) div {n_words}L").alias("m"), "terms", "times")
    for k in range(len(OWNERS) + 1):
        owned = postings.mapInArrow(_owned(k, common), postings.schema).withColumn(
            "bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))))
        carried = carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(
            _visit(k, top), carried.schema)
    found = carried.select("id", F.explode(F.arrays_zip("docs", "sums")).alias("d")).select(
        F.col("id").alias("item_id"), F.col("d.docs").alias("doc_id"), F.col("d.sums").alias("score"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def ranked_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents of a landing folder for each benchmark item."""
    return ranked_search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
