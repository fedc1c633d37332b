"""Mix the sources of a corpus to target weights without sorting it.

Every document has a hash that stands for its place in its source's order. Word counts by source
and leading hash bits show in which bucket a source's budget ends; only that bucket is counted
again by the next bits. Documents below the threshold are taken, those of the last bucket in part.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5          # size of the mix, as a part of all words
MOST_REPEATS = 2.0   # a source gives at most so many times its size
BUCKET_BITS = 12
SENT_SOURCES = 100_000   # up to so many sources, their thresholds go to every task; else they are joined by shuffle


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source (columns source, source_size; one row per source).

    Sources in code-point order, null last, weigh ``weights`` in turn. Where a target would pass
    ``most`` times the source's size it stops there, and the others share the excess by weight.
    Adds target.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    full = most * F.col("source_size")
    # Sources fill up in the order of capacity to weight. One is full if the level at which the
    # budget would run out, were all before it full, is above its own.
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(everything)
    level = (budget - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= full, F.col("level"))).over(everything)
    return sizes.withColumn("weight", weight).withColumn("level", level).withColumn("open_level", open_level).select(
        "source", "source_size", F.least(full, F.coalesce(F.col("open_level") * F.col("weight"), full)).alias("target"))


def _bucket(step: int) -> Column:
    return F.shiftrightunsigned("place", 64 - BUCKET_BITS * step).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def _boundary(sized: DataFrame, budgets: DataFrame, step: int) -> DataFrame:
    """The bucket of each source in which its budget ends, and what is left of the budget there."""
    filled = sized.groupBy("source", _bucket(step).alias("bucket")).agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    return filled.withColumn("upto", running).join(
        budgets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).filter(
        "upto - words <= budget and budget < upto").select(
        "source", F.col("bucket").alias(f"edge{step}"), (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"),
        "words")


def _with(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnRenamed("source", "of")
    return left.join(right, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def _sized(docs: DataFrame, keep: Column, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(
        keep.alias("row"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_col, text_col).alias("place"))


def _decided(rows: DataFrame, sized: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """``rows`` with source_size, target and taken, as all of ``sized`` decides."""
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share).checkpoint()
    budgets = sources.filter("source_size > 0").select(
        "source", F.expr("target - source_size * floor(target / source_size)").alias("budget"))
    first = _boundary(sized, budgets, 1).checkpoint()
    inside = _with(sized, first.select("source", "edge1")).filter(_bucket(1) == F.col("edge1")).drop("edge1")
    second = _boundary(inside, first.select("source", "budget"), 2)
    edges = _with(first.select("source", "edge1"),
                  second.select("source", "edge2", (F.col("budget") / F.col("words")).alias("part")))
    place, edge = (F.struct(_bucket(1), _bucket(2)), F.struct("edge1", "edge2"))
    more = F.when(place < edge, F.col("size")).when(place == edge, F.round(F.col("size") * F.col("part"))).otherwise(0)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    taken = (copies * F.col("size") + F.coalesce(more, F.lit(0))).cast("long")
    plan = _with(sources, edges)
    if sources.count() <= SENT_SOURCES:
        plan = F.broadcast(plan)
    return _with(rows, plan).select("row", "size", "source_size", "target", taken.alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Decide how many words of each document the mix takes.

    Returns one row per row of ``docs``: the id column, size (its words; null text: 0), source_size,
    target (words wanted of its source) and taken. ``taken`` is whole copies of the document plus, for
    documents in a source's last bucket, a leading part of one more copy; it never passes twice the
    size. The sum over a source meets its target up to a word per cut document. A null source is a
    source of its own; sources without words have target 0. The choice depends on id and text alone, so
    reruns agree. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = _sized(docs, F.col(id_col), id_col, text_col, source_col).checkpoint()
    return _decided(sized, sized, weights, share).withColumnRenamed("row", id_col)


def copies_of(size: Column, taken: Column) -> Column:
    """The words of each copy that ``taken`` words of a document make: whole ones, then the rest."""
    whole = F.when(size > 0, F.floor(taken / size)).otherwise(0).cast("int")
    rest = taken - whole * size
    return F.concat(F.array_repeat(size, whole), F.when(rest > 0, F.array(rest)).otherwise(F.array()))


def leading_words(text: Column, size: Column, words: Column) -> Column:
    """The text up to its ``words``-th word; the text itself where that is all of its ``size``."""
    parts = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.when(words >= size, text).otherwise(F.array_join(F.slice(parts, F.lit(1), words.cast("int")), ""))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix itself: a row for each copy of a document that is taken, the last one cut if need be.

    ``docs`` has doc_id, text and source; all its columns stay. Adds (or replaces) copy, from 1, and taken, the words
    of this copy. Documents without words are not taken.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = _sized(docs, F.lit(None), "doc_id", "text", "source").checkpoint()
    rows = _sized(docs, F.struct("*"), "doc_id", "text", "source")
    taken = _decided(rows, sized, weights, share).select(
        "row", "size", F.posexplode(copies_of(F.col("size"), F.col("taken"))).alias("at", "words"))
    text = leading_words(F.col("row.text"), F.col("size"), F.col("words"))
    return taken.select(F.col("row").withField("text", text).withField("copy", F.col("at") + 1).withField(
        "taken", F.col("words")).alias("row")).select("row.*")


def mix_sources_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The default mix over all documents of a landing folder."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
