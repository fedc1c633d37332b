"""Find texts that are equal but for white space, and the one of each group that stays.

Copies are combined three times, and each time whole texts are compared: within the task that reads
them, then between tasks by digest and salt, and the winners of the salts once more. Only digests with
many copies get more than one salt. A group that was compared as a whole is then known by its digest, so
the verdicts reach the documents without their texts. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
SALTS = 64
HOT_SHARE = 1_000   # a digest of more than one in so many rows is salted, so fewer than this are


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _combined(rows: DataFrame, *keys: str) -> DataFrame:
    # Longest original first, then smallest id. Spark runs this once in each task before it shuffles.
    return rows.groupBy(*keys).agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal once white space is deleted.

    Returns one row per row of ``docs``: the id column, keep_id (of the row with the longest original
    text, then the smallest id), group_size, kept and digest (of the text without white space). A null
    text counts as empty, and all empty texts are one group. Rows that repeat an id are kept or dropped
    together. Other columns are not read. Texts that differ stay apart even where their digests agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    squeezed = F.translate(text, WHITE_SPACE, "")
    rows = docs.select(F.col(id_col).alias("id"), digest(squeezed).alias("digest"), squeezed.alias("squeezed"),
                       F.struct((-F.char_length(text)).alias("length"), F.col(id_col).alias("id")).alias("best"),
                       F.lit(1).cast("long").alias("copies"))
    keys = rows.select("id", "digest").checkpoint()
    hot = keys.groupBy("digest").count().filter(F.col("count") > keys.count() / HOT_SHARE)
    # The task's number as salt: a task then sends one row for each text, however many copies it read.
    salt = F.when(F.col("hot"), F.spark_partition_id() % SALTS)
    salted = rows.join(F.broadcast(hot.select("digest", F.lit(True).alias("hot"))), "digest", "left")
    merged = _combined(salted.withColumn("salt", salt), "digest", "salt", "squeezed").withColumn(
        "squeezed", F.when(F.col("salt").isNotNull(), F.col("squeezed"))).checkpoint()
    groups = merged.filter("salt IS NULL").select("digest", "best", "copies").union(
        _combined(merged.filter("salt IS NOT NULL"), "digest", "squeezed").drop("squeezed"))
    shared = groups.groupBy("digest").count().filter("count > 1").select("digest")
    if shared.isEmpty():
        found = keys.join(groups, "digest")
    else:
        # Different texts with one digest: these few rows are told apart by their texts.
        mixed = rows.join(shared, "digest", "left_semi")
        apart = mixed.select("id", "digest", "squeezed").join(
            _combined(mixed, "digest", "squeezed"), ["digest", "squeezed"])
        found = keys.join(groups.join(shared, "digest", "left_anti"), "digest").unionByName(apart.drop("squeezed"))
    keep = F.col("best")["id"]
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"), F.col("copies").alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), "digest")


def exact_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts among all documents of a landing folder."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("digest", "text_sha256")
