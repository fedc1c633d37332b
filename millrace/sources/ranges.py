"""Tables kept in key ranges, and brought up to date by rewriting only the ranges that changed.

Beside the data lies a tree of checksums: one for each range, summed up into one for the table. A comparison
begins at the top and goes down only where sums differ: from the table to its ranges, from a range to blocks of
it, which are summed up when needed, and from a block to its rows. Sums of row hashes do not depend on the order of rows and count repeated ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from millrace.session import ensure_checkpoint_dir

RANGES = 256     # of a newly stored table, at most about
WIDTH = 4096     # keys in a range, at least
BLOCKS = 64      # of a range, about
CHANGES_SCHEMA = "row_id bigint, change string"


@dataclass
class RangeStore:
    """Named tables under one folder, each with a numeric key column that says which range a row is in."""

    spark: SparkSession
    root: str
    ranges: int = RANGES
    width: int = WIDTH

    def _data(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/data"

    def _sums(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/sums"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._data(name)).drop("key_range")

    def write(self, df: DataFrame, name: str, key: str) -> None:
        """Store ``df`` anew, in ranges of equal width."""
        low, high = df.agg(F.min(key), F.max(key)).first()
        width = max(self.width, -(-((high or 0) - (low or 0) + 1) // self.ranges))
        placed = _placed(df, key, width)
        placed.repartitionByRange(key).write.mode("overwrite").partitionBy("key_range").parquet(self._data(name))
        _sums(placed, width).write.mode("overwrite").parquet(self._sums(name))

    def update(self, source: DataFrame, name: str, key: str) -> DataFrame:
        """Make the stored table equal ``source`` as a multiset of rows; returns the keys whose rows differed.

        ``change`` is added where only the source has the key, deleted where only the store had it, else changed.
        The files of ranges without a difference stay as they are. An update that was cut short is completed
        by the next one, as checksums are replaced last.
        """
        ensure_checkpoint_dir(self.spark)
        old = self.spark.read.parquet(self._sums(name)).checkpoint()
        width = old.agg(F.max("width")).first()[0] or self.width
        placed = _placed(source, key, width)
        new = _sums(placed, width).checkpoint()
        top = [t.agg(F.sum("n"), F.sum("hash")).first() for t in (old, new)]
        if top[0] == top[1]:
            return self.spark.createDataFrame([], CHANGES_SCHEMA)
        # There are about ``ranges`` of them at most, unless keys have moved far away since the table was stored.
        differ = _differing(old, new).checkpoint()
        fresh = placed.join(F.broadcast(differ.select("key_range")), "key_range").select(*source.columns, "key_range")
        names = [r["key_range"] for r in differ.collect()]
        stored = self.spark.read.schema(StructType([*source.schema, StructField("key_range", LongType())])).parquet(self._data(name)).filter(
            F.col("key_range").isin(names))
        changes = _row_changes(*_differing_blocks(fresh.drop("key_range"), stored.drop("key_range"), key, width), key).checkpoint()
        fresh.repartitionByRange(key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "key_range").parquet(self._data(name))
        for r in differ.filter("gone").collect():
            source.limit(0).write.mode("overwrite").parquet(f"{self._data(name)}/key_range={r['key_range']}")
        new.write.mode("overwrite").parquet(self._sums(name))
        return changes


def _placed(df: DataFrame, key: str, width: int) -> DataFrame:
    return df.withColumn("key_range", F.floor(F.coalesce(key, F.lit(0)) / width).cast("bigint"))


def _row_hash(columns: list[str]) -> Column:
    # Hashes pass over NULLs, so where they stand is hashed as well.
    return F.xxhash64(*columns, *(F.isnull(c) for c in columns))


def _sums(placed: DataFrame, width: int) -> DataFrame:
    columns = [c for c in placed.columns if c != "key_range"]
    return placed.groupBy("key_range").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_row_hash(columns).cast("decimal(38,0)")).alias("hash"), F.lit(width).alias("width"))


def _differing(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ranges whose sums differ; ``gone`` are those that only the old table has."""
    both = old.select("key_range", F.struct("n", "hash").alias("old")).join(
        new.select("key_range", F.struct("n", "hash").alias("new")), "key_range", "full").filter("NOT old <=> new")
    return both.select("key_range", F.isnull("new").alias("gone"))


def _differing_blocks(source: DataFrame, stored: DataFrame, key: str, width: int) -> list[DataFrame]:
    """The rows of both tables in blocks whose sums differ, so that only these are shuffled to be compared."""
    size = max(1, width // BLOCKS)
    placed = [_placed(df, key, size) for df in (source, stored)]
    new, old = (_sums(df, size) for df in placed)
    differ = F.broadcast(_differing(old, new).select("key_range").checkpoint())
    return [df.join(differ, "key_range", "left_semi").drop("key_range") for df in placed]


def _row_changes(source: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two tables, compared in full and as multisets."""
    tagged = source.withColumns({"_new": F.lit(1), "_old": F.lit(0)}).union(stored.withColumns({"_new": F.lit(0), "_old": F.lit(1)}))
    rows = tagged.groupBy(*source.columns).agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    keys = rows.groupBy(F.col(key).cast("bigint").alias("row_id")).agg(
        F.sum("_new").alias("new"), F.sum("_old").alias("old"), F.bool_or(F.col("_new") != F.col("_old")).alias("differs"))
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "deleted").otherwise("changed")
    return keys.filter("differs").select("row_id", change.alias("change"))


def replicate_changes(source: dict[str, DataFrame], target: RangeStore, keys: dict[str, str]) -> DataFrame:
    """Bring the stored copy of every table up to date; one row per table and key whose rows differed."""
    found = [target.update(df, name, keys[name]).select(F.lit(name).alias("table_name"), "row_id", "change")
             for name, df in source.items()]
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out
