"""Find the keys, column dependencies and references that tables obey.

A set of columns is a key if it has as many distinct values as the table has rows, and it determines another
column if adding that one gives no more distinct values. The search goes from small sets to larger ones and
counts only sets that could still give a smallest key or dependency, and all larger ones once few columns are left.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import release, work_path

ENOUGH = 0.95   # of a column's values that the column it refers to must hold
OFTEN = 1_000   # a value with more than one in so many of all rows is frequent
SETS_AT_ONCE = 32
FEW_ROWS = 200_000   # of a table whose digests are all shuffled, in fewer passes
DIGESTS_PER_TASK = 2_000_000
FINDINGS = "table_name string, kind string, column_set string, target string, violations bigint"


def _digests(rows: DataFrame, sets: list[frozenset], within: list[str]) -> DataFrame:
    """Each distinct value of each column set, by 128 bits of hash; NULL equals NULL. ``within`` is part of every set."""
    def digest(i: int, s: frozenset):
        columns = [x for c in sorted(s) for x in (F.isnull(c), F.col(c))]
        return F.struct(F.lit(i).alias("_set"), F.xxhash64(*columns).alias("_a"), F.xxhash64(F.lit(1), *reversed(columns)).alias("_b"))

    spread = rows.select(*within, F.explode(F.array(*(digest(i, s) for i, s in enumerate(sets)))).alias("_digest"))
    return spread.select(*within, "_digest.*").distinct()


def _counted(rows: DataFrame, sets: list[frozenset], within: list[str]) -> dict[frozenset, int]:
    return {sets[r["_set"]]: r["count"] for r in _digests(rows, sets, within).groupBy("_set").count().collect()}


def _column_counts(rows: DataFrame, total: int) -> dict[str, tuple[int, list[int]]]:
    """Of each column the number of distinct values, and the hashes of those that fill many rows."""
    out = {}
    for c in rows.columns:
        values = rows.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        often = F.when(F.col("n") > total / OFTEN, F.xxhash64("value"))
        out[c] = tuple(values.agg(F.count(F.lit(1)), F.collect_list(often)).first())
    return out


def _distinct_counts(rows: DataFrame, sets: list[frozenset], columns: dict[str, tuple[int, list[int]]], total: int) -> dict[frozenset, int]:
    """Distinct values of each column set.

    Sets that share their column with most values are counted together, in one shuffle of the rows by that
    column. Rows where it has a frequent value would crowd one task, so their digests are shuffled instead;
    they repeat more often than others, and copies are dropped before they move.
    """
    by_lead, out = defaultdict(list), dict.fromkeys(sets, 0)
    for s in sets:
        by_lead[max(sorted(s), key=lambda c: columns[c][0])].append(s)
    for lead, own in by_lead.items():
        often = F.expr(f"xxhash64(`{lead}`) IN ({', '.join(map(str, columns[lead][1])) or 'NULL'})").eqNullSafe(True)
        parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total * len(own) // DIGESTS_PER_TASK))
        placed = rows.filter(~often).select(*sorted(frozenset().union(*own))).repartition(parts, lead)
        found = [_counted(placed, own, [lead])]
        if columns[lead][1]:
            found.append(_counted(rows.filter(often), own, []))
        for counts in found:
            for s, n in counts.items():
                out[s] += n
    return out


def keys_and_dependencies(rows: DataFrame) -> tuple[list[frozenset], list[tuple[frozenset, str]]]:
    """The smallest keys of distinct ``rows``, and the smallest column sets that determine another column."""
    total, columns = rows.count(), rows.columns
    single = _column_counts(rows, total) if total > FEW_ROWS else {}
    counts, keys, found = {frozenset(): min(1, total)} | {frozenset([c]): n for c, (n, _) in single.items()}, [], []

    def count(s: frozenset) -> int:
        if s in counts:
            return counts[s]
        if any(k <= s for k in keys):
            return total
        # Some part of the set determines another column in it, which then adds nothing.
        return count(next(s - {a} for x, a in found if a in s and x <= s))

    level = [frozenset()]
    while level:
        keys += [s for s in level if counts[s] == total]
        level = [s for s in level if counts[s] < total]
        known = set(level)
        wider = {s | {a} for s in level for a in columns if a not in s}
        # Sets with a key or a determined column in them give nothing that is smallest.
        wider = [s for s in wider if all(s - {a} in known for a in s)]
        missing = [s for s in wider if s not in counts]
        if missing:
            # With few columns left, all larger sets are counted in the same pass over the rows.
            left = sorted(frozenset().union(*missing))
            if 2 ** len(left) <= SETS_AT_ONCE:
                missing = [frozenset(s) for n in range(len(missing[0]), len(left) + 1) for s in combinations(left, n)]
            counts |= _distinct_counts(rows, missing, single, total) if single else _counted(rows, missing, [])
        for s in level:
            found += [(s, a) for a in columns if a not in s and not any(b == a and x < s for x, b in found)
                      and count(s | {a}) == counts[s]]
        level = [s for s in wider if not any(a in s and x <= s for x, a in found)]
    return keys, found


def references(tables: dict[str, DataFrame], unique: set[tuple[str, str]], enough: float = ENOUGH) -> list[tuple]:
    """Pairs of whole-number columns where the ``unique`` second one holds most values of the first."""
    columns = [(t, c) for t, df in tables.items() for c, kind in df.dtypes if kind == "bigint"]
    if not columns:
        return []
    parts = [df.select(F.explode(F.array(*(F.struct(F.lit(columns.index((t, c))).alias("of"), F.col(c).alias("value"))
                                           for c, kind in df.dtypes if kind == "bigint")))).select("col.*").dropna()
             for t, df in tables.items() if any(kind == "bigint" for _, kind in df.dtypes)]
    values = parts[0]
    for part in parts[1:]:
        values = values.union(part)
    # One row per value, with the columns that hold it and how often.
    held = values.groupBy("of", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("value").agg(
        F.collect_list(F.struct("of", "n")).alias("held"))
    pairs = held.select(F.explode("held").alias("x"), F.col("held.of").alias("to")).select("x.*", F.explode("to").alias("to"))
    targets = [i for i, c in enumerate(columns) if c in unique]
    sums = pairs.filter((F.col("of") == F.col("to")) | F.col("to").isin(targets)).groupBy("of", "to").agg(F.sum("n").alias("n")).collect()
    rows = {r["of"]: r["n"] for r in sums if r["of"] == r["to"]}
    return [(columns[r["of"]], columns[r["to"]], rows[r["of"]] - r["n"]) for r in sums
            if r["of"] != r["to"] and r["n"] >= enough * rows[r["of"]]]


def discover_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """All smallest keys and dependencies of every table and all references between them, one row each.

    Exact copies of a row count once. ``column_set`` names columns in alphabetical order; a constant column
    depends on the empty set. A reference may hold by chance. ``violations`` counts the rows whose value a
    reference's target lacks. The work doubles with each further column that takes part in no small key.
    """
    spark = next(iter(tables.values())).sparkSession
    folder, rows = work_path(spark, "distinct_rows"), {}
    for i, (name, df) in enumerate(tables.items()):
        df.distinct().write.parquet(f"{folder}/{i}")
        rows[name] = spark.read.schema(df.schema).parquet(f"{folder}/{i}")
    out, unique = [], set()
    for name, df in rows.items():
        keys, found = keys_and_dependencies(df)
        unique |= {(name, *k) for k in keys if len(k) == 1}
        out += [(name, "key", ",".join(sorted(k)), "", 0) for k in keys]
        out += [(name, "dependency", ",".join(sorted(s)), a, 0) for s, a in found]
    out += [(t, "reference", c, ".".join(to), n) for (t, c), to, n in references(rows, unique)]
    release(spark, folder)
    return spark.createDataFrame(out, FINDINGS)
