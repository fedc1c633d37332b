"""Frequent baskets and discovered constraints, against searches that try everything on small made-up tables."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from millrace.operators.baskets import frequent_sets
from millrace.operators import discover
from millrace.operators.discover import discover_constraints


@pytest.mark.parametrize("least", [2, 5])
def test_frequent_sets_equal_a_count_of_all_subsets(spark, least):
    draw = random.Random(least)
    baskets = {b: {int(draw.paretovariate(0.7)) % 12 - 3 for _ in range(draw.randrange(9))} | {100} for b in range(120)}
    lines = [(b, x) for b, items in baskets.items() for x in items] * 2 + [(None, 1)] * 9 + [(5, None)] * 9
    counts = Counter(s for items in baskets.values() for k in range(2, len(items) + 1) for s in combinations(sorted(items), k))
    found = frequent_sets(spark.createDataFrame(lines, "b long, x long"), "b", "x", least).collect()
    assert len(found) == len({tuple(r["items"]) for r in found})
    assert {tuple(r["items"]): r["baskets"] for r in found} == {s: n for s, n in counts.items() if n >= least}


def plain_constraints(name, columns, rows):
    """Every smallest key and dependency, by trying all column sets."""
    rows = set(rows)
    size = lambda s: len({tuple(r[columns.index(c)] for c in s) for r in rows})
    keys, found = [], []
    for k in range(len(columns) + 1):
        for s in map(frozenset, combinations(columns, k)):
            if any(key <= s for key in keys):
                continue
            if size(s) == len(rows):
                keys.append(s)
                continue
            found += [(s, a) for a in columns if a not in s and size(s) == size(s | {a})
                      and not any(b == a and x < s for x, b in found)]
    text = lambda s: ",".join(sorted(s))
    return {(name, "key", text(k), "", 0) for k in keys} | {(name, "dependency", text(s), a, 0) for s, a in found}


def test_sets_with_a_common_column_share_one_shuffle_of_the_rows(spark):
    rows = spark.range(40).selectExpr("id % 20 AS a", "id % 3 AS b", "id % 7 AS c").repartition(4, "a")
    digests = discover._digests(rows, [frozenset("ab"), frozenset("ac"), frozenset("abc")], ["a"])
    assert digests._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert digests.filter("_set = 0").count() == len({(i % 20, i % 3) for i in range(40)})


@pytest.mark.parametrize("seed", range(3))
def test_large_tables_give_the_same_constraints(spark, seed, monkeypatch):
    monkeypatch.setattr(discover, "FEW_ROWS", 0)
    monkeypatch.setattr(discover, "OFTEN", 10)
    test_keys_and_dependencies_equal_a_full_search(spark, seed)


@pytest.mark.parametrize("seed", range(3))
def test_keys_and_dependencies_equal_a_full_search(spark, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(draw.choice([3, 30, 60])):
        a, b = draw.randrange(4), draw.choice(["x", "X", None, ""])
        rows.append((a, b, f"{a}{b}", a // 2, "same", draw.randrange(40)))
    rows += rows[:2]
    table = spark.createDataFrame(rows, "a int, b string, c string, d int, e string, f int")
    found = discover_constraints({"t": table}).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_constraints("t", table.columns, rows)


def test_references_hold_for_most_rows(spark):
    parents = spark.createDataFrame([(i, i % 3) for i in range(40)], "id long, other long")
    children = spark.createDataFrame([(1000 + i, i % 40 if i < 97 else 99_000 + i, None) for i in range(100)],
                                     "key long, parent long, nothing long")
    found = discover_constraints({"p": parents, "c": children.union(children)}).filter("kind = 'reference'").collect()
    assert {(r["table_name"], r["column_set"], r["target"], r["violations"]) for r in found} == {
        ("c", "parent", "p.id", 3), ("p", "other", "p.id", 0)}
    empty = discover_constraints({"p": parents.limit(0)}).collect()
    assert [tuple(r) for r in empty] == [("p", "key", "", "", 0)]
