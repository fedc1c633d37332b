"""Record linkage and range-wise replication, on made-up rows."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from millrace.operators import linkage
from millrace.sources import ranges
from millrace.sources.ranges import RangeStore, replicate_changes


def _stored(root):
    """Name, size and time of every data file of a stored table."""
    return {str(f): (f.stat().st_size, f.stat().st_mtime_ns) for f in root.rglob("*.parquet") if "sums" not in str(f)}


def test_only_ranges_that_differ_are_rewritten(spark, tmp_path):
    rows = [(i, f"name {i}", None if i % 7 else i) for i in range(1000)] + [(5, "name 5", None)] * 2 + [(None, None, None)]
    source = spark.createDataFrame(rows, "id long, name string, other int")
    store = RangeStore(spark, str(tmp_path), width=100)
    # Ranges 1 and 3 differ, and the older copy has rows in ranges that the source lacks.
    other = {(150, "name 150", None): (150, None, 150), (320, "name 320", None): None}
    old = [other.get(r, r) for r in rows] + [(5, "name 5", None), (-50, "gone", 1), (2000, "gone", 1)]
    store.write(spark.createDataFrame([r for r in old if r], source.schema), "t", "id")
    before = _stored(tmp_path)
    found = replicate_changes({"t": source}, store, {"t": "id"}).collect()
    assert sorted((r["row_id"], r["change"]) for r in found) == [
        (-50, "deleted"), (5, "changed"), (150, "changed"), (320, "added"), (2000, "deleted")]
    assert Counter(store.read("t").select(*source.columns).collect()) == Counter(source.collect())
    after = _stored(tmp_path)
    untouched = {f for f in before if before[f] == after.get(f)}
    assert {f.split("key_range=")[1].split("/")[0] for f in untouched} == {"2", "4", "5", "6", "7", "8", "9"}
    assert replicate_changes({"t": source}, store, {"t": "id"}).count() == 0
    assert _stored(tmp_path) == after


def test_only_blocks_that_differ_are_compared_by_row(spark, tmp_path, monkeypatch):
    compared, by_row = [], ranges._row_changes
    monkeypatch.setattr(ranges, "_row_changes", lambda a, b, key: compared.extend([a.count(), b.count()]) or by_row(a, b, key))
    store = RangeStore(spark, str(tmp_path), width=6400)
    source = spark.range(6400).withColumn("x", F.col("id") % 7)
    store.write(source.filter("id != 250").withColumn("x", F.when(F.col("id") != 6399, F.col("x"))), "t", "id")
    assert sorted(map(tuple, store.update(source, "t", "id").collect())) == [(250, "added"), (6399, "changed")]
    assert compared == [200, 199]
    assert Counter(store.read("t").collect()) == Counter(source.collect())


def test_swapped_values_and_nulls_are_differences(spark, tmp_path):
    store = RangeStore(spark, str(tmp_path))
    store.write(spark.createDataFrame([(1, "a", None), (2, None, None)], "id long, x string, y string"), "t", "id")
    source = spark.createDataFrame([(1, None, "a"), (2, None, None)], "id long, x string, y string")
    assert [tuple(r) for r in store.update(source, "t", "id").collect()] == [(1, "changed")]
    assert store.update(source.filter("false"), "t", "id").count() == 2
    assert store.read("t").count() == 0
    assert store.update(source, "t", "id").count() == 2


def test_pairs_are_counted_without_making_them():
    draw = random.Random(3)
    fields = ["a", "b", "c"]
    rows = [[draw.randrange(3) for _ in fields] for _ in range(60)]
    exact = Counter(frozenset(f for f, x, y in zip(fields, r, s) if x == y) for r, s in combinations(rows, 2))
    agreeing = {frozenset(s): sum(n for t, n in exact.items() if set(s) <= t) for k in (1, 2, 3) for s in combinations(fields, k)}
    found = linkage.exact_patterns(agreeing, fields, 60 * 59 // 2)
    assert {s: n for s, n in found.items() if n} == dict(exact)


def test_chains_of_links_reach_the_smallest_id(spark):
    members = [(i, f"x{j}") for i in range(1, 70) for j in (i, i + 1)] + [(200, "y"), (150, "y"), (300, "alone")]
    found = linkage.smallest_linked(spark.createDataFrame(members, "id long, link string")).collect()
    assert {r["id"]: r["root"] for r in found} == {i: 1 for i in range(1, 70)} | {200: 150, 150: 150, 300: 300}


def test_people_are_found_and_frequent_names_stay_apart(spark):
    """Made-up accounts: of 1,000 people 60 have two accounts; a few names are far more frequent than others."""
    draw = random.Random(8)
    name = lambda kind: f"{kind}{int(draw.paretovariate(0.5)) % 4000}"
    people = [(i, f"mail{i}@x", str(10_000 + i), name("first"), name("last")) for i in range(1000)]
    again = [(2000 + i, f"new.{e}", p, f.upper(), f" {l}\t") for i, e, p, f, l in people[:60]]
    odd = [(3000, people[70][1].upper() + " ", None, None, ""), (3001, None, None, None, None), (3002, None, "", "", " ")]
    accounts = spark.createDataFrame(people + again + odd, "id long, email string, phone string, first string, last string")
    found = {r["id"]: r["root"] for r in linkage.link_records(
        accounts.withColumn("n", F.lit(1)), "id", "email", ["phone", "first", "last"]).collect()}
    assert len(found) == len(people + again + odd)
    assert all(found[2000 + i] == found[i] for i in range(60)) and found[3000] == found[70]
    assert (found[3001], found[3002]) == (3001, 3002)
    most = Counter((f, l) for *_, f, l in people).most_common(1)[0]
    assert most[1] > 50 and len({found[i] for i, _, _, f, l in people if (f, l) == most[0]}) == most[1]
    assert sum(found[i] != i for i in range(1000)) <= 20
    one = linkage.link_records(accounts.limit(1), "id", "email", ["phone", "first", "last"])
    assert one.count() == 1 and linkage.link_records(accounts.limit(0), "id", "email", ["phone"]).count() == 0
