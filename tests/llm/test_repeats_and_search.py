"""Exact copies, periodic runs and ranked search, against plain versions of what they compute.

All texts here are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.llm import exact_duplicates, periodic_runs, ranked_search

SPACE = re.compile(r"[\x20\x09-\x0D]")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Column names that the operators use themselves.
CLASHING = "id long, digest string, best int, size int, place int, n int"


def frame(spark, texts, ids=None):
    rows = [(i, t, 1, "x", 2, 3, 4, 5) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {CLASHING}")


def copies(seed=5):
    draw = random.Random(seed)
    texts = ["".join(draw.choices(["a", "B", " ", "\t", "é", "\x0b", " "], k=draw.randrange(6))) for _ in range(300)]
    return texts + [None, "", " \n", "long text " * 20_000, "long  text" * 20_000] + ["the same"] * 150


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
@pytest.mark.parametrize("share", [1000, 4])
def test_equal_texts_form_groups(spark, monkeypatch, digest, share):
    """Also where digests of different texts agree, and with and without salts."""
    monkeypatch.setattr(exact_duplicates, "HOT_SHARE", share)
    texts = copies()
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[SPACE.sub("", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    rows = exact_duplicates.exact_duplicates(frame(spark, texts).repartition(7), digest=digest).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows} == want


def test_repeated_ids_and_no_rows(spark):
    rows = exact_duplicates.exact_duplicates(frame(spark, ["a b", "ab", "a b"], [7, 3, 7])).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows) == [
        (3, 7, 3, False), (7, 7, 3, True), (7, 7, 3, True)]
    assert exact_duplicates.exact_duplicates(frame(spark, [])).count() == 0


def plain_runs(w, shortest=24):
    """Every stretch that agrees with itself ``p`` words on, smallest periods first."""
    found = []
    for p in range(1, len(w) // 3 + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            length = j - i + p
            if length >= max(shortest, 3 * p) and not any(
                    p % q == 0 and s <= i and s + n >= i + length for s, n, q in found):
                found.append((i, length, p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_texts(seed):
    draw = random.Random(seed)
    texts = [None, "", " \n ", "one", "a " * 23, "a " * 24, "a A " * 40]
    for _ in range(60):
        words = []
        for _ in range(draw.randrange(1, 5)):
            period = draw.choice([1, 2, 3, 5, 8, 16, 17, 18, 25, 26, 40, 61, 90])
            passage = draw.choices([f"w{i}" for i in range(draw.choice([2, 3, 50]))] + ["é"], k=period)
            words += (passage * 6)[:draw.randrange(period, 6 * period)]
            words += draw.choices("abcdefgh", k=draw.randrange(4))
        texts.append(draw.choice([" ", "\n", " \t "]).join(words) + draw.choice(["", " "]))
    return texts


@pytest.mark.parametrize("seed", range(4))
def test_runs_are_all_maximal_repeats(spark, seed):
    texts = repeating_texts(seed)
    rows = {r["doc_id"]: r for r in periodic_runs.periodic_runs(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert rows[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_a_long_text_with_a_long_period(spark):
    draw = random.Random(1)
    passage = [str(draw.random()) for _ in range(30_000)]
    text = " ".join(["start", *passage, *passage, *passage, *passage[:7], "end"])
    row = periodic_runs.periodic_runs(frame(spark, [text])).first()
    assert [tuple(r) for r in row["runs"]] == [(1, 90_007, 30_000)]
    assert row["collapsed"] == " ".join(["start", *passage, "end"])
    assert periodic_runs.periodic_runs(frame(spark, [])).count() == 0


def test_the_report_names_the_run_with_most_repeats(spark):
    text = " ".join(["a b"] * 12 + ["x"] + ["c"] * 30 + ["y"] + ["d"] * 30)
    r = periodic_runs.runs_report(frame(spark, [text, None])).orderBy("doc_id").collect()
    assert (r[0]["n_runs"], r[0]["start"], r[0]["length"], r[0]["period"], r[0]["exponent_milli"]) == (3, 25, 30, 1, 30_000)
    assert (r[1]["n_runs"], r[1]["start"], r[1]["exponent_milli"]) == (0, None, None)
    assert r[1]["runs_sha256"] == r[1]["collapsed_sha256"] is not None


def ranking(texts, queries, ids, top=10):
    terms = [Counter(TERM.findall((t or "").translate(LOWER))) for t in texts]
    n_docs, n_words = sum(bool(t) for t in terms), sum(sum(t.values()) for t in terms)
    df = Counter(w for t in terms for w in t)
    out = {}
    for item, text in queries:
        scores = []
        for i, t in zip(ids, terms):
            m = 25 + 75 * sum(t.values()) * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10 ** 9 * t[w] // (1000 * t[w] + 8 * m))
                        for w in TERM.findall((text or "").translate(LOWER)) if w in t)
            if score:
                scores.append((-score, i))
        out[item] = [(rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top])]
    return {item: found for item, found in out.items() if found}


@pytest.mark.parametrize("block,bundle", [(4096, 512), (20, 3)])
def test_search_ranks_as_scoring_every_document_does(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "BUNDLE", bundle)
    draw = random.Random(2)
    common, rare = ["The", "of", "é", "7"], [f"r{i}" for i in range(900)]
    text = lambda k: draw.choice([" ", "-", "\n"]).join(draw.choice(common if draw.random() < 0.5 else rare) for _ in range(k))
    texts = [text(draw.choice([1, 5, 40, 200])) for _ in range(400)] + [None, "", "...", "the " * 9000] + ["r1 of r2"] * 30
    ids = [(i * 7919) % 100_003 for i in range(len(texts))]
    queries = [(str(i), text(draw.choice([1, 8, 30]))) for i in range(12)] + [("null", None), ("none", "unheard"), ("same", "r1 r1 of")]
    items = spark.createDataFrame([*queries, queries[0]], "item_id string, text string").withColumn("bundle", F.lit(1))
    found = defaultdict(list)
    for r in ranked_search.ranked_search(frame(spark, texts, ids), items).orderBy("item_id", "rank").collect():
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    assert found == ranking(texts, queries, ids)


def test_search_of_nothing(spark):
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert ranked_search.ranked_search(frame(spark, []), items).count() == 0
    assert ranked_search.ranked_search(frame(spark, ["word", "word"]), items.filter("false")).count() == 0
    both = ranked_search.ranked_search(frame(spark, ["word", "word"], [4, 4]), items).collect()
    assert [(r["rank"], r["doc_id"]) for r in both] == [(1, 4), (2, 4)]
