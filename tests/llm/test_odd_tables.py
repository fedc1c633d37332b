"""Empty tables, repeated rows, clashing column names and reports against plain versions.

All texts and credentials here are made up for the tests.
"""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from millrace.llm import chat, decontamination, licenses, near_duplicates, quality, secret_scan, url_templates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Columns whose names the operators use inside.
CLASHING = "doc_id long, text string, row int, id int, ranges int, items int, spans int, score int, kept int, of int, part int, size int"


def clashing(spark, texts):
    return spark.createDataFrame([(i, t, *range(10)) for i, t in texts], CLASHING)


@pytest.mark.parametrize("size", [1, 2, 5, 6])
def test_windows_of_texts_from_few_words(spark, size):
    draw = random.Random(size)
    texts = [" ".join(draw.choices("abc", k=draw.randrange(0, 40))) for _ in range(60)]
    items = [(f"i{k}", " ".join(draw.choices("abcd", k=draw.randrange(0, 12)))) for k in range(30)] + [(None, "c b c c b a"), ("i1", "a c")]
    found = decontamination.benchmark_hits(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"), size=size).collect()
    assert len(found) == len(texts)
    for row in found:
        words, hit, met = texts[row["doc_id"]].split(), set(), set()
        for item, text in items:
            own = text.split()
            n = min(size, len(own))
            for at in range(len(own) - n + 1 if n else 0):
                for k in range(len(words) - n + 1):
                    if words[k:k + n] == own[at:at + n]:
                        hit |= set(range(k, k + n))
                        met |= {item} - {None}
        assert (row["n_hit"], row["items"]) == (len(hit), sorted(met))


def test_contamination_report_names_its_items_by_digest(spark):
    items = [(k, f"question {k} " + " ".join(f"w{k + i}" for i in range(14))) for k in (2, 10)]
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(40))), (1, None), (2, "nothing")], "doc_id long, text string")
    rows = decontamination.contamination_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in ("10,2", "")}
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in rows) == [
        (1, 0, 0, 0, digest[""], False), (1, 40, 22, 2, digest["10,2"], True), (2, 1, 0, 0, digest[""], False)]


def plain_secrets(text):
    """Matches of the three patterns, written out step by step."""
    found, text = [], text or ""
    names, value = ("password", "passwd", "secret", "token", "api_key", "apikey"), set("+/_.=-")
    is_value = lambda c: c.isascii() and (c.isalnum() or c in value)
    at = 0
    while at < len(text):
        name = next((n for n in names if text[at:at + len(n)].translate(LOWER) == n), None)
        k = at + len(name or "")
        if name:
            k += text[k:k + 1] in ("'", '"')
            while text[k:k + 1] == " ":
                k += 1
            name = text[k:k + 1] in (":", "=") and text[k:k + 1]
            k += 1
            while name and text[k:k + 1] == " ":
                k += 1
            k += text[k:k + 1] in ("'", '"')
        end = k
        while name and end < len(text) and is_value(text[end]):
            end += 1
        if name and end > k:
            if end - k >= 12:
                found.append((at, 0, end))
            at = end
        else:
            at += 1
    for kind, start, letters, least in ((1, "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 18), (2, "", "0123456789abcdef", 16)):
        at = 0
        while at < len(text):
            end = at + len(start)
            while text.startswith(start, at) and end < len(text) and text[end] in letters:
                end += 1
            if text.startswith(start, at) and end > at + len(start):
                if end - at >= least:
                    found.append((at, kind, end))
                at = end
            else:
                at += 1
    return sorted(found)


def test_secret_report_has_all_spans_of_the_patterns(spark):
    draw = random.Random(8)
    parts = ["password", "Api_Key", "apikey", "toKen", "secret", "ſecret", "=", ":", " ", "'", '"', "\n", "AKIA", "AKIAAKIA", "é",
             "0123456789abcdef", "deadbeef", "ABCDEFGH1234", "x" * 12, "a.b-c/d+e_f=", "😀"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(400))]
    rows = secret_scan.secret_report(clashing(spark, enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_secrets(texts[row["doc_id"]])
        assert [row[n] for n in ("n_assign", "n_access", "n_hex")] == [sum(k == kind for _, k, _ in spans) for kind in range(3)]
        joined = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()


def test_no_rows(spark):
    docs, none = clashing(spark, [(1, "some text")]), clashing(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id string, text string")
    for out in (decontamination.remove_contaminated(none, items), secret_scan.mask_secrets(none),
                near_duplicates.drop_near_duplicates(none), quality.keep_good(none, labels)):
        assert out.columns == docs.columns and out.count() == 0
    assert decontamination.benchmark_hits(docs, items).first()["n_hit"] == 0
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert chat.chat_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_clashing_columns_and_repeated_rows_stay(spark):
    text = "the licence key is token = \"abcdefghij0123456789\" here"
    docs = clashing(spark, [(1, text), (1, text), (2, None), (None, "")])
    items = spark.createDataFrame([("q", "no such words")], "item_id string, text string")
    kept = decontamination.remove_contaminated(docs, items)
    assert sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)
    masked = secret_scan.mask_secrets(docs)
    assert masked.schema == docs.schema and masked.filter(F.col("text").contains("abcdefghij")).isEmpty() and masked.count() == 4
    assert near_duplicates.drop_near_duplicates(docs).count() == 3
    assert {r["doc_id"] for r in licenses.license_statements(docs).collect()} <= {1, 2, None}
