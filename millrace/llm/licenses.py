"""Licence statements in texts, by winnowed fingerprints and banded alignment.

Runs of three words are hashed. Of every few neighbouring runs of a template the one with the
smallest hash goes into an inverted index, so whatever shares five words in a row with a template
meets one of its entries. Short templates have all their runs in the index, the shortest those of two words, as
a changed word leaves them no longer ones. Where a document meets entries, the template is aligned with the words there
in a narrow band, which tolerates changed, missing and added words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millrace.llm.license_texts import LICENSE_TEXTS
from millrace.llm.words import ALPHANUMERIC, Words, pieces, runs, words_of

RUN_WORDS = 3
WINDOW_RUNS = 3
PAIRED_WORDS = 10   # most words of a template whose runs of two are indexed
SHORT_WORDS = 40    # most words of a template whose runs are all indexed
BAND = 8            # words by which an alignment may drift
COVERAGE = 0.8      # share of a template's words that must be matched in order
GAP = 0.4           # cost of a word left out or put in


@dataclass
class TemplateIndex:
    """The words of each template, those of its licence's name, and its fingerprints sorted by hash."""

    names: list[str]
    words: list[np.ndarray]
    naming: list[np.ndarray]
    keys: np.ndarray
    template: np.ndarray
    position: np.ndarray


def winnow(hashes: np.ndarray, window: int = WINDOW_RUNS) -> np.ndarray:
    """Positions of the smallest hash (the last, on ties) of every ``window`` neighbours."""
    window = max(1, min(window, len(hashes)))
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.arange(len(views)) + window - 1 - views[:, ::-1].argmin(1))


def index_templates(templates: list[tuple[str, str]]) -> TemplateIndex:
    """Fingerprint the templates; those without words are left out."""
    parsed = [(name, words_of(pa.array([text]), ALPHANUMERIC)) for name, text in templates]
    parsed = [(name, words) for name, words in parsed if len(words.hashes)]
    keys, template, position = [], [], []
    for i, (_, words) in enumerate(parsed):
        size = len(words.hashes)
        hashes, at = runs(words, RUN_WORDS - (size <= PAIRED_WORDS))
        chosen = winnow(hashes, 1 if size <= SHORT_WORDS else WINDOW_RUNS)
        keys.append(hashes[chosen])
        position.append(at[chosen])
        template.append(np.full(len(chosen), i))
    keys, template, position = (np.concatenate(x or [np.zeros(0, np.uint64)]) for x in (keys, template, position))
    order = np.argsort(keys, kind="stable")
    naming = [np.intersect1d(words_of(pa.array([n]), ALPHANUMERIC).hashes, w.hashes) for n, w in parsed]
    return TemplateIndex([n for n, _ in parsed], [w.hashes for _, w in parsed], naming,
                         keys[order], template[order].astype(np.int64), position[order].astype(np.int64))


def align(template: np.ndarray, text: np.ndarray, start: int, band: int = BAND) -> list[int]:
    """Indexes in ``text`` of the words matched, in order, by the best alignment of ``template``.

    Word i of the template may meet only words within ``band`` of ``start + i``.
    """
    width = 2 * band + 1
    best, came = [0.0] * width, []
    for i, word in enumerate(template.tolist()):
        row, steps = [0.0] * width, [0] * width
        for k in range(width):
            at = start + i + k - band
            same = 0 <= at < len(text) and int(text[at]) == word
            options = [(best[k] + (1.0 if same else -GAP), 1 if same else 0)]
            if k + 1 < width:
                options.append((best[k + 1] - GAP, 2))       # a template word is missing
            if k:
                options.append((row[k - 1] - GAP, 3))        # the text has a word more
            row[k], steps[k] = max(options)
        best = row
        came.append(steps)
    matched, i, k = [], len(template) - 1, int(np.argmax(best))
    while i >= 0:
        step = came[i][k]
        if step == 1:
            matched.append(start + i + k - band)
        if step == 3:
            k -= 1
        else:
            i, k = i - 1, k + (step == 2)
    return matched[::-1]


def _candidates(words: Words, index: TemplateIndex) -> list[tuple[int, int, int]]:
    """Distinct (text, template, where the template would begin), nearby beginnings merged."""
    hashes, at = map(np.concatenate, zip(runs(words, RUN_WORDS - 1), runs(words, RUN_WORDS)))
    lo, hi = np.searchsorted(index.keys, hashes), np.searchsorted(index.keys, hashes, "right")
    met = np.flatnonzero(hi > lo)
    entry = np.concatenate([np.arange(lo[m], hi[m]) for m in met] or [met])
    at = np.repeat(at[met], hi[met] - lo[met])
    rows = np.searchsorted(words.first, at, "right") - 1
    begins = at - words.first[rows] - index.position[entry]
    spots = sorted(set(zip(rows.tolist(), index.template[entry].tolist(), begins.tolist())))
    kept: list[tuple[int, int, int]] = []
    for spot in spots:
        if not kept or spot[:2] != kept[-1][:2] or spot[2] - kept[-1][2] > BAND // 2:
            kept.append(spot)
    return kept


def find_licenses(texts: pa.Array, index: TemplateIndex, coverage: float = COVERAGE) -> list[list[dict]]:
    """Licence statements of every text: license, coverage, matched (words), start and end (characters)."""
    words = words_of(texts, ALPHANUMERIC)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for row, template, start in _candidates(words, index):
        first, last = words.first[row], words.first[row + 1]
        wording, text = index.words[template], words.hashes[first:last]
        near = text[max(0, start - BAND):max(0, start + len(wording) + BAND)]
        if np.isin(wording, near).mean() < coverage or not np.isin(index.naming[template], near).all():
            continue
        matched = align(wording, text, start)
        share = len(matched) / len(wording)
        if matched and share >= coverage and np.isin(index.naming[template], text[matched]).all():
            begin = words.offsets[row]
            spots = words.starts[first + matched[0]] - begin, words.ends[first + matched[-1]] - begin
            raw = words.data[begin:begin + spots[1]]
            chars = [int((raw[:s] & 0xC0 != 0x80).sum()) for s in spots]
            found[row].append({"license": index.names[template], "coverage": share, "matched": len(matched),
                               "start": chars[0], "end": chars[1]})
    return [_longest(f) for f in found]


def _longest(found: list[dict]) -> list[dict]:
    """Of overlapping statements the one that matches most words, in order of place."""
    kept: list[dict] = []
    for f in sorted(found, key=lambda f: (-f["matched"], -f["coverage"], f["start"], f["license"])):
        if all(f["end"] <= k["start"] or f["start"] >= k["end"] for k in kept):
            kept.append(f)
    return sorted(kept, key=lambda f: f["start"])


_FOUND = ArrayType(StructType().add("license", "string").add("coverage", "double").add("matched", "long")
                   .add("start", "long").add("end", "long"))


def _scan(index, coverage: float):
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("matched", pa.int64()),
                               ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = find_licenses(piece.column("text"), index.value, coverage)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(found, kind)], ["id", "statements"])
    return scan


def license_statements(docs: DataFrame, templates: list[tuple[str, str]] = LICENSE_TEXTS, id_col: str = "doc_id",
                       text_col: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """The licence statements of each document.

    Returns one row per row of ``docs``: the id column and statements, an array of (license, coverage,
    matched, start, end) in order of place. Coverage is the share of the template's words matched in
    order; words of the licence's name that the template holds, such as MIT or a version, must be among
    them. Start and end count characters of the text. Where statements overlap, the one with most matched
    words stays.
    Null and empty texts have none. ``templates`` (name, wording) go to every task.
    """
    index = docs.sparkSession.sparkContext.broadcast(index_templates(templates))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["id"]]).add("statements", _FOUND)
    return rows.mapInArrow(_scan(index, coverage), schema).withColumnRenamed("id", id_col)


def license_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences stated in all documents of a landing folder, with their number and names."""
    found = license_statements(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.size("statements").alias("n_statements"),
                        F.array_join(F.array_sort(F.array_distinct("statements.license")), ",").alias("licenses"), "statements")
