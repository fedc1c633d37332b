"""Stretches of a text that repeat one passage three times or more, however long the passage is.

Periods of a few words are found by comparing the text with itself at each such distance. Longer ones are
found scale by scale: of every window of word sequences, the one with the least hash is marked. Inside a
run, windows one period apart hold the same words, so their marks are one period apart too. Equal marks
at such a distance are seeds, and comparing words from there gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millrace.llm.words import SPACED, Words, mix, pieces, words_of

SHORTEST = 24        # words of a run, at least
TIMES = 3            # and so many times its period
DIRECT = 16          # periods up to this are compared directly

#: Words between white space, capitals apart from small letters.
_CASED = SPACED.copy()
_CASED[65:91] = mix(np.arange(1000, 1026, dtype=np.uint64)) | np.uint64(1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * np.uint64(0x9E3779B97F4A7C15) + right
    return (out ^ (out >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """The number of leading items that agree."""
    n, at, size = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at:min(at + size, n)] != b[at:min(at + size, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 4
    return n


def _short_periods(codes: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    for lag in range(1, min(DIRECT, len(codes) - 1) + 1):
        edges = np.concatenate(([-1], np.flatnonzero(codes[lag:] != codes[:-lag]), [len(codes) - lag]))
        alike = np.diff(edges) - 1
        for i in np.flatnonzero(alike + lag >= max(shortest, TIMES * lag)).tolist():
            yield int(edges[i]) + 1, int(alike[i]) + lag, lag


def _marks(grams: np.ndarray, window: int) -> np.ndarray:
    """Where the least hash of any ``window`` sequences in a row stands, the first of equal ones."""
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    least, span = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
    while span * 2 <= window:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:len(least) - window + span], least[window - span:])
    at = (least & low).astype(np.int64)
    return at[np.flatnonzero(np.diff(at, prepend=-1))]


def _seeds(codes: np.ndarray, sizes: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each scale, positions and the distances at which the same sequence of words comes next."""
    at, grams, span, least = np.arange(len(codes)), codes, 1, DIRECT + 1
    while (live := sizes >= max(shortest, TIMES * least)).any():
        if not live.all():
            inside = np.repeat(live, sizes + 1)
            at, grams, sizes = at[inside], grams[inside], sizes[live]
        # A sequence as long as the period cannot come again inside a run before one period has passed.
        most = least * 3 // 2
        while span * 2 <= most:
            grams, span = _joined(grams, np.roll(grams, -span)), span * 2
        whole = _joined(grams, np.roll(grams, span - most))
        # Of a run's first words, so many sequences lie whole in it one period later as well.
        marks = _marks(whole, (TIMES - 1) * least - most + 1)
        order = np.argsort(whole[marks], kind="stable")
        marks, hashes = marks[order], whole[marks[order]]
        lags = np.diff(marks)
        near = np.flatnonzero((hashes[1:] == hashes[:-1]) & (lags >= least) & (lags <= most))
        yield at[marks[near]], lags[near]
        least = most + 1


def _long_periods(codes: np.ndarray, sizes: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    for starts, lags in _seeds(codes, sizes, shortest):
        order = np.lexsort((starts, lags))
        of, reached = 0, 0
        for start, lag in zip(starts[order].tolist(), lags[order].tolist()):
            if lag == of and start < reached:
                continue
            of, reached = lag, start + _alike(codes[start:], codes[start + lag:])
            begin = start - _alike(codes[:start][::-1], codes[lag:start + lag][::-1])
            if reached - begin + lag >= max(shortest, TIMES * lag):
                yield begin, reached - begin + lag, lag


def _is_smallest(codes: np.ndarray, start: int, period: int) -> bool:
    """Whether no part of ``period`` is a period too; only its greatest divisors need a look."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            part = period // factor
            if np.array_equal(codes[start:start + 2 * period - part], codes[start + part:start + 2 * period]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def find_runs(words: Words, shortest: int = SHORTEST) -> np.ndarray:
    """All runs as rows of text number, start, length and period, in this order."""
    sizes = words.counts
    # A number of its own after each text: no run can pass it.
    codes = np.arange(1, len(words.hashes) + len(sizes) + 1, dtype=np.uint64)
    codes[np.arange(len(words.hashes)) + words.rows] = words.hashes
    first = words.first[:-1] + np.arange(len(sizes))
    found = [run for find in (_short_periods(codes, shortest), _long_periods(codes, sizes, shortest))
             for run in find if _is_smallest(codes, run[0], run[2])]
    runs = np.array(found, np.int64).reshape(-1, 3)
    text = np.searchsorted(first, runs[:, 0], "right") - 1
    runs = np.column_stack((text, runs[:, 0] - first[text], runs[:, 1:]))
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _without_repeats(words: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those that only repeat a run's first period."""
    step = np.zeros(len(words.hashes) + 1, np.int64)
    begin = words.first[runs[:, 0]] + runs[:, 1]
    np.add.at(step, begin + runs[:, 3], 1)
    np.add.at(step, begin + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(step[:-1]) == 0)
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.starts[kept]] += 1
    edge[words.ends[kept]] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    rows = words.rows[kept]
    spaces = words.ends[kept[:-1]][rows[1:] == rows[:-1]]
    inside[spaces] = True
    data = words.data.copy()
    data[spaces] = 32
    offsets = np.concatenate(([0], np.cumsum(inside)))[words.offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).cast(pa.string())


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _scan(shortest: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece.column("text"), _CASED)
            runs = find_runs(words, shortest)
            columns = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(RUN))
            offsets = np.searchsorted(runs[:, 0], np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.ListArray.from_arrays(pa.array(offsets), columns), _without_repeats(words, runs)],
                ["id", "runs", "collapsed"])
    return scan


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """The runs of each text: stretches of ``shortest`` words or more that hold three periods or more.

    Returns one row per row of ``docs``: the id column, runs (start as word number from 0, length and
    smallest period, all in words, by start and period) and collapsed (the text's words joined by one
    space; of a run, only those of its first period). A run cannot be made longer on either side. Null and
    empty texts have no runs and collapse to an empty text. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    run = StructType().add("start", "long").add("length", "long").add("period", "long")
    schema = StructType([rows.schema["id"]]).add("runs", ArrayType(run)).add("collapsed", "string")
    return rows.mapInArrow(_scan(shortest), schema).withColumnRenamed("id", id_col)


def runs_report(docs: DataFrame) -> DataFrame:
    """The number of runs, the one with most repeats, and digests of all runs and of the collapsed text."""
    strength = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"),
        r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("best", F.array_max(strength)["run"]).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def runs_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs in all documents of a landing folder."""
    return runs_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
