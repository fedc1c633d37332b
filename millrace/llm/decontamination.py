"""Benchmark passages in documents, found by one automaton over the benchmark texts.

Texts are reduced to lower-case words with one space between them. Benchmark texts are cut into pieces of
half a window, so every window holds a whole piece. One Aho-Corasick automaton of these pieces reads each
document once; around a piece, the document's windows are looked up among those of the benchmark. Matches
are mapped back to word numbers and to positions in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from millrace.llm.words import pieces
from millrace.session import ensure_checkpoint_dir

WINDOW_WORDS = 13
ONE_HIT_IN = 20           # a document is contaminated if at least one word in so many is hit
SHARD_CHARS = 4_000_000   # benchmark text in one automaton, about 300 MB in a worker

#: Lower case for A-Z, a space for every ASCII character that is no letter or digit.
_PLAIN = bytes(0x20 if b < 128 and not chr(b).isalnum() else b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(text: str | None) -> str:
    """The lower-case words of a text, each after a space, and a last space.

    A character stands for a byte of UTF-8.
    """
    words = (text or "").encode().translate(_PLAIN).split()
    return b" ".join([b"", *words, b""]).decode("latin-1")


def windows(items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS) -> dict[str, Collection[str]]:
    """Every window of ``size`` words, between spaces, with the ids of the items that have it.

    An item of fewer words is one window; one without words has none.
    """
    found = {}
    for item, text in items:
        own = () if item is None else (item,)
        words = plain(text).split(" ")[1:-1]
        for at in range(max(1, len(words) - size + 1) if words else 0):
            window = f" {' '.join(words[at:at + size])} "
            ids = found.setdefault(window, own)
            if isinstance(ids, set):
                ids.update(own)
            elif ids != own:
                found[window] = {*ids, *own}
    return found


def _piece(size: int) -> int:
    return (size + 1) // 2


@lru_cache(maxsize=1)
def _index(items: Broadcast, size: int):
    """An automaton of the items' pieces (with their number of words) and all windows; a worker keeps it for its next tasks."""
    import ahocorasick
    built = ahocorasick.Automaton()
    for _, text in items.value:
        words = plain(text).split(" ")[1:-1]
        n = len(words) if len(words) < size else _piece(size)
        for at in range(0, len(words) - n + 1, n) if words else ():
            built.add_word(f" {' '.join(words[at:at + n])} ", n)
    if len(built):
        built.make_automaton()
    return built, windows(items.value, size)


def _mark(words: str, index, size: int, ranges: list[dict], items: list[str]) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges inside any window, merged with those found before, and the items met."""
    automaton, known = index
    hits, met = list(automaton.iter(words)) if len(automaton) else [], set(items)
    if not hits:
        return [(r["start"], r["end"]) for r in ranges], met
    spaces = np.flatnonzero(np.frombuffer(words.encode("latin-1"), np.uint8) == 32)
    step = np.zeros(len(spaces) + 1, np.int64)
    for last, (_, n) in zip(np.searchsorted(spaces, [end for end, _ in hits]).tolist(), hits):
        around = range(max(0, last - size), min(last - n, len(spaces) - 1 - size) + 1) if n == _piece(size) else ()
        for a, b in [(last - n, last), *((at, at + size) for at in around)]:
            ids = known.get(words[spaces[a]:spaces[b] + 1])
            if ids is not None:
                step[a] += 1
                step[b] -= 1
                met.update(ids)
    for r in ranges:
        step[r["start"]] += 1
        step[r["end"]] -= 1
    turns = np.flatnonzero(np.diff(np.cumsum(step) > 0, prepend=False))
    return list(zip(turns[::2].tolist(), turns[1::2].tolist())), met


def _scan(benchmark: Broadcast, size: int, last: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(benchmark, size)
        for piece in pieces(batches):
            texts = piece.column("text").to_pylist()
            out = {"n_words": [], "ranges": [], "items": [], "passages": []}
            for text, before, items in zip(texts, piece.column("ranges").to_pylist(), piece.column("items").to_pylist()):
                words = plain(text)
                ranges, met = _mark(words, index, size, before, items)
                spots = [m.span() for m in _WORD.finditer(text)] if ranges and last else []
                out["n_words"].append(words.count(" ") - 1)
                out["ranges"].append([{"start": a, "end": b} for a, b in ranges])
                out["items"].append(sorted(met))
                out["passages"].append([{"start": spots[a][0], "end": spots[b - 1][1]} for a, b in ranges if last])
            kept = pa.nulls(len(texts), pa.string()) if last else piece.column("text")
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), kept, pa.array(out["n_words"], pa.int64()), pa.array(out["ranges"], span),
                 pa.array(out["items"], pa.list_(pa.string())), pa.array(out["passages"], span)],
                ["id", "text", *out])
    return scan


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = WINDOW_WORDS, shard_chars: int = SHARD_CHARS) -> DataFrame:
    """Which words of each document lie inside an occurrence of a benchmark window.

    ``benchmark`` has item_id and text. Returns one row per row of ``docs``: the id column, n_words,
    n_hit, items (ids of the items met, as sorted strings), passages (start and end of every run of hit
    words, in characters of the original text) and contaminated. Null and empty texts have no words;
    an item without an id still marks words. Other columns are not read.

    The benchmark is sent to all tasks, and each worker builds the automaton once. A benchmark of more than ``shard_chars`` characters is split into
    several, which read the documents one after another.
    """
    spark = docs.sparkSession
    spans = ArrayType(StructType().add("start", "long").add("end", "long"))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.array().cast(spans).alias("ranges"), F.array().cast("array<string>").alias("items"))
    schema = StructType([found.schema["id"], found.schema["text"]]).add("n_words", "long").add("ranges", spans).add(
        "items", ArrayType(StringType())).add("passages", spans)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    shards = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // shard_chars))
    for shard in range(shards):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        texts = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        if shard:
            ensure_checkpoint_dir(spark)
            found = found.checkpoint()
        found = found.select("id", "text", "ranges", "items").mapInArrow(
            _scan(texts, size, shard == shards - 1), schema)
    n_hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "items", "passages").withColumn(
        "contaminated", contaminated(F.col("n_words"), F.col("n_hit")))


def contaminated(n_words: Column, n_hit: Column) -> Column:
    return (n_hit > 0) & (ONE_HIT_IN * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return benchmark_hits(rows, benchmark, id_col="row").filter(~F.col("contaminated")).select("row.*")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hit words, the number of items met and a digest of their ids, per document."""
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def contamination_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents of a landing folder."""
    return contamination_report(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
