"""Secrets in texts: known patterns, and random strings found by how badly a tokenizer packs them.

A subword vocabulary packs words, names and code into few tokens; keys and passwords drawn at random
fall apart into tokens of one or two characters. Long unbroken strings with few characters per token
are reported, unless they have the form of a digest or identifier.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.words import pieces

#: Kinds in the order in which spans of the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ASSIGNED_CHARS = 12
ASSIGN_HINTS = ("passw", "secret", "token", "api")
#: An access key of 18 characters or more, and 16 or more hexadecimal digits, each as long as it goes.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+(?![A-Za-z0-9+/_=-])")
CHARS_PER_TOKEN = 1.8
PIECE_CHARS = 512     # longer strings are tested in pieces that overlap by half
#: For letters of one case, taken as lower-case ones: long compound words of a dozen languages have 1.78 or more,
#: most random letters less than this.
LETTERS_PER_TOKEN = 1.75
LETTERS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Digests (MD5, SHA-1, SHA-2), UUIDs and plain numbers such as card, phone and serial numbers.
IDENTIFIER = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9_/+=-]+")

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file of a byte-level vocabulary; by default the English one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@cache
def _encoding(ranks: bytes):
    import tiktoken
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def chars_per_token(text: str, ranks: bytes) -> float:
    return len(text) / max(1, len(_encoding(ranks).encode_ordinary(text)))


def _is_random(text: str, ranks: bytes, limit: float) -> bool:
    if LETTERS.fullmatch(text):
        text, limit = text.lower(), min(limit, LETTERS_PER_TOKEN)
    return not IDENTIFIER.fullmatch(text) and chars_per_token(text, ranks) < limit


def _has_random_piece(text: str, ranks: bytes, limit: float) -> bool:
    half = PIECE_CHARS // 2
    return any(_is_random(text[at:at + PIECE_CHARS], ranks, limit) for at in range(0, max(1, len(text) - half), half))


def find_secrets(text: str, ranks: bytes, limit: float = CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """All spans (start, index of the kind, end) of one text in order; positions count characters."""
    found, lower = [], text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        if _has_random_piece(m[0], ranks, limit):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _scan(ranks, limit: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            starts, kinds, ends, counts = [], [], [], [0]
            for text in piece.column("text").to_pylist():
                for start, kind, end in find_secrets(text, ranks.value, limit) if text else ():
                    starts.append(start)
                    kinds.append(KINDS[kind])
                    ends.append(end)
                counts.append(len(starts))
            spans = pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["kind", "start", "end"])
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(n) for n in piece.schema.names), pa.ListArray.from_arrays(np.array(counts, np.int32), spans)],
                [*piece.schema.names, "spans"])
    return scan


_SPANS = "spans array<struct<kind: string, start: long, end: long>>"


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: bytes | None = None,
                 limit: float = CHARS_PER_TOKEN) -> DataFrame:
    """The id and the secrets of every document.

    Returns one row per row of ``docs``: the id column and spans, an array of (kind, start, end) in
    order of start, then kind as listed in KINDS; positions count characters, the end is exclusive.
    A null or empty text has no spans. Spans of different kinds may overlap. ``vocabulary`` holds the
    ranks of a byte-level vocabulary (under a MB), which every task gets.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_scan(ranks, limit), f"id {kind}, text string, {_SPANS}").select(
        F.col("id").alias(id_col), "spans")


def _mask(ranks, limit: float, mark: str):
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = piece.column("text").to_pylist()
            for i, text in enumerate(texts):
                spans = [(a, b) for a, kind, b in (find_secrets(text, ranks.value, limit) if text else ())
                         if KINDS[kind] != "hex" or not IDENTIFIER.fullmatch(text, a, b)]
                if spans:
                    out, at = [], 0
                    for start, end in spans:
                        if start >= at:
                            out += [text[at:start], mark]
                        at = max(at, end)
                    texts[i] = "".join(out) + text[at:]
            names = piece.schema.names
            columns = [pa.array(texts, piece.schema.field("text").type) if n == "text" else piece.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names)
    return mask


def mask_secrets(docs: DataFrame, vocabulary: bytes | None = None, limit: float = CHARS_PER_TOKEN,
                 mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text column replaced by ``mark``; all rows and columns stay.

    Hexadecimal strings that are digests, UUIDs or plain numbers stay unless something names them a secret.
    Null and empty texts stay as they are.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    return docs.mapInArrow(_mask(ranks, limit, mark), docs.schema)


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per kind of pattern, a digest of the pattern spans, and all spans as text."""
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return secret_spans(docs).select(
        "doc_id", _count("assign"), _count("access"), _count("hex"), F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"), _count("random"))


def secret_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents of a landing folder."""
    return secret_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
