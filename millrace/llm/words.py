"""Words of many texts at once, as numpy arrays over the Arrow buffers.

A word is a run of bytes that are no separators; upper-case A-Z count as lower case.
Every word gets a 64-bit hash, computed from prefix sums over the bytes, so no Python
object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
PIECE_ROWS = 50_000
CHUNK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes) -> np.ndarray:
    """A random code per byte value; 0 for separators, equal for both cases of A-Z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(separators)] = 0
    return codes


#: Words between white space, and words of ASCII letters, digits and all non-ASCII characters.
SPACED = byte_codes(b"\t\n\x0b\x0c\r ")
ALPHANUMERIC = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(BASE, CHUNK_BYTES + 1)
_DOWN = _powers(pow(BASE, -1, 1 << 64), CHUNK_BYTES + 1)


@dataclass
class Words:
    """Words in order. ``first[i]:first[i + 1]`` are those of text i; starts and ends are byte
    positions in ``data``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes and the offset of each; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, where, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(where, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, codes: np.ndarray = SPACED) -> Words:
    """The words of each text; bounded scratch memory however long a text is."""
    data, offsets = text_bytes(texts)
    parts, at, size = [], 0, CHUNK_BYTES
    while at < len(data):
        end = min(at + size, len(data))
        code = codes[data[at:end]]
        inside = code != 0
        edge = np.zeros(end - at + 1, bool)
        lo, hi = np.searchsorted(offsets, (at, end + 1))
        edge[offsets[lo:hi] - at] = True
        if end < len(data) and inside[-1] and not edge[-1]:
            # The last word may go on: end this chunk where that word begins.
            edge[1:] |= ~inside
            cut = int(np.flatnonzero(edge)[-1]) if edge.any() else 0
            if cut == 0:
                size *= 2
                continue
            end, code, inside, edge = at + cut, code[:cut], inside[:cut], edge[:cut + 1]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | edge[1:-1]
        s, e = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        n = len(code)
        up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(code * up[:n], out=sums[1:])
        parts.append((mix((sums[e] - sums[s]) * down[s]), s + at, e + at))
        at, size = end, CHUNK_BYTES
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (
        np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of a few MB of text, so that scratch arrays stay small."""
    for batch in batches:
        sizes = text_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(sizes, sizes[at] + size, "right")) - 1
            end = min(max(end, at + 1), at + PIECE_ROWS, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every n words in a row, and the index of the first of them.

    A text of fewer words, but not none, counts as one run.
    """
    counts = words.counts
    last = np.repeat(words.first[1:], counts)
    at = np.arange(len(words.hashes))
    full = at + n <= last
    short = np.zeros(len(at), bool)
    short[words.first[:-1][(counts > 0) & (counts < n)]] = True
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        here = full | (short & (at + k < last))
        here = np.flatnonzero(here)
        out[here] = mix(out[here] * np.uint64(BASE) + words.hashes[here + k])
    chosen = np.flatnonzero(full | short)
    return out[chosen], chosen
