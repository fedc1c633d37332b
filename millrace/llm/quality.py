"""Quality of texts, learnt from labelled ones by a factorisation machine.

Features are hashed words and statistics of a text's structure and size. Every feature has a weight
and a short vector; the product of two features' vectors weighs their interaction. The sum over all
pairs comes from the square of a sum less a sum of squares, so a text is scored in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.words import pieces, text_bytes, words_of

WORD_BITS = 14
FACTORS = 8
SAMPLE = 8_000        # labelled texts, at most about, that a model is fitted on
EPOCHS = 8
BATCH = 64
RATE = 0.05
DECAY = 1e-4
ACCEPTED = 0.7
SEED = 7

_MARKS = np.zeros(256, np.uint8)
for _kind, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'?-", b"\n",
                                b"!\"#$%&()*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)), b"\0\r\t"), 1):
    _MARKS[list(_chars)] = _kind


@dataclass
class Features:
    """Hashed words (``first[i]:first[i + 1]`` belong to text i) and a row of statistics per text."""

    words: np.ndarray
    first: np.ndarray
    stats: np.ndarray

    def rows(self, chosen: np.ndarray) -> Features:
        sizes = np.diff(self.first)[chosen]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) + np.repeat(self.first[chosen] - first[:-1], sizes)
        return Features(self.words[at], first, self.stats[chosen])


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of the rows between cuts; 0 where there are none."""
    out = np.zeros((len(cuts) - 1, *values.shape[1:]), np.float64)
    filled = np.diff(cuts) > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, cuts[:-1][filled], axis=0, dtype=np.float64)
    return out


def features_of(texts: pa.Array) -> Features:
    """Features from the text alone; a null text counts as empty."""
    words = words_of(texts)
    data, offsets = text_bytes(texts)
    n, size = np.maximum(1, words.counts), np.maximum(1, np.diff(offsets))
    marks = _MARKS[data]
    stats = [_sums(marks == kind, offsets) / size for kind in range(1, 8)]
    rows = words.rows
    again = np.zeros(len(rows), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    keyed = np.sort((rows.astype(np.uint64) << np.uint64(48)) | (words.hashes >> np.uint64(16)))
    distinct = keyed[np.diff(keyed, prepend=~keyed[:1]) != 0] >> np.uint64(48)
    lengths = words.ends - words.starts
    stats += [_sums(again, words.first) / n, np.bincount(distinct.astype(np.int64), minlength=len(n)) / n,
              _sums(lengths == 1, words.first) / n, _sums(lengths, words.first) / n / 10,
              np.log1p(words.counts) / 5, np.log1p(np.diff(offsets)) / 5]
    return Features((words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32), words.first, np.stack(stats, 1))


class FactorisationMachine:
    """Weights and factor vectors of hashed words and of standardised statistics."""

    def __init__(self, n_stats: int, factors: int = FACTORS, seed: int = SEED):
        draw = np.random.default_rng(seed)
        n = (1 << WORD_BITS) + n_stats
        self.bias = 0.0
        self.params = np.concatenate([np.zeros((n, 1)), draw.normal(0, 0.05, (n, factors))], 1).astype(np.float32)
        self.mean, self.scale = np.zeros(n_stats), np.ones(n_stats)

    def _forward(self, x: Features):
        """Log odds, and what their gradient needs. Each word of a text of n counts 1 / sqrt(n)."""
        value = 1 / np.sqrt(np.maximum(1, np.diff(x.first)))[:, None]
        stats = np.clip((x.stats - self.mean) / self.scale, -4, 4)
        word, stat = self.params[:1 << WORD_BITS], self.params[1 << WORD_BITS:]
        own = word[x.words]
        total = _sums(own, x.first) * value + stats @ stat
        squares = _sums(own[:, 1:] ** 2, x.first) * value ** 2 + stats ** 2 @ stat[:, 1:] ** 2
        odds = self.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(1)
        return odds, total, value, stats, own

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._forward(x)[0], -30, 30)))

    def fit(self, x: Features, y: np.ndarray, epochs: int = EPOCHS, rate: float = RATE, seed: int = SEED) -> None:
        """Stochastic gradient descent with step sizes by feature (Adagrad)."""
        if not len(y):
            return
        self.mean, self.scale = x.stats.mean(0), x.stats.std(0) + 1e-3
        share = np.clip(y.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        seen, draw = np.full(self.params.shape, 1e-3, np.float32), np.random.default_rng(seed)
        for _ in range(epochs):
            order = draw.permutation(len(y))
            for at in range(0, len(y), BATCH):
                rows = order[at:at + BATCH]
                part = x.rows(rows)
                odds, total, value, stats, own = self._forward(part)
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y[rows]) / len(rows)
                pull = np.concatenate([np.ones((len(rows), 1)), total[:, 1:]], 1) * error[:, None]
                sizes = np.diff(part.first)
                step = np.repeat(pull * value, sizes, 0)
                step[:, 1:] -= own[:, 1:] * np.repeat(error[:, None] * value ** 2, sizes, 0)
                grad = DECAY * self.params
                np.add.at(grad, part.words, step.astype(np.float32))
                stat = self.params[1 << WORD_BITS:]
                grad[1 << WORD_BITS:] += stats.T @ pull
                grad[1 << WORD_BITS:, 1:] -= stat[:, 1:] * (stats ** 2).T.dot(error)[:, None]
                seen += grad ** 2
                self.params -= rate * grad / np.sqrt(seen)
                self.bias -= rate * float(error.sum())


_MODEL = "bias double, mean array<double>, scale array<double>, params binary"


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, labels = [], []
    for piece in pieces(batches):
        parts.append(features_of(piece.column("text")))
        labels.append(piece.column("label").to_numpy(zero_copy_only=False))
    if not parts:
        return
    ends = np.cumsum([0, *(len(p.words) for p in parts)])
    x = Features(np.concatenate([p.words for p in parts]),
                 np.concatenate([[0], *(p.first[1:] + end for p, end in zip(parts, ends))]),
                 np.concatenate([p.stats for p in parts]))
    model = FactorisationMachine(x.stats.shape[1])
    model.fit(x, np.concatenate(labels).astype(float))
    yield pa.RecordBatch.from_pylist([{"bias": model.bias, "mean": model.mean.tolist(), "scale": model.scale.tolist(),
                                       "params": model.params.tobytes()}])


def fit_quality(labelled: DataFrame) -> FactorisationMachine:
    """Fit a model on texts with a 0 or 1 label, in one task; the caller bounds their number.

    Without any labelled text every score is one half.
    """
    rows = labelled.select("text", "label").repartition(1).sortWithinPartitions(F.xxhash64("text"), "label").mapInArrow(_fit, _MODEL).collect()
    stats = features_of(pa.array([""])).stats.shape[1]
    model = FactorisationMachine(stats)
    if rows:
        model.bias, model.mean, model.scale = rows[0]["bias"], np.array(rows[0]["mean"]), np.array(rows[0]["scale"])
        model.params = np.frombuffer(rows[0]["params"], np.float32).reshape(model.params.shape)
    else:
        model.params = np.zeros_like(model.params)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int = SAMPLE) -> DataFrame:
    """About ``rows`` labelled documents at most, chosen by a hash of doc_id: text and label.

    A document labelled more than once counts as good only if all its labels say so.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(label_col).alias("label"))
    keep = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, rows / max(1, known.count())))
    # The sample's size is bounded by ``rows``, so it can go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(known.filter(keep)), "doc_id").select("text", "label")


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            scores = model.value.score(features_of(piece.column("text")))
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(scores)], ["row", "score"])
    return score


def quality_scores(docs: DataFrame, model: FactorisationMachine, keep: Column | str, text_col: str = "text") -> DataFrame:
    """``keep`` (a column or struct of ``docs``, returned as row) and the score of every text.

    Scores lie between 0 and 1; a null text scores as an empty one. Only the text is an input.
    """
    rows = docs.select((F.col(keep) if isinstance(keep, str) else keep).alias("row"), F.col(text_col).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_score(sent), rows.select("row", F.lit(0.0).alias("score")).schema)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fixed quarter of documents, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict for every document, learnt from labels outside the held-out quarter."""
    model = fit_quality(labelled_sample(docs, labels.filter(~held_out()), "quality"))
    return quality_scores(docs, model, "doc_id").select(
        F.col("row").alias("doc_id"), held_out("row").alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> DataFrame:
    """The rows of ``docs`` whose text is accepted, with all their columns."""
    model = fit_quality(labelled_sample(docs, labels.filter(~held_out()), label_col))
    return quality_scores(docs, model, F.struct("*")).filter(F.col("score") >= ACCEPTED).select("row.*")


def quality_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents of a landing folder."""
    return quality_report(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
