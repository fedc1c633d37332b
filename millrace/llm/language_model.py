"""Log probabilities of whole documents under a language model learnt from the corpus.

Every training document is counted: how often each word occurs. The commonest words form the vocabulary of
a gated recurrent network, which learns from the same documents in parallel; after each round the
learners' weights are averaged. A word outside the vocabulary gets the network's probability of
meeting such a word, times its share of all of them by the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.gru import END, RARE, GatedModel
from millrace.llm.words import pieces, words_of
from millrace.session import ensure_checkpoint_dir

VOCABULARY = 4_000       # words that the network tells apart
HEAD = 200_000           # most words whose counts are sent to every task; the others' are joined
LEARNER_BYTES = 8 << 20  # text per learner and round
ROUNDS = 2
BATCH_BYTES = 12 << 20   # text that is scored side by side
END_WORD = 1             # stands for the end of a document among word hashes
CHUNK = 1 << 12          # weights in one row while they are averaged
AVERAGED = 64            # learners whose weights one task averages first


@dataclass
class Head:
    """Hashes of the commonest words in order, their counts, and the network's number of each."""

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (0 if not in the head) and numbers (RARE if not in the vocabulary)."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return np.where(known, self.counts[at], 0), np.where(known, self.numbers[at], RARE)


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, END_WORD after each, and where each begins."""
    words = words_of(texts)
    first = words.first + np.arange(len(words.first))
    return np.insert(words.hashes.view(np.int64), words.first[1:], END_WORD), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, size=BATCH_BYTES):
        words, times = np.unique(_with_ends(piece.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(times)], ["word", "times"])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word (a 64-bit hash) and the end of a document occur in all of ``texts``."""
    return texts.select("text").mapInArrow(_count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def _head(counts: DataFrame, most: int) -> tuple[Head, int]:
    """The commonest words, at most ``most``: all that occur at least so often; and that least count."""
    scale = F.floor(F.log2("times") * 16)
    steps = counts.groupBy(scale.alias("step")).agg(F.count("*").alias("n"), F.min("times").alias("least")).collect()
    least, total = 1 << 62, 0
    for row in sorted(steps, key=lambda r: -r["step"]):
        total += row["n"]
        if total > most:
            break
        least = row["least"]
    table = counts.filter(F.col("times") >= least).toArrow()
    words, times = table.column("word").to_numpy(), table.column("times").to_numpy()
    order = np.argsort(words)
    words, times = words[order], times[order]
    numbers = np.full(len(words), RARE)
    known = [i for i in np.lexsort((words, -times))[:VOCABULARY + 1] if words[i] != END_WORD]
    numbers[known] = np.arange(2, len(known) + 2)
    numbers[words == END_WORD] = END
    if not len(words):
        words, times, numbers = np.array([END_WORD]), np.array([0]), np.array([END])
    return Head(words, times, numbers), least


def _learn(model, head):
    def learn(table: pa.Table) -> pa.Table:
        words, first = _with_ends(table.column("text").combine_chunks())
        own: GatedModel = model.value
        start = own.flat()
        own.train(head.value.find(words)[1], first)
        weights = own.flat()
        own.load(start)       # the worker may serve another learner with the same object
        chunks = [weights[at:at + CHUNK].tolist() for at in range(0, len(weights), CHUNK)]
        return pa.table({"learner": pa.array([table.column("learner")[0].as_py()] * len(chunks), pa.int64()),
                         "chunk": pa.array(np.arange(len(chunks))), "weights": pa.array(chunks, pa.list_(pa.float32())),
                         "learners": pa.array(np.ones(len(chunks), np.int64))})
    return learn


LEARNT = "learner long, chunk long, weights array<float>, learners long"


def _average(table: pa.Table) -> pa.Table:
    """The mean weights of one chunk, where each row stands for so many learners."""
    rows, share = table.column("weights").combine_chunks(), table.column("learners").to_numpy()
    mean = share @ rows.flatten().to_numpy().reshape(len(rows), -1) / share.sum()
    return pa.table({"learner": table.column("learner")[:1], "chunk": table.column("chunk")[:1],
                     "weights": pa.array([mean.tolist()], pa.list_(pa.float32())), "learners": pa.array([int(share.sum())])})


def train_model(texts: DataFrame, head: Head, weights: np.ndarray, rounds: int = ROUNDS) -> GatedModel:
    """Learn from all ``texts`` (columns place: a hash, and text), each once.

    The number of learners grows with the corpus; what one reads does not.
    """
    context, model = texts.sparkSession.sparkContext, GatedModel(weights)
    sent_head = context.broadcast(head)
    dealt = texts.select(F.pmod("place", F.lit(rounds)).alias("round"), "place", "text").checkpoint()
    size = dealt.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    learners = 1 + size // rounds // LEARNER_BYTES
    for turn in range(rounds):
        sent = context.broadcast(model)
        learnt = dealt.filter(F.col("round") == turn).withColumn(
            "learner", F.pmod(F.xxhash64("place"), F.lit(learners))).groupBy("learner").applyInArrow(
            _learn(sent, sent_head), LEARNT)
        groups = -(-learners // AVERAGED)
        while groups > 1:
            learnt = learnt.groupBy("chunk", F.pmod("learner", F.lit(groups)).alias("group")).applyInArrow(_average, LEARNT)
            groups = -(-groups // AVERAGED) if groups > AVERAGED else 1
        rows = learnt.groupBy("chunk").applyInArrow(_average, LEARNT).collect()
        if rows:
            model = GatedModel(weights)
            model.load(np.concatenate([r["weights"] for r in sorted(rows, key=lambda r: r["chunk"])]))
    return model


def _score(model, head):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=BATCH_BYTES):
            words, first = _with_ends(piece.column("text"))
            counts, numbers = head.value.find(words)
            owner = np.repeat(np.arange(piece.num_rows), np.diff(first))
            sums = lambda x: np.bincount(owner, x, piece.num_rows)
            logs, rare = np.log10(counts + 1.0), numbers == RARE
            tail = counts == 0
            tails = np.concatenate([[0], np.cumsum(tail)])[first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), pa.array(np.diff(first)), pa.array(sums(~tail).astype(np.int64)),
                 pa.array(sums(rare).astype(np.int64)), pa.array(sums(logs)), pa.array(sums(logs * rare)),
                 pa.array(model.value.score(numbers, first) / np.log(10)), pa.ListArray.from_arrays(tails, pa.array(words[tail]))],
                ["row", "n_tokens", "n_head", "n_rare", "head_logs", "rare_logs", "network", "tail"])
    return score


def held_out(doc_id: Column) -> Column:
    """A fixed seventh of documents, from which nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", head_words: int = HEAD) -> DataFrame:
    """Score every text by a model of those that are not held out.

    Returns one row per row of ``docs``: the id column, held_out, n_tokens (words and one end), n_known (those
    that training texts have), train_tokens, base_score (log10 probability by smoothed word counts) and
    score (log10 probability by the model). A null text counts as empty: an end alone. A row without an id is
    learnt from. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).alias("id"), held_out(F.col(id_col)).alias("held_out"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    training = texts.filter(~F.col("held_out"))
    counts = word_counts(training).checkpoint()
    total = counts.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    head, least = _head(counts, head_words)
    number = head.numbers
    weights = np.zeros(2 + max(0, int((number > RARE).sum())))
    weights[number[number != RARE]] = head.counts[number != RARE] + 1
    everything = total["tokens"] + total["words"] + 1
    rare = max(1.0, everything - weights.sum())
    weights[RARE] = rare
    weights[END] = max(1, weights[END])
    model = context.broadcast(train_model(training.select(F.xxhash64("id", "text").alias("place"), "text"), head, weights))

    row = F.struct(F.monotonically_increasing_id().alias("key"), "id", "held_out")
    inputs = texts.select(row.alias("row"), "text")
    kind = inputs.schema["row"].dataType.simpleString()
    scored = inputs.mapInArrow(
        _score(model, context.broadcast(head)),
        f"row {kind}, n_tokens long, n_head long, n_rare long, head_logs double, rare_logs double, network double, "
        "tail array<long>").checkpoint()
    tail = scored.select("row.key", F.explode("tail").alias("word")).join(
        counts.filter(F.col("times") < least), "word").groupBy("key").agg(
        F.count("*").alias("n_tail"), F.sum(F.log10(F.col("times") + 1)).alias("tail_logs"))
    more = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(tail, F.col("row.key") == F.col("key"), "left").select(
        F.col("row.id").alias(id_col), F.col("row.held_out").alias("held_out"), "n_tokens",
        (F.col("n_head") + more("n_tail")).alias("n_known"), F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (F.col("head_logs") + more("tail_logs") - F.col("n_tokens") * float(np.log10(everything))).alias("base_score"),
        (F.col("network") + F.col("rare_logs") + more("tail_logs") - F.col("n_rare") * float(np.log10(rare))).alias("score"))


def score_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents of a landing folder."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
