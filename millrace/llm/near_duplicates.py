"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct five-word shingles. Every set gets a signature of
minwise tokens. In each of several independent trees a node selects signature positions, and a
set goes on to the child named by its minwise token there, so similar sets tend to share their
path. Small nodes are compared exhaustively on signatures; large ones branch again. Sets that look
alike anywhere form a candidate class, and within a class links are confirmed on the full sets.

Equal sets are merged first. Comparisons stop inside what is already connected: a group of copies
costs about one comparison per member and never yields all its pairs. A large class is confirmed in
blocks that share a few typical sets, which link most of it; only what is still apart from its largest
component then meets the whole class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.llm.graph import components, packed
from millrace.llm.words import BASE, mix, pieces, runs, words_of
from millrace.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 85          # percent of the union that two sets share at least
DROP_SIMILARITY = 80     # the same, for copies that are dropped
SIGNATURE = 64           # minwise tokens per set
TREES = 10
NODE_LIMIT = 4_000       # sets compared exhaustively in one node
LEVELS = 5               # a node still larger below the last level is a candidate class as it is
CLASS_WORDS = 200_000    # shingles of a class that are confirmed at once, in one block
TYPICAL = 8              # sets of a large class, those with its commonest minwise tokens, that every block has
RANDOM = 24              # further sets, about, that every block has
SLACK = 4.0              # standard errors by which a signature may understate a similarity
FILTER_LOG = (16, 28)    # least and largest binary logarithm of the bits in the filter of sets needed again

_SEEDS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, in order (48-bit hashes), and the offset of each text."""
    words = words_of(texts)
    hashes, at = runs(words, SHINGLE_WORDS)
    rows = words.rows[at].astype(np.uint64)
    keyed = np.sort((rows << np.uint64(48)) | (hashes >> np.uint64(16)))
    keyed = keyed[np.diff(keyed, prepend=~keyed[:1]) != 0]
    offsets = np.searchsorted(keyed >> np.uint64(48), np.arange(len(texts) + 1))
    return keyed & np.uint64((1 << 48) - 1), offsets


def _set_ids(shingles: np.ndarray, offsets: np.ndarray, filled: np.ndarray) -> np.ndarray:
    ids = np.zeros(len(offsets) - 1, np.uint64)
    if filled.any():
        ids[filled] = np.add.reduceat(mix(shingles + np.uint64(BASE)), offsets[:-1][filled])
    return ids.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        shingles, offsets = shingle_sets(piece.column("text"))
        sizes = np.diff(offsets)
        filled = sizes > 0
        signature = np.zeros((len(sizes), SIGNATURE), np.int32)
        starts = offsets[:-1][filled]
        for k, seed in enumerate(_SEEDS if len(starts) else ()):
            least = np.minimum.reduceat(shingles * seed, starts)
            signature[filled, k] = (mix(least) >> np.uint64(33)).astype(np.int32)
        cuts = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * SIGNATURE)
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), pa.array(sizes), pa.array(_set_ids(shingles, offsets, filled)),
             pa.ListArray.from_arrays(cuts, pa.array(signature.ravel()))],
            ["id", "n_shingles", "set_id", "signature"])


def _needed_sets(wanted: np.ndarray):
    """Emit the shingles of the sets whose bit is on in ``wanted``, once per slice."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            shingles, offsets = shingle_sets(piece.column("text"))
            ids = _set_ids(shingles, offsets, np.diff(offsets) > 0)
            slots = ids.view(np.uint64) & np.uint64(8 * len(wanted) - 1)
            on = (wanted[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1
            _, first = np.unique(ids, return_index=True)
            rows = first[(on[first] == 1) & (np.diff(offsets)[first] > 0)]
            sets = [shingles[offsets[r]:offsets[r + 1]].tobytes() for r in rows]
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(sets, pa.binary())],
                                             ["set_id", "shingles"])
    return emit


def _merge(label: np.ndarray, into: int, hits: np.ndarray) -> None:
    label[np.isin(label, label[hits])] = label[into]


def _alike_in_nodes(least_equal: int):
    """Link sets of a node whose signatures agree in ``least_equal`` places, up to connection."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            offsets = members.offsets.to_numpy() - members.offsets[0].as_py()
            flat = members.flatten()
            ids = flat.field("set_id").to_numpy()
            sketch = flat.field("sketch").cast(pa.large_binary())
            marks = np.frombuffer(sketch.buffers()[2], np.uint8)[
                np.frombuffer(sketch.buffers()[1], np.int64)[sketch.offset]:][:len(ids) * SIGNATURE]
            marks = marks.reshape(-1, SIGNATURE)
            sizes = np.diff(offsets)
            heads = np.repeat(offsets[:-1], sizes)
            alike = np.zeros(len(ids), bool)
            for lo in range(0, len(ids), 1 << 16):
                part = slice(lo, lo + (1 << 16))
                alike[part] = (marks[part] == marks[heads[part]]).sum(1) >= least_equal
            a, b = [ids[heads[alike]]], [ids[alike]]
            apart = np.add.reduceat(~alike, offsets[:-1]) if len(ids) else sizes
            for node in np.flatnonzero((apart > 0) & (sizes > 2)):
                lo, hi = offsets[node], offsets[node + 1]
                label = np.where(alike[lo:hi], 0, np.arange(hi - lo))
                for p in range(1, hi - lo - 1):
                    others = p + 1 + np.flatnonzero(label[p + 1:] != label[p])
                    hits = others[(marks[lo + others] == marks[lo + p]).sum(1) >= least_equal]
                    if len(hits):
                        _merge(label, p, hits)
                        a.append(np.full(len(hits), ids[lo + p]))
                        b.append(ids[lo + hits])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])
    return link


def link_sets(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None,
              asking: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs sharing ``percent`` of their union would.

    Sets with the same ``known`` label are connected already. If ``asking`` is given, only pairs with one of
    the sets it marks count. Sets made of the class's commonest shingles go first, as most others link to them.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.add.reduceat(counts[place], starts) / sizes
    label = np.arange(len(sets)) if known is None else np.unique(known, return_inverse=True)[1]
    order, links = np.argsort(-common, kind="stable"), []
    for p in order if asking is None else order[asking[order]]:
        if (label == label[0]).all():
            break
        present = np.zeros(len(distinct), bool)
        present[place[starts[p]:starts[p] + sizes[p]]] = True
        shared = np.add.reduceat(present[place], starts, dtype=np.int64)
        hits = np.flatnonzero((100 * shared >= percent * (sizes + sizes[p] - shared)) & (label != label[p]))
        if len(hits):
            _merge(label, p, hits)
            links += [(p, h) for h in hits]
    return links


def _confirm(percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        order = table.column("part").combine_chunks().to_numpy()
        by = np.argsort(order, kind="stable")
        cuts = np.flatnonzero(np.diff(order[by], prepend=order[by[:1]] - 1, append=order[by[-1:]] + 1))
        ids, known, shingles = table.column("set_id").to_numpy(), table.column("label").to_numpy(), table.column("shingles")
        asking = table.column("asks").to_numpy()
        a, b = [], []
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            rows = by[lo:hi]
            if hi - lo > 1:
                sets = [np.frombuffer(shingles[r].as_py(), np.uint64) for r in rows.tolist()]
                for p, q in link_sets(sets, percent, known[rows], asking[rows]):
                    a.append(ids[rows[p]])
                    b.append(ids[rows[q]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return confirm


def _child(node: Column, position: Column) -> Column:
    position = F.pmod(position, F.lit(SIGNATURE)).cast("int")
    return F.xxhash64(node, position, F.get("signature", position))


def _candidates(classes: DataFrame, n: int, percent: int, trees: int, node_limit: int) -> DataFrame:
    """Edges between sets that look alike in some node of some tree. There are ``n`` sets."""
    share = percent / 100
    least = math.ceil(SIGNATURE * share - SLACK * math.sqrt(SIGNATURE * share * (1 - share)))
    nodes = classes.select("set_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(trees - 1)),
        lambda t: _child(t, F.xxhash64(t)))).alias("node"))
    sketched = classes.select("set_id", F.unhex(F.array_join(F.transform(
        "signature", lambda m: F.lpad(F.hex(F.pmod(m, F.lit(256))), 2, "0")), "")).alias("sketch"))
    edges = []
    for level in range(1, LEVELS + 1):
        sizes = packed(nodes.groupBy("node").count().filter("count > 1"), n * trees).checkpoint()
        small = nodes.join(sizes.filter(F.col("count") <= node_limit).select("node"), "node")
        members = small.join(sketched, "set_id").groupBy("node").agg(
            F.collect_list(F.struct("set_id", "sketch")).alias("members")).select("members")
        edges.append(members.mapInArrow(_alike_in_nodes(least), "a long, b long"))
        large = sizes.filter(F.col("count") > node_limit).select("node")
        if large.isEmpty():
            break
        nodes = nodes.join(large, "node")
        if level == LEVELS:
            edges.append(nodes.join(nodes.groupBy("node").agg(F.min("set_id").alias("a")), "node")
                         .select("a", F.col("set_id").alias("b")))
            break
        # One child, and a second one often enough that a pair at the threshold keeps one shared
        # path on average.
        again = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 20)) < int((1 / share - 1) * (1 << 20))
        first, second = (_child(F.col("node"), F.xxhash64("node", F.lit(k))) for k in (2, 3))
        nodes = packed(nodes.join(classes.select("set_id", "signature"), "set_id").select(
            "set_id", F.explode(F.when(again, F.array(first, second)).otherwise(F.array(first))).alias("node")
        ).distinct(), n * trees).checkpoint()
    out = edges[0]
    for more in edges[1:]:
        out = out.union(more)
    return out


def _in_blocks(alike: DataFrame, signatures: DataFrame, class_words: int) -> DataFrame:
    """The block of every set (root, own, blocks), and whether all blocks of its class have it (shared).

    Those are the sets whose signature agrees most with the commonest tokens of the class, and some random ones.
    """
    n = alike.count()
    sizes = alike.groupBy("root").agg(F.ceil(F.sum("n_shingles") / class_words).alias("blocks"), F.count("*").alias("sets"))
    sized = packed(alike.join(sizes, "root"), n).withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks"))
    large = packed(sized.filter("blocks > 1").select("root", "set_id").join(signatures, "set_id"), n)
    tokens = large.select("root", F.posexplode("signature").alias("at", "token")).groupBy("root", "at", "token").count()
    usual = tokens.groupBy("root", "at").agg(F.max(F.struct("count", "token")).alias("top")).groupBy("root").agg(
        F.sort_array(F.collect_list(F.struct("at", "top.token"))).alias("usual"))
    agree = F.size(F.filter("usual", lambda u: F.get("signature", u["at"]) == u["token"]))
    place = F.row_number().over(Window.partitionBy("root").orderBy(F.desc("agree"), "set_id"))
    typical = large.join(usual, "root").select("root", "set_id", agree.alias("agree")).withColumn("place", place).filter(
        F.col("place") <= TYPICAL).select("set_id", F.lit(True).alias("typical"))
    drawn = F.pmod(F.xxhash64("set_id", F.lit(1)), "sets") < RANDOM
    return packed(sized.join(typical, "set_id", "left"), n).select(
        "root", "set_id", "n_shingles", "own", "blocks", ((F.col("blocks") > 1) & (F.col("typical").isNotNull() | drawn)).alias("shared"))


def _first_parts(blocks: DataFrame) -> DataFrame:
    """Every set in its own block, the shared ones in all blocks of their class."""
    numbers = F.when(F.col("shared"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("own"))
    return blocks.select("root", "set_id", "n_shingles", F.explode(numbers).alias("block")).select(
        "set_id", "n_shingles", F.xxhash64("root", "block").alias("part"), F.col("set_id").alias("label"), F.lit(True).alias("asks"))


def _later_parts(blocks: DataFrame, linked: DataFrame, class_words: int) -> DataFrame:
    """In classes of several blocks, the sets outside the largest component, with every block of their class.

    ``linked`` has the components so far. A part is one group of such sets, which ask, and one block.
    """
    n = blocks.count()
    sets = blocks.filter("blocks > 1").join(linked.select(F.col("vertex").alias("set_id"), F.col("root").alias("label")), "set_id", "left")
    sets = packed(sets, n).withColumn("label", F.coalesce("label", "set_id"))
    largest = sets.groupBy("root", "label").agg(F.sum("n_shingles").alias("size")).groupBy("root").agg(
        F.max(F.struct("size", "label")).alias("main"), F.sum("size").alias("all"))
    apart = largest.select("root", F.col("main.label").alias("main"), F.ceil((F.col("all") - F.col("main.size")) / class_words).alias("groups"))
    sets = packed(sets.join(apart.filter("groups > 0"), "root"), n).withColumn("group", F.when(
        F.col("label") != F.col("main"), F.pmod(F.xxhash64("set_id", F.lit(2)), "groups")))
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    met = F.transform(upto("groups"), lambda g: F.struct(g.alias("g"), F.col("own").alias("b")))
    asked = F.transform(upto("blocks"), lambda b: F.struct(F.col("group").alias("g"), b.alias("b")))
    return sets.select("*", F.explode(F.when(F.col("group").isNull(), met).otherwise(F.array_union(met, asked))).alias("at")).select(
        "set_id", "n_shingles", F.xxhash64("root", "at.g", "at.b").alias("part"), "label", F.col("group").eqNullSafe(F.col("at.g")).alias("asks"))


def _shingles_of(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles of the given sets (which may repeat), computed again from the texts.

    A filter sent to all tasks leaves out most others. It has about 16 bits a row up to a fixed size; what it
    lets through wrongly goes in the join that follows.
    """
    least, most = FILTER_LOG
    bits = 1 << min(most, max(least, (16 * sets.count()).bit_length()))
    slot = F.col("set_id").bitwiseAND(F.lit(bits - 1))
    filled = sets.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("bucket")).agg(
        F.bitmap_construct_agg(F.pmod("slot", F.lit(32768))).alias("bits"))
    wanted = np.zeros(bits // 8, np.uint8)
    for row in filled.collect():
        wanted[row["bucket"] * 4096:(row["bucket"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return texts.mapInArrow(_needed_sets(wanted), "set_id long, shingles binary").groupBy("set_id").agg(
        F.first("shingles").alias("shingles"))


def _links(parts: DataFrame, texts: DataFrame, percent: int, class_words: int) -> DataFrame:
    """Confirmed links within each part; as many bins of parts as their sets, copies included, need."""
    parts = parts.checkpoint()
    bins = 32 + (parts.agg(F.sum("n_shingles")).first()[0] or 0) // class_words
    return parts.join(_shingles_of(texts, parts.select("set_id")), "set_id").groupBy(
        F.pmod("part", F.lit(bins)).alias("bin")).applyInArrow(_confirm(percent), "a long, b long")


def _confirmed(alike: DataFrame, signatures: DataFrame, texts: DataFrame, percent: int, class_words: int) -> DataFrame:
    """Components (vertex, root) over all links between sets of the same class."""
    blocks = _in_blocks(alike, signatures, class_words).checkpoint()
    linked = components(_links(_first_parts(blocks), texts, percent, class_words))
    later = _later_parts(blocks, linked, class_words).checkpoint()
    if later.isEmpty():
        return linked
    more = _links(later, texts, percent, class_words).checkpoint()
    return linked if more.isEmpty() else components(linked.select(F.col("vertex").alias("a"), F.col("root").alias("b")).union(more))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = SIMILARITY, trees: int = TREES, node_limit: int = NODE_LIMIT,
                    class_words: int = CLASS_WORDS) -> DataFrame:
    """Link documents whose shingle sets share ``percent`` of their union; group what is linked.

    Returns one row per row of ``docs``: the id column, n_shingles, component_id (the smallest id
    reachable over links) and kept (whether this row's id is that one). Other columns of ``docs`` are
    not read. Documents of fewer than five words have one shingle; a null text or one without words
    has none, is linked with nothing and is kept. Equal texts always share a component, whatever
    their ids; rows without an id join components but name one only if no other row does.

    A candidate class of more than ``class_words`` shingles is confirmed in blocks, so a task's memory stays
    bounded. Work grows with the class, and with its square only as far as its sets stay apart; no link goes unseen.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = texts.mapInArrow(_describe, "id long, n_shingles long, set_id long, signature array<int>").checkpoint()
    classes = described.filter("n_shingles > 0").groupBy("set_id", "n_shingles", "signature").agg(
        F.min("id").alias("id")).checkpoint()
    n = classes.count()
    classes = packed(classes, n)
    alike = components(_candidates(classes, n, percent, trees, node_limit)).withColumnRenamed("vertex", "set_id")
    alike = packed(alike.join(classes.select("set_id", "n_shingles"), "set_id"), n).checkpoint()
    linked = _confirmed(alike, classes.select("set_id", "signature"), texts, percent, class_words)
    names = packed(classes.join(linked, F.col("set_id") == F.col("vertex"), "left"), n).select(
        "set_id", "id", F.coalesce("root", "set_id").alias("root"))
    roots = names.groupBy("root").agg(F.min("id").alias("component_id"))
    names = names.join(roots, "root").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return described.select("id", "n_shingles", "set_id").join(names, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = DROP_SIMILARITY) -> DataFrame:
    """The rows of ``docs`` (with doc_id and text) less all but one document of each component.

    All columns stay. Of rows that repeat both doc_id and text, one stays.
    """
    verdicts = near_duplicates(docs, percent=percent).groupBy(F.col("doc_id").alias("of")).agg(
        F.bool_or("kept").alias("kept"), (F.count("*") > 1).alias("repeated"))
    rows = docs.select(F.struct("*").alias("row")).join(
        verdicts.filter("not kept or repeated"), F.col("row.doc_id").eqNullSafe(F.col("of")), "left").filter(
        F.coalesce("kept", F.lit(True))).withColumn("repeated", F.coalesce("repeated", F.lit(False)))
    once = rows.filter("repeated").groupBy("row.doc_id", "row.text").agg(F.first("row").alias("row")).select("row")
    return rows.filter(~F.col("repeated")).select("row").union(once).select("row.*")


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of near copies over all documents of a landing folder."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
