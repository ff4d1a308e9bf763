"""Documents whose sets of word n-grams overlap, found with bounds on group counts.

Each n-gram falls into one of a few groups by its hash. A document's counts per group are a
point, and two sets can share no more n-grams than the sum of the smaller counts. Points are
packed into the leaves of a tree, each with the box around them. Boxes that can't hold a
pair that is similar enough are skipped, then points, and only the pairs left are verified.

Comparing every leaf with every other would grow with the square of the corpus. The tree is
therefore ordered by n-gram first: similar sets share one of their rarest n-grams, so each
document is entered under those, and only leaves with an n-gram in common are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadwright.llm import words as W
from leadwright.operators.components import connected_components

GROUPS = 256
# Counts are kept in bytes. The highest stands for itself and everything above.
FULL = 255
LEAF = 64
SKETCH = 1 << 18
# Documents under one n-gram that a single task compares; more are dealt to several.
TASK_DOCUMENTS = 50_000
# n-grams by which a document first finds the smallest id among its near copies.
FIRST_KEYS = 4


@dataclass(frozen=True)
class Similarity:
    """n-gram length and the least share, in per cent, of the union that two sets have in common."""

    n: int = 4
    percent: int = 85

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Fewest shared n-grams of two linked sets whose sizes add up to this."""
        return -(-self.percent * sizes // (100 + self.percent))


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, sorted by text and hash, and where each text's end.

    A text with fewer words has one n-gram of all of them, one without words has none.
    """
    data = W.LOWER[data]
    starts, ends = W.runs(W.NOT_SPACE[data], offsets)
    hashes = W.span_hash(W.prefix_sums(data), starts, ends)
    counts = np.diff(np.searchsorted(starts, offsets))
    text = np.repeat(np.arange(len(counts)), counts)
    grams, at = W.ngrams(hashes, counts, n)
    owner = text[at]
    for k in range(1, n):
        few = counts == k
        if few.any():
            short, where = W.ngrams(hashes[few[text]], counts[few], k)
            grams, owner = np.concatenate([grams, W.mix(short + np.uint64(k))]), np.concatenate([owner, np.flatnonzero(few)])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(counts) + 1))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _points(grams: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """How many n-grams of each text fall into each group, one byte a group."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(text * GROUPS + (grams & np.uint64(GROUPS - 1)).astype(np.int64), minlength=len(sizes) * GROUPS)
    ends = np.arange(0, len(counts) + 1, GROUPS, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.minimum(counts, FULL).astype(np.uint8))])


def _profiles(documents: DataFrame, n: int) -> DataFrame:
    """Set size, a checksum of the set, its smallest hashes and its group counts, per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in W.slices(batches, "text"):
            grams, ends = ngram_sets(data, offsets, n)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (grams, W.mix(grams + np.uint64(1)))]
            sums = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
            sizes = np.diff(ends)
            first = np.minimum(sizes, FIRST_KEYS)
            at = np.repeat(ends[:-1] - np.concatenate([[0], np.cumsum(first)[:-1]]), first) + np.arange(first.sum())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "size": sizes.astype(np.int64), "h1": sums[0], "h2": sums[1],
                "keys": _lists(grams[at], np.concatenate([[0], np.cumsum(first)])), "point": _points(grams, sizes),
            })

    return documents.mapInArrow(run, "doc_id long, size long, h1 long, h2 long, keys array<long>, point binary")


def _frequencies(documents: DataFrame, n: int) -> np.ndarray:
    """How often the n-grams of each hash bucket occur in the corpus: a bounded sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH, np.int64)
        for _, data, offsets in W.slices(batches, "text"):
            total += np.bincount((ngram_sets(data, offsets, n)[0] >> np.uint64(46)).astype(np.int64), minlength=SKETCH)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    rows = documents.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SKETCH, np.int64)
    total[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return total


def _verify(pairs: DataFrame, documents: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) whose n-gram sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in W.slices(batches, "text"):
            grams, ends = ngram_sets(data, offsets, like.n)
            yield pa.record_batch({"id": batch.column("doc_id"), "grams": _lists(grams, ends)})

    sets = documents.join(ids, F.col("doc_id") == F.col("id"), "left_semi").mapInArrow(run, "id long, grams array<long>")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= like.percent * (F.size("left") + F.size("right") - shared)).select("a", "b").distinct()


def _entries(documents: DataFrame, like: Similarity, frequencies: np.ndarray, most: int) -> DataFrame:
    """Each document under each of its rarest n-grams: two linked sets always meet in one.

    An n-gram that more than `most` documents may have is dealt to several keys, so that
    each two documents still meet under one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequencies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        usual = 4 * often.mean()
        for batch, data, offsets in W.slices(batches, "text"):
            grams, ends = ngram_sets(data, offsets, like.n)
            sizes = np.diff(ends)
            text = np.repeat(np.arange(len(sizes)), sizes)
            count = often[(grams >> np.uint64(46)).astype(np.int64)]
            order = np.lexsort((grams, count, text))
            rank = np.arange(len(grams)) - ends[:-1][text]
            # A linked set can miss all but one of so many of the document's n-grams.
            needed = sizes - -(-like.percent * sizes // 100) + 1
            at = order[rank < needed[text]]
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[text[at]]
            parts = np.ceil(np.maximum(count[at] - usual, 1) / most).astype(np.int64)
            block = (W.mix(ids.view(np.uint64)) % parts.astype(np.uint64)).astype(np.int64)
            again = np.repeat(np.arange(len(at)), parts)
            other = np.arange(len(again)) - np.repeat(np.cumsum(parts) - parts, parts)
            low, high = np.minimum(block[again], other), np.maximum(block[again], other)
            key = np.where(parts[again] > 1, W.mix(grams[at][again] + (low * 65_537 + high + 1).astype(np.uint64)), grams[at][again])
            yield pa.record_batch({"key": key.view(np.int64), "doc_id": ids[again]})

    return documents.mapInArrow(run, "key long, doc_id long")


class Leaves:
    """Entries in order of n-gram and size, packed into leaves with a box around each."""

    def __init__(self, key: np.ndarray, component: np.ndarray, size: np.ndarray, points: np.ndarray, like: Similarity):
        self.key, self.component, self.size, self.points, self.like = key, component, size, points, like
        self.first = np.arange(0, len(key), LEAF)
        self.last = np.minimum(self.first + LEAF, len(key))
        self.most = np.maximum.reduceat(points, self.first)
        self.least_size = np.minimum.reduceat(size, self.first)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of entries with one n-gram that may be similar and aren't linked yet."""
        for i, (a, b) in enumerate(zip(self.first, self.last)):
            # Leaves ahead that still begin with this leaf's last n-gram.
            until = np.searchsorted(self.key, self.key[b - 1], "right")
            ahead = np.arange(i, max(i + 1, -(-until // LEAF)))
            bound = self.most_shared(self.most[i], self.most[ahead])
            for j in ahead[bound >= self.like.least_shared(self.least_size[i] + self.least_size[ahead])]:
                yield from self.compare(np.arange(a, b), np.arange(self.first[j], self.last[j]), i == j)

    def compare(self, left: np.ndarray, right: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        meet = (self.key[left][:, None] == self.key[right]) & (self.component[left][:, None] != self.component[right])
        x, y = np.nonzero(np.triu(meet, 1) if same else meet)
        if len(x):
            x, y = left[x], right[y]
            small = np.minimum(self.size[x], self.size[y])
            need = self.like.least_shared(self.size[x] + self.size[y])
            fits = small >= need
            x, y, need = x[fits], y[fits], need[fits]
            enough = self.most_shared(self.points[x], self.points[y]) >= need
            yield x[enough], y[enough]

    @staticmethod
    def most_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Most n-grams that sets with these group counts can share."""
        least = np.minimum(a, b)
        return np.where((least == FULL).any(axis=1), np.iinfo(np.int64).max, least.sum(axis=1, dtype=np.int64))


def _possible_pairs(entries: DataFrame, like: Similarity) -> DataFrame:
    """Pairs of documents from different components that the bounds can't rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            key = batch.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if cut:  # everything before the last n-gram is complete
                yield from match([*held[:-1], batch.slice(0, cut)])
                held = [batch.slice(cut)]
        yield from match(held)

    def match(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not sum(len(p) for p in parts):
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        key = table.column("key").to_numpy()
        # Most n-grams stand alone.
        alone = np.ones(len(key), bool)
        alone[1:] &= key[1:] != key[:-1]
        alone[:-1] &= key[1:] != key[:-1]
        table = table.filter(pa.array(~alone))
        if not len(table):
            return
        points = np.frombuffer(b"".join(table.column("point").to_pylist()), np.uint8).reshape(-1, GROUPS)
        ids, component, size = (table.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "component", "size"))
        found = list(Leaves(key[~alone], component, size, points, like).pairs())
        if found:
            x, y = (ids[np.concatenate(side)] for side in zip(*found))
            pairs = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)]), axis=1)
            yield pa.record_batch({"a": pairs[0], "b": pairs[1]})

    return entries.repartition("key").sortWithinPartitions("key", "size").mapInArrow(run, "a long, b long").distinct()


def similar_documents(documents: DataFrame, like: Similarity = Similarity(), most: int = TASK_DOCUMENTS) -> DataFrame:
    """n-gram set size and component of similar documents for each row of documents (doc_id, text).

    Words are cut at ASCII white space and compare without the case of A to Z. Two documents
    link when their sets share the given part of their union. component_id is the smallest
    doc_id that links lead to. A text without words links with nothing. Rows with one doc_id
    are one document; a null doc_id links with nothing and has a null component. Other
    columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    known = documents.where("doc_id is not null")
    profiles = _profiles(documents, like.n).checkpoint()

    # Equal sets are linked to the smallest id that has them. Only that one is compared.
    filled = profiles.where("doc_id is not null and size > 0")
    first = filled.groupBy("size", "h1", "h2").agg(F.min("doc_id").alias("first"))
    equal = filled.join(first, ["size", "h1", "h2"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b")).checkpoint()
    distinct = filled.join(first.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")

    # Near copies mostly share one of their smallest hashes. Linking each to the smallest id
    # under that hash joins large groups without comparing all their pairs.
    keyed = distinct.select("doc_id", F.explode("keys").alias("key"))
    centres = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = keyed.join(centres, "key").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct().checkpoint()
    near = _verify(stars, known, like)
    joined = connected_components(near.union(distinct.select("doc_id", "doc_id"))).checkpoint()

    # Whatever links are left run between components. Every such pair is looked for.
    by_key = Window.partitionBy("key")
    entries = _entries(known, like, _frequencies(known, like.n), most).withColumn("n", F.count(F.lit(1)).over(by_key)).where("n > 1")
    points = distinct.join(joined, F.col("doc_id") == F.col("id")).select("doc_id", "component", "size", "point")
    rest = _verify(_possible_pairs(entries.select("key", "doc_id").join(points, "doc_id"), like).checkpoint(), known, like)
    links = equal.union(joined.select("id", "component")).union(rest)
    found = connected_components(links)
    return profiles.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def groups_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-copy group of every document, from sets of four-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
