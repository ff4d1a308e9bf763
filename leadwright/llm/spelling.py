"""Spelling variants: rare words that are one letter away from a much more frequent one.

A word is arranged by how many of its letters fall into each of a few letter groups. One
inserted, deleted or replaced letter adds at most one to one count and takes at most one from
another. So a trie over the counts, group by group, is searched depth-first with one surplus
and one deficit to spend, and only the words at the leaves it reaches are compared.

The upper levels of the trie are dealt out: each task holds the words below one path, and
every word visits the paths that it can reach. Of two paths, only the words of one visit the
other, so each pair is found once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = "[^A-Za-zÀ-ÿ]+"
# These letters, frequent in European languages, have a group each. All others share the rest.
OWN_GROUP = "entaiohrsludc"
GROUPS = 20
# Counts are packed into one number, the first group highest, each modulo 1 << COUNT_BITS.
COUNT_BITS = 3
# Words below one dealt path. The depth of the paths follows from it and the vocabulary, up to
# MAX_DEPTH, at which a word visits about 50 paths.
PATH_WORDS = 32_000
MAX_DEPTH = 10
# Pairs found at a time, and letters compared at a time.
BLOCK_PAIRS = 1 << 19
BLOCK_LETTERS = 1 << 21
MIN_LENGTH = 7
MIN_COUNT = 2
# A form is at least so many times as frequent as its variant.
FACTOR = 10


def letter_runs(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, run): the runs of letters in documents (doc_id, text), with A to Z in lower case."""
    run = F.col("run")
    small = F.when(F.length(run) == F.octet_length(run), F.lower(run)).otherwise(F.translate(run, UPPER, LOWER))
    return documents.select("doc_id", F.explode(F.split("text", BETWEEN)).alias("run")).where(F.length("run") >= min_length).select(
        "doc_id", small.alias("run")
    )


def count_words(runs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the runs of at least min_length letters that are there min_count times."""
    return runs.where(F.length("run") >= min_length).groupBy(F.col("run").alias("word")).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_count
    )


class _Words:
    """Code points, letter-group counts and ends of some words."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.length) - self.length
        group = len(OWN_GROUP) + self.codes % (GROUPS - len(OWN_GROUP))
        for i, letter in enumerate(OWN_GROUP):
            group[self.codes == ord(letter)] = i
        owner = np.repeat(np.arange(len(words)), self.length)
        self.counts = np.bincount(owner * GROUPS + group, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
        # The first and the last three code points, as one number each.
        padded = np.append(self.codes, [0, 0])
        threes = padded[:-2] << 42 | padded[1:-1] << 21 | padded[2:]
        self.front, self.back = threes[self.start], threes[np.maximum(self.start + self.length - 3, 0)]

    def letters(self, which: np.ndarray, first: np.ndarray | int, width: int) -> np.ndarray:
        """width code points of each word from position first on, whatever follows its end."""
        at = (self.start[which] + first)[:, None] + np.arange(width)
        return self.codes[np.clip(at, 0, len(self.codes) - 1)]


def one_edit(words: _Words, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of words differ by exactly one inserted, deleted or replaced code point."""
    shorter = np.where(words.length[a] <= words.length[b], a, b)
    longer = a + b - shorter
    found = np.zeros(len(a), bool)
    # Pairs of like length together, so that one long word doesn't widen the rows of all.
    kind = np.frexp(words.length[shorter])[1]
    for k in np.unique(kind):
        alike = np.flatnonzero(kind == k)
        step = max(1, BLOCK_LETTERS >> int(k))
        for i in range(0, len(alike), step):
            part = alike[i : i + step]
            found[part] = _one_edit(words, shorter[part], longer[part])
    return found


def _one_edit(words: _Words, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    length, more = words.length[shorter], words.length[longer] - words.length[shorter]
    width = int(length.max()) + 1
    # The column after the shorter word ends every run of equal letters.
    inside = np.arange(width) < length[:, None]
    letters = words.letters(shorter, 0, width)
    ahead = np.argmin((letters == words.letters(longer, 0, width)) & inside, axis=1)
    # The last difference when both words are laid end to end.
    behind = (letters != words.letters(longer, more, width)) & inside
    last = np.where(behind.any(axis=1), width - 1 - np.argmax(behind[:, ::-1], axis=1), -1)
    return np.where(more == 1, last < ahead, (more == 0) & (last == ahead))


def _packed(counts: np.ndarray) -> np.ndarray:
    """Each row of letter-group counts as one number, the first count in the highest bits."""
    shifts = COUNT_BITS * np.arange(counts.shape[1])[::-1]
    return ((counts % (1 << COUNT_BITS)) << shifts).sum(axis=1)


def _reached(homes: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, home) for all packed counts within one surplus and one deficit.

    homes has different numbers in order. They form a trie: the node of a number on each level
    is its upper bits. All queries go down together, depth-first over the ways to spend both.
    """
    shifts = [COUNT_BITS * (GROUPS - 1 - group) for group in range(GROUPS)]
    levels = [np.unique(homes >> shift) for shift in shifts]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def descend(group: int, query: np.ndarray, node: np.ndarray, surplus: int, deficit: int) -> None:
        if group == GROUPS:
            found.append((query, np.searchsorted(homes, node)))
            return
        keys, count = levels[group], queries[query] >> shifts[group]
        for step in range(-deficit, surplus + 1):
            child = node << COUNT_BITS | (count + step) % (1 << COUNT_BITS)
            hit = keys[np.minimum(np.searchsorted(keys, child), len(keys) - 1)] == child
            if hit.any():
                descend(group + 1, query[hit], child[hit], surplus - (step > 0), deficit - (step < 0))

    descend(0, np.arange(len(queries)), np.zeros(len(queries), np.int64), 1, 1)
    return np.concatenate([q for q, _ in found]), np.concatenate([h for _, h in found])


def _members(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """first, first + 1 and so on, n places for each entry, one entry after the other."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _may_match(words: _Words, home: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """False for pairs that come the other way round too, or that differ at both ends.

    One edit can't change both the first and the last three letters of longer words.
    """
    ends = (words.front[a] == words.front[b]) | (words.back[a] == words.back[b])
    return (ends | (words.length[a] < 7)) & (~home[a] | (a < b))


def _near_words(rows: pa.Table) -> pa.Table:
    """Near words found on one path, for both words of each pair: how many, and the most frequent."""
    rows = rows.sort_by("word")
    texts, n, home = rows["word"].combine_chunks(), rows["n"].to_numpy(), rows["home"].to_numpy()
    words, at_home = _Words(texts.to_pylist()), np.flatnonzero(home)
    near, best = np.zeros(len(n), np.int64), np.full(len(n), -1)
    packed = _packed(words.counts)
    homes, home_of = np.unique(packed[at_home], return_inverse=True)
    queries, query_of = np.unique(packed, return_inverse=True)
    by_home, by_query = at_home[np.argsort(home_of, kind="stable")], np.argsort(query_of, kind="stable")
    n_home, n_query = np.bincount(home_of, minlength=1), np.bincount(query_of)
    first_home, first_query = np.cumsum(n_home) - n_home, np.cumsum(n_query) - n_query
    query, leaf = _reached(homes, queries) if len(homes) else (query_of[:0], home_of[:0])
    # One entry for each word that reaches a leaf, then blocks of pairs with the leaf's words.
    word, leaf = by_query[_members(first_query[query], n_query[query])], np.repeat(leaf, n_query[query])
    pairs = np.cumsum(n_home[leaf])
    cuts = np.searchsorted(pairs, np.arange(BLOCK_PAIRS, pairs[-1] if len(pairs) else 0, BLOCK_PAIRS))
    for a, b in itertools.pairwise(np.unique([0, *cuts, len(leaf)])):
        left = np.repeat(word[a:b], n_home[leaf[a:b]])
        right = by_home[_members(first_home[leaf[a:b]], n_home[leaf[a:b]])]
        same = _may_match(words, home, left, right)
        left, right = left[same], right[same]
        same = one_edit(words, left, right)
        left, right = np.concatenate([left[same], right[same]]), np.concatenate([right[same], left[same]])
        near += np.bincount(left, minlength=len(near))
        # Words are in order, so the first of the most frequent ones is the smallest.
        order = np.lexsort((right, -n[right], left))
        top = order[np.unique(left[order], return_index=True)[1]]
        to, form = left[top], right[top]
        old = best[to]
        better = (old < 0) | (n[form] > n[old]) | ((n[form] == n[old]) & (form < old))
        best[to[better]] = form[better]
    seen = np.flatnonzero(near)
    return pa.table({"word": texts.take(pa.array(seen)), "near": near[seen], "top_n": n[best[seen]], "top": texts.take(pa.array(best[seen]))})


def _visits(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Each word under its own path, and under each path that is one surplus or deficit away.

    Of a step and its opposite only the one that begins with a surplus is taken.
    """
    steps = [
        s for s in itertools.product((0, 1, -1), repeat=depth)
        if s.count(1) <= 1 and s.count(-1) <= 1 and next((x for x in s if x), 1) > 0
    ]
    for batch in batches:
        counts = _Words(batch.column("word").to_pylist()).counts[:, :depth]
        for step in steps:
            there = counts + np.array(step, np.int64)
            possible = np.flatnonzero((there >= 0).all(axis=1))
            rows = batch.take(pa.array(possible))
            home = np.full(len(possible), not any(step))
            yield pa.record_batch({"path": _packed(there[possible]), "home": home, "word": rows.column("word"), "n": rows.column("n")})


def _path_depth(words: DataFrame, path_words: int) -> int:
    """The least depth at which no path has more than path_words words, or the deepest."""
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _Words(batch.column("word").to_pylist()).counts
            for depth in range(1, MAX_DEPTH + 1):
                path, n = np.unique(_packed(counts[:, :depth]), return_counts=True)
                yield pa.record_batch({"depth": np.full(len(path), depth), "path": path, "n": n})

    largest = words.select("word").mapInArrow(paths, "depth long, path long, n long").groupBy("depth", "path").agg(
        F.sum("n").alias("n")
    ).groupBy("depth").agg(F.max("n").alias("n")).collect()
    return min([r.depth for r in largest if r.n <= path_words], default=MAX_DEPTH)


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word lead to in the end. forms has (word, form)."""
    roots = forms.toDF("word", "root").checkpoint()
    while True:
        # Each round doubles the steps taken at once.
        further = roots.toDF("at", "next")
        moved = roots.join(further, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, factor: int = FACTOR, path_words: int = PATH_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each different word of words (word, n).

    Near words differ by one inserted, deleted or replaced code point. A word's form is its
    most frequent near word, the smallest among equals, if that is at least factor times as
    frequent; else null. The root is where forms lead to, or the word itself. Repeated words
    add up, null and empty words are left out, and other columns are ignored.
    """
    words = words.where("word <> ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")).checkpoint()
    depth = _path_depth(words, path_words)
    visits = words.mapInArrow(lambda batches: _visits(batches, depth), "path long, home boolean, word string, n long")
    near = visits.groupBy("path").applyInArrow(_near_words, "word string, near long, top_n long, top string").groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("top_n")).alias("less"), "top")).alias("best")
    )
    close = -F.col("best.less") >= factor * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(close, F.col("best.top")).alias("form"), F.when(close, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _follow(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
