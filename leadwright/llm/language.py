"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams (one to three letters), weighted by
inverse document frequency and scaled to length one. The training vectors of each language
are clustered, so that a language may have several kinds of text. A text takes the language
of the centroid with the highest cosine, and is rejected when it lies further from that
centroid than the centroid's own training texts allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadwright.llm import words as W

BUCKETS = 1 << 12
CENTROIDS = 3
# The model is fitted on at most so many labelled texts of each language.
TRAIN_ROWS = 400
# A text is rejected below this share of the cosine of its centroid's worst training texts.
REACH = 0.5
# Shorter texts, in n-grams, lie further from every centroid by chance: their share shrinks.
FULL_NGRAMS = 600
UNKNOWN = "und"
_LETTERS = np.array([chr(i).isalpha() for i in range(1 << 16)])


@dataclass(frozen=True)
class Centroids:
    """Languages in order, unit centroids (rows) with their language, least cosine and weights."""

    languages: list[str]
    of: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    weights: np.ndarray


def letter_ngrams(text: str) -> np.ndarray:
    """Counts of hashed n-grams of letters; anything between letters counts as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTERS[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    if not letter.any():
        return np.zeros(BUCKETS, np.float32)
    codes = np.where(letter, codes, np.uint32(32))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    padded = np.concatenate([[32], codes[keep], [32]]).astype(np.uint64)
    counts = np.zeros(BUCKETS, np.int64)
    h = np.zeros(len(padded), np.uint64)
    for n in (1, 2, 3):
        h = h[: len(padded) - n + 1] * np.uint64(0x100000001B3) + padded[n - 1 :]
        mixed = (h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
        counts += np.bincount(mixed.astype(np.int64), minlength=BUCKETS)
    return counts.astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def weigh(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return unit(np.log1p(counts) * weights)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [letter_ngrams(t.as_py()).astype(np.float16).tobytes() for t in batch.column("text")]
        yield pa.record_batch({"lang": batch.column("lang"), "counts": pa.array(rows, pa.binary())})


def cluster(vectors: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Which of k clusters each unit vector joins, starting from mutually distant rows."""
    seeds = [0]
    while len(seeds) < min(k, len(vectors)):
        seeds.append(int(np.argmin((vectors @ vectors[seeds].T).max(axis=1))))
    centres = vectors[seeds]
    for _ in range(steps):
        which = np.argmax(vectors @ centres.T, axis=1)
        centres = np.stack([unit(vectors[which == i].sum(axis=0)) if (which == i).any() else centres[i] for i in range(len(centres))])
    return np.argmax(vectors @ centres.T, axis=1)


def fit_centroids(labelled: DataFrame, rows: int = TRAIN_ROWS, k: int = CENTROIDS) -> Centroids | None:
    """Centroids from rows of (doc_id, lang, text); None where no row has lang and letters.

    Each language gives at most `rows` rows, picked by a hash of the id, so the sample that
    reaches the driver as fixed-size vectors is bounded.
    """
    ids = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ids.withColumn("n", F.row_number().over(first)).where(F.col("n") <= rows).select(
        F.col("doc_id").alias("id"), F.col("lang").alias("of")
    )
    sample = labelled.join(F.broadcast(chosen), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("lang") == F.col("of"))).select("lang", "text")
    table = sample.mapInArrow(_count_texts, "lang string, counts binary").toArrow()
    if not table.num_rows:
        return None
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    counts = np.nan_to_num(counts, posinf=65504)
    langs = np.array(table.column("lang").to_pylist(), object)
    usable = counts.any(axis=1)
    counts, langs = counts[usable], langs[usable]
    if not len(langs):
        return None
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    vectors = weigh(counts, weights)
    names, of, centres, least = sorted(set(langs)), [], [], []
    for i, name in enumerate(names):
        own = vectors[langs == name]
        own = own[np.lexsort(own.T[:3])]
        which = cluster(own, k)
        for c in np.unique(which):
            centre = unit(own[which == c].sum(axis=0))
            of.append(i)
            centres.append(centre)
            least.append(np.quantile(own[which == c] @ centre, 0.01))
    return Centroids(names, np.array(of), np.stack(centres), np.array(least), weights)


def nearest(texts: list[str | None], m: Centroids | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and rejection of each text."""
    counts = np.stack([letter_ngrams(t or "") for t in texts])
    empty = ~counts.any(axis=1)
    if m is None:
        return [UNKNOWN] * len(counts), np.zeros(len(counts)), np.ones(len(counts), bool)
    cosines = weigh(counts, m.weights) @ m.vectors.T
    best = np.argmax(cosines, axis=1)
    score = np.where(empty, 0, np.clip(cosines[np.arange(len(best)), best], 0, 1)).astype(float)
    share = REACH * np.sqrt(np.minimum(counts.sum(axis=1) / FULL_NGRAMS, 1))
    return [UNKNOWN if e else m.languages[m.of[b]] for b, e in zip(best, empty)], score, empty | (score < share * m.least[best])


def identify_language(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Language, score and rejection for each row of documents, from its text alone.

    labelled has doc_id, lang and text. Returns doc_id, lang_pred, score (cosine, 0 to 1)
    and rejected. A text that is null or has no letter is `und` with score 0 and rejected,
    as is every text when nothing is labelled. Equal texts get equal results.
    """
    documents = documents.select("doc_id", "text")
    model = documents.sparkSession.sparkContext.broadcast(fit_centroids(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in W.slices(batches, "text"):
            named, score, rejected = nearest(batch.column("text").to_pylist(), model.value)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(named), "score": score, "rejected": rejected})

    return documents.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_known_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of documents, with all their columns, whose text isn't rejected."""
    model = documents.sparkSession.sparkContext.broadcast(fit_centroids(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in W.slices(batches, "text"):
            yield batch.filter(pa.array(~nearest(batch.column("text").to_pylist(), model.value)[2]))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """One fifth of the ids, by checksum, that is never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def language_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels of four fifths of them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    predicted = identify_language(documents, documents.where(~held_out()))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
