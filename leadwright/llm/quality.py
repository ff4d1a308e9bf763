"""Quality rules: simple counts, then a log-likelihood ratio against trusted documents.

Runs of three bytes are hashed into a fixed number of buckets, so that new words are judged
by their spelling. Two multinomials over the buckets are fitted: one on trusted documents,
one on the whole raw corpus. A document's score is the mean log ratio of its n-grams, so
its length does not matter, and the same threshold decides every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.llm import words as W

NGRAM = 3
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# The trusted multinomial is fitted on at most so many labelled documents.
TRUSTED_ROWS = 20_000
# Lowest mean log ratio of a kept document.
MIN_SCORE = -0.35
# Weight of the raw distribution in the trusted one, as a share of the trusted n-grams.
SMOOTHING = 0.03
MIN_WORDS = 50
SYMBOLS = W.byte_table(b"#*$%&|<>")
RULE_COLUMNS = [
    "n_words long", "word_chars long", "n_symbols long", "n_dup_lines long", "n_repeat_words long",
    "base_failed boolean", "kept boolean", "score double",
]


def _ngram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of each run of NGRAM bytes, by where it starts."""
    h = np.zeros(max(len(data) - NGRAM + 1, 0), np.uint32)
    for i in range(NGRAM):
        h = h * np.uint32(0x01000193) + data[i : i + len(h)]
    return ((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _inside(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's n-grams start and end."""
    return offsets[:-1], np.maximum(offsets[1:] - NGRAM + 1, offsets[:-1])


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch, data, offsets in W.slices(batches, "text"):
        buckets = _ngram_buckets(data)
        first, last = _inside(offsets)
        good = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        for sums, texts in ((total, np.ones(len(good), bool)), (trusted, good)):
            marks = np.zeros(len(data) + 1, np.int64)
            np.add.at(marks, first[texts], 1)
            np.add.at(marks, last[texts], -1)
            sums += np.bincount(buckets[np.cumsum(marks)[: len(buckets)] > 0], minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.record_batch({"bucket": used, "total": total[used], "trusted": trusted[used]})


def fit_ratio(documents: DataFrame, trusted_ids: DataFrame, max_trusted: int = TRUSTED_ROWS) -> np.ndarray:
    """Log ratio per bucket of trusted against raw frequency, both smoothed.

    The raw counts cover every document. The trusted ones cover up to max_trusted of the
    given ids, picked by hash. Without trusted words every ratio is 0.
    """
    sample = (
        trusted_ids.toDF("id").where("id is not null").distinct()
        .orderBy(F.xxhash64("id"), "id").limit(max_trusted)
    )
    marked = documents.join(F.broadcast(sample), F.col("doc_id") == F.col("id"), "left").select(
        "text", F.col("id").isNotNull().alias("trusted")
    )
    counted = marked.mapInArrow(_count_buckets, "bucket long, total long, trusted long")
    rows = counted.groupBy("bucket").agg(F.sum("total").alias("total"), F.sum("trusted").alias("trusted")).toArrow()
    total, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    at = rows.column("bucket").to_numpy()
    total[at], trusted[at] = rows.column("total").to_numpy(), rows.column("trusted").to_numpy()
    if not trusted.sum():
        return np.zeros(BUCKETS, np.float32)
    # Both are smoothed towards the raw distribution, so a bucket unseen in the trusted
    # sample counts against a text only as far as chance can't explain its absence.
    raw = (total + 1) / (total + 1).sum()
    strength = SMOOTHING * trusted.sum()
    good = (trusted + strength * raw) / (trusted.sum() + strength)
    return np.log(good / raw).astype(np.float32)


def judge(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, ratio: np.ndarray, min_score: float) -> dict:
    """All rule columns for the texts of one slice."""
    in_word = W.NOT_SPACE[data]
    starts, ends = W.runs(in_word, offsets)
    sums = W.prefix_sums(data)
    hashes = W.span_hash(sums, starts, ends)
    counts = np.diff(np.searchsorted(starts, offsets))
    n = len(counts)

    line_starts, line_ends = W.runs(data != 10, offsets)
    seen = np.concatenate([[0], np.cumsum(in_word)])
    full = seen[line_ends] > seen[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    lines = W.span_hash(sums, line_starts, line_ends)
    once = np.unique(W.mix(lines + line_text.astype(np.uint64)), return_index=True)[1]
    dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[once], minlength=n)

    word_text = np.repeat(np.arange(n), counts)
    windows, at = W.ngrams(hashes, counts, 3)
    _, which, times = np.unique(W.mix(windows + word_text[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[again + i] = True
    repeats = np.bincount(word_text[covered], minlength=n)

    first, last = _inside(offsets)
    ratios = np.concatenate([[0.0], np.cumsum(ratio[_ngram_buckets(data)], dtype=np.float64)])
    score = (ratios[np.minimum(last, len(ratios) - 1)] - ratios[np.minimum(first, len(ratios) - 1)]) / np.maximum(last - first, 1)
    failed = (counts < MIN_WORDS) | (100 * repeats > 50 * counts)
    return {
        "n_words": counts, "word_chars": W.per_text(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": W.per_text(SYMBOLS[data], offsets), "n_dup_lines": dup_lines, "n_repeat_words": repeats,
        "base_failed": failed, "kept": ~failed & (score >= min_score), "score": score,
    }


def quality_rules(
    documents: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE, max_trusted: int = TRUSTED_ROWS
) -> DataFrame:
    """Counts, score and verdict for each row of documents (doc_id, text).

    A null or empty text has no words and is not kept. Repeated rows are judged alike, and
    other columns of documents are ignored. trusted_ids is one column of document ids.
    """
    documents = documents.select("doc_id", "text")
    ratio = documents.sparkSession.sparkContext.broadcast(fit_ratio(documents, trusted_ids, max_trusted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in W.slices(batches, "text"):
            yield pa.record_batch({"doc_id": batch.column("doc_id")} | judge(batch, data, offsets, ratio.value, min_score))

    return documents.mapInArrow(run, ", ".join(["doc_id long", *RULE_COLUMNS]))


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdict of every document, trusting those labelled as good."""
    trusted = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1").select("doc_id")
    return quality_rules(spark.read.parquet(f"{tables}/documents.parquet"), trusted)
