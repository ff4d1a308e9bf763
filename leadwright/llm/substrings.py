"""Removal of long substrings that an earlier document has, by sorting sampled suffixes.

Sorting every suffix of a corpus would move each byte's context. Only a cover sample is
sorted: from every string of the given length one place is chosen, at its lowest n-gram
hash. Equal strings choose the same place, so no repeat is missed. Neighbouring strings
with one choice form a run, and runs are sorted bucket by bucket. Where two runs tie in
their bucket, the hash of their whole context ranks them. Only runs that share a bucket but
differ in context, as at the edges of a copied passage, are compared string by string.

Buckets are dealt into PARTS by their hash and judged one part after the other. Only what
repeats is kept of each, so the disk holds one part's rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadwright.llm import words as W
from leadwright.session import new_run_dir
from leadwright.sources.files import remove_folder

LENGTH = 50
SAMPLED = 16
PARTS = 2


def string_starts(offsets: np.ndarray, size: int, length: int) -> np.ndarray:
    """Whether a whole string of the given length starts at each byte."""
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    return left >= length


def cover_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, bucket and context hash of each run in the texts."""
    sampled = min(SAMPLED, length)
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    sums = W.prefix_sums(data)
    at = np.arange(len(data) - sampled + 1)
    lowest = W.span_hash(sums, at, at + sampled)
    # Minimum over all n-grams of a string, by doubling the width.
    window, width = length - sampled + 1, 1
    while 2 * width <= window:
        lowest = np.minimum(lowest[: len(lowest) - width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:n], lowest[window - width : window - width + n])
    whole = string_starts(offsets, len(data), length)[:n]
    new = whole.copy()
    new[1:] &= (lowest[1:] != lowest[:-1]) | ~whole[:-1]
    begins = np.zeros(len(data), bool)
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    new |= whole & begins[:n]
    first = np.flatnonzero(new)
    size = np.diff(np.append(np.cumsum(whole)[first] - 1, whole.sum()))
    return first, size, lowest[first], W.span_hash(sums, first, first + size + length - 1)


def _in_part(hashes: np.ndarray, part: int) -> np.ndarray:
    return np.flatnonzero(hashes % np.uint64(PARTS) == part)


def _listed(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The members of all lists of a column, and the row of each."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), counts), lists.flatten()


def _spans(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and number of strings of all runs in a column of lists."""
    text, runs = _listed(lists)
    return text, *(runs.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("at", "size"))


def _runs(documents: DataFrame, length: int, part: int) -> DataFrame:
    """The runs of one part of the buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in W.slices(batches, "text"):
            found = cover_runs(data, offsets, length)
            first, size, bucket, context = (column[_in_part(found[2], part)] for column in found)
            text = np.searchsorted(offsets, first, "right") - 1
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.record_batch({
                "doc_id": ids[text], "own": batch.column("own").take(pa.array(text)), "bucket": bucket.view(np.int64), "context": context.view(np.int64),
                "at": (first - offsets[text]).astype(np.int32), "size": size.astype(np.int32),
            })

    return documents.mapInArrow(run, "doc_id long, own int, bucket long, context long, at int, size int")


def _strings(marked: DataFrame, length: int, part: int) -> DataFrame:
    """Hash and place of each string of one part in the runs that are still open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in W.slices(batches, "text"):
            text, at, size = _spans(batch.column("open"))
            places = np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())
            text = np.repeat(text, size)
            starts = places + offsets[text]
            hashes = W.span_hash(W.prefix_sums(data), starts, starts + length)
            now = _in_part(hashes, part)
            row = pa.array(text[now])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(row), "own": batch.column("own").take(row),
                "string": hashes[now].view(np.int64), "at": places[now].astype(np.int32),
            })

    return marked.mapInArrow(run, "doc_id long, own int, string long, at int")


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query once it has ended."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def drop_repeated_substrings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document's bytes without the strings that a document with a smaller id also has.

    documents has doc_id and text. Every byte inside a string of
    `length` bytes that also starts in a document with a smaller doc_id goes, judged on the
    texts as given. Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and `kept`,
    the bytes left, which may cut a character. A null text has no bytes. A document without
    an id loses nothing and removes nothing. Rows that share an id don't remove each other's
    strings.
    """
    # Rows that share an id are told apart by their text.
    spark, documents = documents.sparkSession, documents.select("doc_id", "text", F.hash("text").alias("own"))
    known, folder = documents.where("doc_id is not null"), new_run_dir(spark, "substrings")
    # Sorted by bucket and context: the first of equal contexts keeps its strings.
    same, bucket = Window.partitionBy("bucket", "context"), Window.partitionBy("bucket")
    span, repeated = F.struct("at", "size"), F.col("first") < F.col("doc_id")
    with _freed_shuffles(spark):
        for part in range(PARTS):
            judged = _runs(known, length, part).withColumns({
                "low": F.min("context").over(bucket), "high": F.max("context").over(bucket),
                "from": F.min("doc_id").over(bucket), "to": F.max("doc_id").over(bucket),
            }).where(F.col("from") < F.col("to")).withColumn("first", F.min("doc_id").over(same))
            judged.where(repeated | (F.col("low") != F.col("high"))).select(
                "doc_id", "own", "at", "size", repeated.alias("repeated")
            ).write.parquet(f"{folder}/runs/part={part}")
        runs = spark.read.schema("doc_id long, own int, at int, size int, repeated boolean").parquet(f"{folder}/runs")
        marks = runs.groupBy("doc_id", "own").agg(
            F.collect_list(F.when(F.col("repeated"), span)).alias("closed"), F.collect_list(F.when(~F.col("repeated"), span)).alias("open")
        )
        documents.join(marks, ["doc_id", "own"], "left").write.parquet(f"{folder}/marked")
        remove_folder(f"{folder}/runs")
        marked = spark.read.parquet(f"{folder}/marked")
        earlier = F.min("doc_id").over(Window.partitionBy("string"))
        for part in range(PARTS):
            strings = _strings(marked, length, part).withColumn("first", earlier).where("first < doc_id")
            strings.select("doc_id", "own", "at").write.parquet(f"{folder}/strings/part={part}")
    strings = spark.read.schema("doc_id long, own int, at int").parquet(f"{folder}/strings")
    places = strings.groupBy("doc_id", "own").agg(F.collect_list("at").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in W.slices(batches, "text"):
            # Each removed string or run of strings opens at its start and closes after its end.
            edges = np.zeros(len(data) + 1, np.int64)
            text, at, size = _spans(batch.column("closed"))
            np.add.at(edges, offsets[text] + at, 1)
            np.add.at(edges, offsets[text] + at + size + length - 1, -1)
            text, at = _listed(batch.column("places"))
            np.add.at(edges, offsets[text] + at.to_numpy(), 1)
            np.add.at(edges, offsets[text] + at.to_numpy() + length, -1)
            gone = np.cumsum(edges)[:-1] > 0
            removed = W.per_text(gone, offsets)
            left = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)])
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(removed), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets), "n_removed": removed,
                "n_spans": np.diff(np.searchsorted(W.runs(gone, offsets)[0], offsets)), "kept": kept.cast(pa.binary()),
            })

    return marked.join(places, ["doc_id", "own"], "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def substrings_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What repeated substrings take from every document, with a checksum of the rest."""
    found = drop_repeated_substrings(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
