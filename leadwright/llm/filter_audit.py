"""Filter audit: what each text filter removes alone, after others and in every order.

Every document gets a mask of the filters that it fails. The counts per mask add up, so the
result of any order follows from at most 32 counts for each part of the corpus.

Repeated texts are found in two steps. A counting Bloom filter over all text hashes clears
the texts that are surely unique. Only the others are moved and compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.llm import words as W

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
MIN_WORDS = 200
SYMBOLS = W.byte_table(b"#$%&*|")
CAPITALS = W.byte_table(bytes(range(65, 91)))
# Cells of the Bloom filter for each text, and cells that a text is counted in.
CELLS_PER_TEXT = 8
CELLS = 2
# The filter takes one bit for each cell on every executor. Past this size more unique texts
# are compared in full as well; results stay exact.
MAX_CELLS = 1 << 30


def _failed_rules(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mask of the filters A to D for each text of one slice."""
    starts, ends = W.runs(W.NOT_SPACE[data], offsets)
    n = np.diff(np.searchsorted(starts, offsets))
    text = np.repeat(np.arange(len(n)), n)
    hashes = W.span_hash(W.prefix_sums(data), starts, ends)
    order = np.lexsort((hashes, text))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(hashes[order]) != 0) | (np.diff(text[order]) != 0)
    different = np.bincount(text[order][first], minlength=len(n))
    chars = W.per_text((data & 0xC0) != 0x80, offsets)
    failed = [n < MIN_WORDS, 100 * different < 50 * n, 100 * W.per_text(CAPITALS[data], offsets) > 2 * chars, W.per_text(SYMBOLS[data], offsets) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in W.slices(batches, "text"):
        yield pa.record_batch({c: batch.column(c) for c in ("doc_id", "part", "text_hash")} | {"mask": _failed_rules(data, offsets)})


def possible_repeats(hashes: DataFrame, max_cells: int = MAX_CELLS) -> Column:
    """A condition on text_hash that holds for every text which hashes (text_hash) has twice.

    It also holds for some that are there once. Each text counts in CELLS cells of the filter.
    Only if all of them hold a second count can the text be repeated.
    """
    spark = hashes.sparkSession
    size = min(max(1 << 15, 1 << (CELLS_PER_TEXT * hashes.count()).bit_length()), max_cells)
    cells = [F.pmod(F.xxhash64("text_hash", F.lit(i)), F.lit(size)) + 1 for i in range(CELLS)]
    counts = hashes.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell").count()
    # Bits of the cells with a second count, 4096 bytes in a row.
    full = counts.where("count > 1").groupBy(F.expr("bitmap_bucket_number(cell)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(cell))").alias("bits")
    )
    merged = np.zeros(size // 8, np.uint8)
    for bucket, bits in full.toLocalIterator():
        merged[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, np.uint8)
    shared = spark.sparkContext.broadcast(merged)

    @F.pandas_udf("boolean")
    def crowded(cells: pd.DataFrame) -> pd.Series:
        at = cells.to_numpy() - 1
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).all(axis=1))

    return crowded(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(cells)]))


def judge_filters(documents: DataFrame, part: str = "source", max_cells: int = MAX_CELLS) -> DataFrame:
    """(doc_id, part, mask) for each row of documents (doc_id, text and a part column).

    Bit i of the mask is set if the text fails filter i of FILTERS: A under MIN_WORDS words,
    B under half of the words different, C over 2 % capitals A to Z, D any of #$%&*|, E equal
    to the text of a smaller doc_id. A null text is empty, a null part the empty string. A row
    without an id can't fail E, nor make others fail it; nor can rows that share an id.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("text_hash")
    )
    # The rules are judged once; both the search for repeats and the result read them.
    judged = texts.mapInArrow(_judge, "doc_id long, part string, text_hash long, mask int").checkpoint()
    repeated = possible_repeats(judged, max_cells)
    first = texts.where("doc_id is not null").where(repeated).groupBy("text").agg(F.min("doc_id").alias("id")).select(
        "id", F.xxhash64("text").alias("hash")
    )
    marked = judged.withColumn("again", repeated).join(first, (F.col("doc_id") == F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    later = F.col("again") & F.col("id").isNull() & F.col("doc_id").isNotNull()
    return marked.select("doc_id", "part", F.when(later, F.col("mask") + REPEATED).otherwise(F.col("mask")).alias("mask"))


def count_masks(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): how many documents fail exactly these filters.

    labels has doc_id, quality and toxic. A document is good or toxic if any of its labels
    says 1.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return judged.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def compare_orders(counts: DataFrame) -> DataFrame:
    """What each step of each order of the filters removes, for the parts of count_masks.

    A row has the documents kept after the step, removed by it, failing its filter but
    removed earlier, failing its filter alone, and the good and toxic ones it removes.
    shapley sums what its filter removes over all orders.
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    earlier, own = F.lit(0), F.lit(0)
    for i, name in enumerate(FILTERS):
        place = F.instr("filter_order", name)
        earlier += F.when(place < F.col("step"), 1 << i).otherwise(0)
        own += F.when(place == F.col("step"), 1 << i).otherwise(0)
    mask = F.col("mask")
    before, here = mask.bitwiseAND(earlier) != 0, mask.bitwiseAND(own) != 0
    rounds = math.factorial(len(FILTERS))

    def total(which: Column, n: str | Column = "n") -> Column:
        return F.sum(F.when(which, F.col(n) if isinstance(n, str) else n).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~before & ~here).alias("kept"), total(~before & here).alias("removed"), total(before & here).alias("redundant"),
        total(mask == own).alias("unique_fails"), total(~before & here, "good").alias("good_lost"), total(~before & here, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal part of all orders.
        total(here, F.expr(f"n * ({rounds} div bit_count(mask))")).alias("shapley"),
    )


def filters_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Effect of five filters in all orders on each source of the documents."""
    judged = judge_filters(spark.read.parquet(f"{tables}/documents.parquet"))
    return compare_orders(count_masks(judged, spark.read.parquet(f"{tables}/labels.parquet")))
