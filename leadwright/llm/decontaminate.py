"""Benchmark decontamination: which words of which documents repeat a benchmark passage.

A passage is a window of consecutive words of an item. A document that holds it holds its
rarest word too, so only that word of each window is joined with the corpus. A match fixes
how item and document would line up. The document's words over the length of the item are
then compared with the item's own, and runs of at least one window are hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.operators.joins import checked_broadcast

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and lower-case letters separates words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of a text with A to Z in lower case. The first or last may be empty."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.split(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), BETWEEN)


def count_words(words: Column) -> Column:
    edges = (F.get(words, F.lit(0)) == "").cast("int") + (F.get(words, F.size(words) - 1) == "").cast("int")
    return F.coalesce(F.greatest(F.size(words) - edges, F.lit(0)), F.lit(0)).cast("long")


def _key(text: Column) -> Column:
    """Tells rows with one id but different texts apart."""
    return F.xxhash64(text)


def anchor_words(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """(word, item, at): the rarest word of each window of each item, with its position.

    A window with a word that no document has can't occur and is left out.
    """
    w = F.least(F.lit(window), F.size("words"))
    places = items.select(
        "item", "words", w.alias("w"), F.explode(F.sequence(F.lit(0), F.size("words") - w)).alias("first")
    ).select("item", "first", F.posexplode(F.slice("words", F.col("first") + 1, F.col("w"))).alias("at", "word"))
    rarest = places.join(counts, "word", "left").groupBy("item", "first").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), (F.col("first") + F.col("at")).alias("at"), "word")).alias("r")
    )
    return rarest.where("r.n > 0").select("item", "r.word", "r.at").distinct()


def _runs(same: Column, least: Column) -> Column:
    """[start, end) of runs of at least `least` true values in an array of booleans."""
    breaks = F.concat(
        F.array(F.lit(-1)),
        F.filter(F.transform(same, lambda s, i: F.when(s, F.lit(-1)).otherwise(i)), lambda i: i >= 0),
        F.array(F.size(same)),
    )
    n = F.size(breaks)
    spans = F.zip_with(F.slice(breaks, F.lit(1), n - 1), F.slice(breaks, F.lit(2), n - 1), lambda a, b: F.struct((a + 1).alias("a"), b.alias("b")))
    return F.filter(spans, lambda s: s["b"] - s["a"] >= least)


def _covered(spans: Column) -> Column:
    """How many positions a sorted array of [a, b) spans covers."""
    start = F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        spans, start,
        lambda acc, s: F.struct(
            F.greatest(acc["until"], s["b"]).alias("until"),
            (acc["n"] + F.greatest(s["b"] - F.greatest(s["a"], acc["until"]), F.lit(0))).alias("n"),
        ),
        lambda acc: acc["n"],
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words, hit words and benchmark items found for each row of documents (doc_id, text).

    benchmark has item_id and text. An item with fewer than `window` words is one window,
    one without words is ignored, as is a null id. A null text has no words. Repeated rows
    are judged alike; other columns are ignored. `items` holds the ids as strings, sorted.
    """
    documents = documents.select("doc_id", "text")
    items = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item"), F.filter(text_words(F.col("text")), lambda w: w != "").alias("words")
    ).where(F.size("words") > 0).distinct()
    # Two texts under one item id are separate passages of the same item.
    items = items.withColumn("passage", F.xxhash64("words"))
    passages = items.select(F.struct("item", "passage").alias("item"), "words")

    words = documents.select("doc_id", _key(F.col("text")).alias("key"), F.posexplode(text_words(F.col("text"))).alias("pos", "word"))
    vocabulary = checked_broadcast(passages.select(F.explode("words").alias("word")).distinct())
    counts = words.select("word").join(vocabulary, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Written once, since the size check and the join both read it.
    anchors = anchor_words(passages, counts, window).checkpoint()

    # Where an item would start in the document, in words; below 0 if its start is cut off.
    aligned = words.join(checked_broadcast(anchors), "word").select(
        F.col("doc_id").alias("id"), F.col("key").alias("k"), "item", (F.col("pos") - F.col("at")).alias("start")
    ).distinct()
    lengths = checked_broadcast(passages.select("item", F.size("words").alias("length")), bound=benchmark)
    found = aligned.join(lengths, "item").groupBy("id", "k").agg(F.collect_list(F.struct("item", "start", "length")).alias("found"))
    rows = documents.select("doc_id", "text", _key(F.col("text")).alias("key")).distinct()
    parts = rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("k"))).select(
        "doc_id", "key", text_words(F.col("text")).alias("words"), "found"
    ).select("doc_id", "key", F.inline(F.transform("found", lambda c: F.struct(
        c["item"].alias("item"), c["start"].alias("start"),
        F.slice("words", F.greatest(c["start"], F.lit(0)) + 1, c["length"] + F.least(c["start"], F.lit(0))).alias("part"),
    ))))
    skipped = F.greatest(-F.col("start"), F.lit(0))
    same = F.zip_with("part", F.slice("words", skipped + 1, F.greatest(F.size("part"), F.lit(1))), lambda a, b: a.eqNullSafe(b))
    hits = parts.join(checked_broadcast(passages, bound=benchmark), "item").select(
        "doc_id", "key", "item.item", F.greatest("start", F.lit(0)).alias("from"),
        _runs(same, F.least(F.lit(window), F.size("words"))).alias("runs"),
    ).where(F.size("runs") > 0)
    per_row = hits.select("doc_id", "key", "item", F.transform("runs", lambda r: F.struct(
        (r["a"] + F.col("from")).alias("a"), (r["b"] + F.col("from")).alias("b"))).alias("runs")
    ).groupBy(F.col("doc_id").alias("id"), F.col("key").alias("k")).agg(
        _covered(F.array_sort(F.flatten(F.collect_list("runs")))).alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")
    )
    every = documents.select("doc_id", count_words(text_words(F.col("text"))).alias("n_words"), _key(F.col("text")).alias("key"))
    return every.join(per_row, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("k")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contamination_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark hits of every document, with the items found as one checksum."""
    found = find_contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
