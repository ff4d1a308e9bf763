"""Prepare a corpus for training: filter, deduplicate, decontaminate and tokenise documents.

Every stage takes all documents that the one before it kept. run() writes each result to
the cluster's shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.llm.decontaminate import WINDOW, count_words, find_contamination, text_words
from leadwright.llm.language import keep_known_languages
from leadwright.llm.lines import drop_repeated_lines
from leadwright.llm.ngram_join import Similarity, similar_documents
from leadwright.llm.pieces import encode_texts, read_model
from leadwright.session import new_run_dir

# Near copies share this part of their five-word shingles, in per cent.
NEAR_COPIES = Similarity(5, 80)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose text is far from every language of the labelled ones."""
    return keep_known_languages(docs, docs)


def new_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that an earlier document has, and documents of which no line is left."""
    cut = drop_repeated_lines(docs).where("n_lines = 0 or n_removed < n_lines")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of each id and text.

    Documents without an id are not compared with others. Of those with equal texts one stays.
    """
    kept = _without(docs, similar_documents(docs, NEAR_COPIES).where("component_id <> doc_id"))
    return kept.dropDuplicates(["doc_id", "text"])


def no_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Items shorter than a passage are left out: a few common words are no sign of a leak.
    """
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet").where(count_words(text_words(F.col("text"))) >= WINDOW)
    return _without(docs, find_contamination(docs, benchmark).where("n_hit > 0"))


def piece_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return encode_texts(docs, read_model())


STAGES = [
    ("known_language", known_language),
    ("new_lines", new_lines),
    ("one_of_each_group", one_of_each_group),
    ("no_benchmarks", no_benchmarks),
    ("piece_ids", piece_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of the documents of a folder of tables that pass every stage."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
