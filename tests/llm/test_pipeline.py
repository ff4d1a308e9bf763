"""The stages one by one on a small table: what goes, and that the rest stays."""

from __future__ import annotations

import pytest

import corpus_pipeline
from support import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir(folder)).checkpoint()
        now = docs.count()
        assert 0.5 * left < now <= left, name
        left = now
        if name != "piece_ids":
            assert docs.columns == columns
    assert docs.where("not round_trip").count() == 0


def test_run(spark):
    got = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert got.count() == got.select("doc_id").distinct().count() > 100


def test_near_copies_share_four_fifths_of_their_shingles(spark):
    # Of five-word shingles the first two share 41 of 51 (80 %), of four-word ones 43 of 51 (84 %).
    words = [f"w{i}" for i in range(50)]
    texts = [words, [*words[:25], "other", *words[26:]], [*words[:15], "other", *words[16:35], "more", *words[36:]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    items = [(1, "the"), (2, " ".join(passage.split()[:9])), (3, passage)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the cat"), (2, f"{items[1][1]} and"), (3, f"so {passage}.")], "doc_id long, text string")
    left = corpus_pipeline.no_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [1, 2]


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "g h i j k l"), (None, "m n o p q r"), (None, "m n o p q r"), (None, "g h i j k l")]
    left = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=repr) == sorted({*rows}, key=repr)
