"""Held-out accuracy of language identification, and texts without a language."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadwright.llm.language import identify_language, language_of_documents
from support import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, folder):
    documents = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n")).distinct()
    got = language_of_documents(spark, data_dir(folder))
    known = got.where("held_out").join(documents, "doc_id").where("lang is not null and n > 20")
    right, kept = known.agg(F.avg(F.expr("int(lang = lang_pred)")), F.avg(F.expr("int(not rejected)"))).first()
    assert right > 0.98 and kept > 0.99


def test_texts_without_letters(spark):
    rows = [(1, "en", "the river and the stone", 0), (2, "fr", "la rivière et la pierre", 0), (3, None, "the stone", 0), (4, "en", None, 0), (5, "en", "", 0), (6, "en", "12 !?", 0), (1, "en", "the river and the stone", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score int")
    got = sorted((r.doc_id, r.lang_pred, r.rejected) for r in identify_language(docs, docs).collect())
    assert got == [(1, "en", False), (1, "en", False), (2, "fr", False), (3, "en", False), (4, "und", True), (5, "und", True), (6, "und", True)]
    unlabelled = identify_language(docs, docs.where("lang is null")).collect()
    assert {(r.lang_pred, r.score) for r in unlabelled} == {("und", 0.0)}
    assert identify_language(docs.limit(0), docs).count() == 0
