"""Piece ids against the sentencepiece library, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece

from leadwright.llm.pieces import Pieces, decode_texts, encode_texts, read_model
from support import data_dir

ODD = ["", " ", "  x  ", "a", "\n", "a\n\n b\t c", "é è ́", "日本語 テキスト", "😀 ok", "x" * 500, " " * 40 + "end", "Hello world!!", "1234567890", "\x00\x01", "<s> </s> <unk> <0x0A>"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ids_equal_the_library(spark, folder):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [r.text for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("text").collect() if r.text is not None]
    rng = random.Random(2)
    texts += ODD + ["".join(rng.choice("aeinrst THE.,\n") for _ in range(200)) for _ in range(200)]
    pieces = Pieces(model)
    for text, packed in zip(texts, pieces.encode(texts)):
        ids = np.frombuffer(packed, np.int32).tolist()
        assert ids == library.encode(text), text[:80]
        assert pieces.decode(ids) == text


def test_frames(spark):
    rows = [(i, t, 1) for i, t in enumerate([*ODD, None, "a▁b"])] + [(0, "", 1), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = encode_texts(docs, read_model())
    assert sorted((r.doc_id, r.round_trip) for r in encoded.collect() if not r.round_trip) == [(len(ODD) + 1, False)]
    back = {r.doc_id: r.text for r in decode_texts(encoded, read_model()).collect()}
    assert [back[i] for i in range(len(ODD) + 2)] == [*ODD, None, "a b"]
    assert encode_texts(docs.limit(0), read_model()).count() == 0
