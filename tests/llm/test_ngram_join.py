"""Components of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from leadwright.llm.ngram_join import Similarity, similar_documents
from support import data_dir
from test_components import direct as components

UPPER = {i: i + 32 for i in range(65, 91)}


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, min(len(w), 1)))}


def direct(rows, like):
    sets = [(d, shingles(t, like.n)) for d, t in rows]
    links = [(d, d) for d, _ in sets if d is not None]
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= like.percent * len(x | y):
                links.append((a, b))
    group = dict(components(links))
    return sorted(((d, len(s), group.get(d)) for d, s in sets), key=repr)


@pytest.mark.parametrize("like,most", [(Similarity(), 50_000), (Similarity(2, 60), 3)])
def test_equals_comparison_of_all_pairs(spark, like, most):
    rng = random.Random(like.n)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 3, 4, 5, 20, 60, 200]))]
        for _ in range(rng.choice([1, 5, 40])):
            copy = list(words)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(["The", f"x{rng.randrange(9)}"])
            rows.append((len(rows), rng.choice([" ", "\n"]).join(copy)))
    rows += [(900, None), (901, ""), (902, " \t"), (None, rows[0][1]), rows[3], (rows[4][0], "quite another text of this id"), (903, "É é"), (904, "é é")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component long")
    assert sorted(map(tuple, similar_documents(docs, like, most).collect()), key=repr) == direct(rows, like)
    assert similar_documents(docs.limit(0)).count() == 0


def test_small_table(spark):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        assert sorted(map(tuple, similar_documents(docs).collect()), key=repr) == direct(rows, Similarity())
