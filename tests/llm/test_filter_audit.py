"""The filter audit against filters that are applied one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from leadwright.llm import filter_audit as A
from support import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(docs):
    """The filters that each (doc_id, text, source) row fails, as letters."""
    out = []
    for doc, text, _ in docs:
        text = text or ""
        words = WORD.findall(text)
        rules = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in docs),
        }
        out.append({k for k, v in rules.items() if v})
    return out


def direct(docs, labels):
    fails = failed(docs)
    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    parts = {s or "" for _, _, s in docs}
    rows, shapley = {}, {}
    for order in map("".join, permutations("ABCDE")):
        left = {p: [i for i, d in enumerate(docs) if (d[2] or "") == p] for p in parts}
        for step, name in enumerate(order, start=1):
            for p in parts:
                every = [i for i, d in enumerate(docs) if (d[2] or "") == p and name in fails[i]]
                gone = [i for i in left[p] if name in fails[i]]
                left[p] = [i for i in left[p] if name not in fails[i]]
                shapley[p, name] = shapley.get((p, name), 0) + len(gone)
                rows[p, order, step] = [
                    len(left[p]), len(gone), len(every) - len(gone), sum(fails[i] == {name} for i in every),
                    sum(docs[i][0] in good for i in gone), sum(docs[i][0] in toxic for i in gone),
                ]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def run(spark, docs, labels, **options):
    documents = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, mask int")
    marks = spark.createDataFrame([(*x, "n") for x in labels], "doc_id long, quality int, toxic int, part string")
    rows = A.compare_orders(A.count_masks(A.judge_filters(documents, **options), marks)).collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


@pytest.mark.parametrize("max_cells", [A.MAX_CELLS, 1 << 15])
def test_equals_filters_applied_in_turn(spark, max_cells):
    rng = random.Random(8)
    texts = [None, "", " \t", "WORD " * 300, "a|b", "é" * 70_000, "x y " * 300_000]
    for _ in range(25):
        pool = [rng.choice(["w", "W", "é", "$"]) + str(i) for i in range(rng.choice([20, 150, 400]))]
        texts.append(" ".join(rng.choice(pool) for _ in range(rng.choice([30, 199, 200, 260]))))
    docs = [(i, rng.choice(texts), rng.choice(["a", "b", None, "only"])) for i in range(90)]
    docs += [(None, docs[0][1], "a"), (None, "no id", None), docs[5], (6, docs[7][1], "b"), (-4, docs[8][1], "a")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 90, 2)] + [(4, 1, 1), (None, 1, 1), (999, 1, 1)]
    assert run(spark, docs, labels, max_cells=max_cells) == direct(docs, labels)
    assert run(spark, [], labels) == {}


def test_small_tables(spark):
    for folder in ("sf0.001", "odd"):
        tables = data_dir(folder)
        docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source").collect()]
        labels = [tuple(r) for r in spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
        rows = A.filters_of_documents(spark, tables).collect()
        assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == direct(docs, labels)
