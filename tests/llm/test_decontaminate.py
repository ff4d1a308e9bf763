"""Benchmark hits against a direct search of every window in every document."""

from __future__ import annotations

import random
import re

from leadwright.llm.decontaminate import find_contamination
from support import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def split(text):
    return WORD.findall((text or "").translate(UPPER))


def direct(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = split(text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if w and item is not None else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


def run(spark, docs, items):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item int")
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, word int")
    return sorted(map(tuple, find_contamination(docs, items).collect()), key=repr)


def test_equals_direct_search(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "the", "É", "é", "ñu", "x1", "日本"] + [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 4, 9, 10, 11, 25, 40])))) for i in range(25)]
    items += [(3, "second text of three w1 w2 w3 w4 w5 w6 w7"), (90, None), (91, ""), (92, "?!"), (None, "w1 w2"), (93, items[4][1]), items[5]]
    docs = []
    for i in range(60):
        w = [rng.choice(vocabulary) for _ in range(rng.randrange(0, 60))]
        for _ in range(rng.randrange(3)):
            part = split(rng.choice(items)[1])
            a = rng.randrange(len(part) + 1)
            w[rng.randrange(len(w) + 1) : 0] = part[a : a + rng.choice([8, 10, 15, 99])]
        docs.append((i, rng.choice(["", "- "]) + rng.choice([" ", ", ", "\n"]).join(w).title() + rng.choice(["", "."])))
    docs += [(100, None), (101, ""), (102, " .,"), (None, docs[0][1]), docs[1], (docs[2][0], docs[3][1])]
    assert run(spark, docs, items) == direct(docs, items)
    assert run(spark, docs, []) == direct(docs, [])
    assert run(spark, [], items) == []


def test_small_tables(spark):
    for folder in ("sf0.001", "odd"):
        docs = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()]
        items = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/benchmark.parquet").select("item_id", "text").collect()]
        assert run(spark, docs, items) == direct(docs, items)
