"""Removed bytes against a table of every string's first document."""

from __future__ import annotations

import random

from leadwright.llm.substrings import drop_repeated_substrings
from support import data_dir


def direct(rows, length):
    first = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            s = raw[i : i + length]
            first[s] = min(first.get(s, doc), doc)
    out = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if first[raw[i : i + length]] < doc:
                gone[i : i + length] = b"\x01" * length
        spans = bytes(gone).split(b"\x00")
        out.append((doc, len(raw), sum(gone), sum(map(bool, spans)), bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(out)


def run(docs, length):
    return sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in drop_repeated_substrings(docs, length).collect())


def test_equals_direct_removal(spark):
    rng = random.Random(6)
    base = "".join(rng.choice("abcé \n") for _ in range(900))
    for length in (20, 50):
        rows = [(0, None), (1, ""), (2, base[:length]), (3, "a" * 300), (4, "b" + "a" * 200), (5, "ab" * 100)]
        for i in range(6, 60):
            parts = []
            for _ in range(rng.randrange(1, 4)):
                a = rng.randrange(800)
                parts += [base[a : a + rng.choice([length - 1, length, length + 1, 90, 400])], rng.choice(["", "x", "zyx" * 9])]
            rows.append((i, "".join(parts)))
        rng.shuffle(rows)
        docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, at int").repartition(3)
        assert run(docs, length) == direct(rows, length)
    assert drop_repeated_substrings(docs.limit(0)).count() == 0


def test_small_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    assert run(docs, 50) == direct([tuple(r) for r in docs.collect()], 50)


def test_missing_and_shared_ids(spark):
    rows = [(None, "x" * 60), (1, "y" * 80), (1, "short"), (2, "x" * 60 + "y" * 55), (2, "z" * 115)]
    got = run(spark.createDataFrame(rows[1:], "doc_id long, text string"), 50)
    assert [(r[0], r[2]) for r in got] == [(1, 0), (1, 0), (2, 0), (2, 55)]
    alone = drop_repeated_substrings(spark.createDataFrame(rows[:1], "doc_id long, text string")).first()
    assert (alone.doc_id, alone.n_removed) == (None, 0)
