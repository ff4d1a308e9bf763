"""Fingerprints against the shingle sets they stand for."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from leadwright.llm import fingerprints as P


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def compare(spark, pairs, hashes=P.HASHES):
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        *[P.fingerprint(F.col(c), hashes).alias(c) for c in "ab"]
    )
    a, b = F.col("a"), F.col("b")
    return rows.select(
        P.likeness(a, b, hashes), P.containment(a, b, hashes), P.shingle_count(a, hashes), P.as_text(a), P.as_text(b)
    ).collect()


def test_exact_for_short_texts(spark):
    text = "One two  three\tfour five six seven eight"
    pairs = [
        (text, text.upper()), (text, "one two three four five six seven nine"), ("a b", "a b"), ("a b", "ab"),
        ("a b c", text), (None, ""), (" \n", text), (text, "zwölf Wörter " + text), ("a b c d e f a b c d e f", "a b c d e f"),
    ]
    for (a, b), (like, inside, n, own, other) in zip(pairs, compare(spark, pairs)):
        x, y = shingles(a), shingles(b)
        assert like == pytest.approx(len(x & y) / len(x | y) if x and y else float(x == y))
        assert inside == pytest.approx(len(x & y) / len(x) if x and y else float(x == y))
        assert (n, own == other) == (len(x), x == y)


def test_estimates_for_long_texts(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(300_000)]  # over 1 MiB of text
    whole, part = " ".join(words), " ".join(words[:150_000])
    (like, inside, n, _, _), (back, outside, _, _, _) = compare(spark, [(whole, part), (part, whole)], 1024)
    assert like == back == pytest.approx(0.5, abs=0.06)
    assert (inside, outside) == (pytest.approx(0.5, abs=0.06), 1.0)
    assert n == pytest.approx(300_000, rel=0.12)


def test_parts_combine_to_the_whole(spark):
    texts = [" ".join(f"{g}{i % 70}" for i in range(k, k + 60)) for g in "xy" for k in range(0, 90, 9)]
    rows = spark.createDataFrame([(t[0], t, 1) for t in texts] + [("x", None, 1), ("z", "", 1)], "g string, text string, hash int")
    got = dict(P.combine_parts(rows.withColumn("fingerprint", P.fingerprint(F.col("text"), 16)), "g", hashes=16).collect())
    assert set(got) == {"x", "y"}
    for g, found in got.items():
        every = rows.where(F.col("g") == g).select(F.explode(P.fingerprint(F.col("text"), 10**6))).distinct()
        assert found == sorted(r[0] for r in every.collect())[:16]
