"""Quality counts against a direct count, and the verdict on plain and junk texts."""

from __future__ import annotations

import random
import re

from leadwright.llm.quality import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    hit = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), n < 50 or 100 * len(hit) > 50 * n


def test_counts_and_verdicts(spark):
    rng = random.Random(5)
    plain = [" ".join(rng.choice("the of river stone light over under hill é ñandú".split()) + str(rng.randrange(9)) for _ in range(120)) for _ in range(60)]
    junk = [" ".join(f"{rng.randrange(10**6)}%%%" for _ in range(120)) for _ in range(6)]
    odd = [None, "", " \n\t", "a", "a\nb\na\n a\n\na", "x y z " * 3, "x y z\nx y z w", "|<# é\x0b日本 ", "w " * 5000, "l i n e\r\nl i n e\r\n", "\u00a0 a\u2003b"]
    texts = plain + junk + odd + odd[:3]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(3)
    trusted = spark.createDataFrame([(i,) for i in range(40)] + [(None,), (3,), (10**9,)], "x long")
    got = {r.doc_id: r for r in quality_rules(docs, trusted).collect()}
    assert len(got) == len(rows)
    for i, t in enumerate(texts):
        assert tuple(got[i])[1:7] == direct(t), (i, t)
    assert all(got[i].kept for i in range(60))
    assert not any(got[60 + i].kept for i in range(6))


def test_empty(spark):
    docs = spark.createDataFrame([(1, "a b " * 40)], "doc_id long, text string")
    ids = spark.createDataFrame([], "x long")
    assert quality_rules(docs.limit(0), ids).count() == 0
    assert quality_rules(docs, ids).first().score == 0
