"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import os
import random

import pytest

from leadwright.llm.spelling import count_words, letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = len(os.path.commonprefix([a, b]))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def direct(counts, factor=10):
    forms, rows = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(v, w)]
        top = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = top if near and counts[top] >= factor * n else None
        rows[w] = (n, len(near), counts[top] if forms[w] else None)
    out = set()
    for w, row in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, *row))
    return out


def run(spark, rows, **options):
    got = spelling_variants(spark.createDataFrame([(*r, "x") for r in rows], "word string, n long, form string"), **options).collect()
    assert len({r.word for r in got}) == len(got)
    return set(map(tuple, got))


@pytest.mark.parametrize("path_words", [1, 30, 8000])
def test_equals_all_pairs(spark, path_words):
    rng = random.Random(2)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abcdnté日😀") for _ in range(rng.choice([1, 2, 3, 7, 9, 40])))
        for n in (100_000, 9_000, 800, 70, 6):
            counts[word] = rng.choice([n, n, 70])
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + "x" + word[i:], word[:i] + rng.choice("ab") + word[i + 1 :]]) or "q"
    long = "ab" * 600_000  # over 1 MiB
    counts |= {long: 2, long[:-1]: 50}
    assert run(spark, counts.items(), path_words=path_words) == direct(counts)


def test_odd_rows(spark):
    assert run(spark, []) == set()
    rows = [("letters", 3), ("letters", 4), ("lettters", 70), ("", 5), (None, 5), ("lettters", None)]
    assert run(spark, rows) == direct({"letters": 7, "lettters": 70})


def test_words_of_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Straßen-STRASSEN, ÉCOLIERS écoliers école1écoliers\nstrassen", 0), (2, None, 0), (None, "strassen short", 0), (3, "", 0)],
        "doc_id long, text string, n int",
    )
    assert dict(count_words(letter_runs(docs)).collect()) == {"strassen": 3, "écoliers": 2}
