"""Removed lines against a comparison of every line with every earlier one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from leadwright.llm.lines import drop_repeated_lines, edits_within, long_code, short_code, with_keys


def edited(rng, line, times, alphabet="abcdeé "):
    line = list(line)
    for _ in range(times):
        p = rng.randrange(len(line) + 1)
        line[p : p + rng.randrange(2)] = rng.choice(["", rng.choice(alphabet), rng.choice(alphabet)])
    return "".join(line)


def test_edit_distance(spark):
    rng = random.Random(1)
    pairs = [("", ""), ("a", ""), ("", "ab")]
    for _ in range(1500):
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(14)))
        pairs.append((a, edited(rng, a, rng.randrange(5), "abé")))
    df = spark.createDataFrame(pairs, "a string, b string")
    a, b = (F.filter(F.split(c, ""), lambda x: x != "") for c in "ab")
    for k in (1, 2, 4):
        close = df.where(F.abs(F.length("a") - F.length("b")) <= k)
        assert close.where(edits_within(a, b, k) != (F.levenshtein("a", "b") <= k)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a, b, steps, min_chars):
    x, y = a.split(" "), b.split(" ")
    if (len(x) >= steps[0]) != (len(y) >= steps[0]):
        return False
    if len(x) < steps[0]:
        x, y, edits = a, b, int(min(len(a), len(b)) >= min_chars)
    else:
        edits = sum(min(len(x), len(y)) >= s for s in steps)
    return abs(len(x) - len(y)) <= edits and distance(x, y) <= edits


def direct(docs, steps, min_chars):
    seen, kept = [], {}
    for doc, text in sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0)):
        out, n, lost = [], 0, 0
        for line in text.split("\n") if text is not None else []:
            if line.strip(" ") == "":
                out.append("")
                continue
            n += 1
            known = any(x == line or near(x, line, steps, min_chars) for x in seen)
            seen.append(line)
            lost += known
            if not known:
                out.append(line)
        kept[doc] = (None if text is None else "\n".join(out), n, lost)
    return sorted(((d, *kept[d]) for d, _ in docs), key=repr)


def reworded(rng, line, times):
    words = line.split(" ")
    for _ in range(times):
        p = rng.randrange(len(words) + 1)
        words[p : p + rng.randrange(2)] = rng.choice([[], [rng.choice("abcde") * 2], [rng.choice("abcde")]])
    return " ".join(words)


@pytest.mark.parametrize("steps", [(10, 30, 80), (6, 9, 13), (5,)])
def test_equals_direct_comparison(spark, steps):
    rng = random.Random(len(steps))
    lines = ["".join(rng.choice("abcdeé  ") for _ in range(rng.randrange(4, 60))) for _ in range(20)]
    lines += [" ".join(rng.choice(["aa", "b", "cé", "dd", "e"]) for _ in range(rng.randrange(4, 100))) for _ in range(20)]
    docs = []
    for i in range(90):
        picked = [edited(rng, rng.choice(lines), rng.choice([0, 0, 1, 1, 2])) for _ in range(rng.randrange(3))]
        picked += [reworded(rng, rng.choice(lines), rng.randrange(6)) for _ in range(rng.randrange(4))]
        docs.append((i, "\n".join(picked + rng.choice([[], ["", "  "]]))))
    docs += [(100, None), (101, ""), (102, "\n\n"), (None, lines[0] + "\nfirst of all"), docs[3], (104, "x" * 30 + "\n" + "x" * 31 + "\n" + "x" * 30)]
    df = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, n_lines int")
    got = drop_repeated_lines(df, steps, 12).select("doc_id", "text", "n_lines", "n_removed")
    assert sorted(map(tuple, got.collect()), key=repr) == direct(docs, steps, 12)
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_a_changed_word_and_numbered_lines(spark):
    line = "The council of the old town will meet on the first Monday of March at nine in the morning"
    rows = [(1, line), (2, line.replace("March", "April")), (3, "We met them in March"), (4, "We met them in April")]
    rows += [(10 + i, f"Entry number {i} of the long list of all things that were found in the house") for i in range(50)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed = 0")
    assert sorted(r.doc_id for r in got.collect()) == [1, 3, 4, 10]


def test_different_words_with_one_code_differ(spark):
    words = spark.range(8000).select(F.concat(F.lit("w"), "id").alias("word"))
    same = words.groupBy(long_code(F.col("word"), (1,))).agg(F.sort_array(F.collect_list("word")).alias("words")).where("size(words) > 1")
    a, b = same.orderBy("words").first().words[:2]
    start = "one two three four five six seven eight"
    rows = [(1, f"{start} {a} nine"), (2, f"{start} {b} ten"), (3, f"{start} {a} eleven")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {1: 0, 2: 0, 3: 1}


def test_keys_are_cut_in_compiled_code(spark):
    """There are many keys to a line, so none may need a function that Spark interprets."""
    lines = spark.createDataFrame([("a line " * 20,)], "line string").select(short_code(F.col("line"), (10, 30)).alias("short"))
    keys = with_keys(lines.localCheckpoint().select("short.*"), (10, 30), 20)
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan and all("*(" in step for step in plan.splitlines() if "Generate" in step or "Project" in step)
    assert keys.count() > 0
