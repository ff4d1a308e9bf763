"""Secret spans on small texts. All credentials here are made up for the tests."""

from __future__ import annotations

from leadwright.llm.credentials import find_spans, scan_secrets

HEX40 = "0123456789abcdef0123456789abcdef01234567"
ISSUED = "ghp_" + "Ab1" * 12


def kinds(text):
    return [(k, text[a:b]) for k, a, b, _ in find_spans(text)]


def test_patterns():
    assert kinds("é PassWord = 'abc12345' x") == [(0, "PassWord = 'abc12345")]
    assert kinds("api-key=abcdefgh apikey:abcdefgh api_key\":abcdefg") == [(0, "apikey:abcdefgh")]
    assert kinds(f"token={HEX40}") == [(0, f"token={HEX40}"), (2, HEX40)]
    assert kinds("AKIA123456789012 AKIA12345678901 xAKIAABCDEFGHIJKL") == [(1, "AKIA123456789012"), (1, "AKIAABCDEFGHIJKL")]
    # Only ASCII letters count as the same letter in either case.
    assert kinds("pa\u017fsword=abcdefgh \u212aey") == []
    assert kinds("secret=short secret=longenough1") == [(0, "secret=longenough1")]
    assert kinds(HEX40[:31]) == [] and kinds("") == [] and find_spans(None) == []


def test_ownership_separates_copied_values(spark):
    rows = [(1, "a", f"x {ISSUED} y", 0), (2, "a", f"secret=copied-value-1 {HEX40}", 0), (3, "b", "secret=copied-value-1", 0), (4, None, None, 0), (5, "c", "", 0), (5, "c", "", 0)]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, source string, text string, owner long"))
    found = sorted((r.doc_id, [(s.kind, s.owners, s.live) for s in r.found]) for r in got.collect())
    assert found == [(1, [(3, 1, True)]), (2, [(0, 2, False), (2, 1, True)]), (3, [(0, 2, False)]), (4, []), (5, []), (5, [])]
    # The same issued token in another owner's own text is an example, and is still reported.
    more = spark.createDataFrame([*rows, (6, "b", ISSUED, 0)], "doc_id long, source string, text string, owner long")
    assert {r.doc_id: [(s.kind, s.owners, s.live) for s in r.found] for r in scan_secrets(more).collect()}[1] == [(3, 2, False)]
    assert scan_secrets(more.limit(0)).count() == 0


def test_copies_of_a_text_leave_a_value_live(spark):
    copied = [(i, source, f"x {ISSUED} y") for i, source in enumerate("abc")]
    many = [(10 + i, "a", f"{i} secret=only-one-owner") for i in range(12)]
    # One owner's further text with the token does not make an example of it either.
    got = scan_secrets(spark.createDataFrame([*copied, (3, "b", ISSUED), *many], "doc_id long, source string, text string"))
    found = {r.doc_id: [(s.kind, s.owners, s.texts, s.live) for s in r.found] for r in got.collect()}
    assert all(found[i] == [(3, 3, 2, True)] for i in range(4))
    assert all(found[10 + i] == [(0, 1, 12, True)] for i in range(12))
