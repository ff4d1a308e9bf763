"""Area keys and trimming on random Unicode text, against a direct Python statement of the rule.

The rule: trim Unicode whitespace, lower-case, delete everything that is not a letter,
number, underscore or whitespace, then collapse whitespace runs to one space.
"""

from __future__ import annotations

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadwright import functions as X

_KEEP = re.compile(r"[^\w\s]")
_RUNS = re.compile(r"\s+")


def python_key(text):
    if text is None:
        return ""
    s = text.strip().lower()
    s = "".join(ch for ch in s if unicodedata.category(ch)[0] in "LN" or ch == "_" or ch.isspace())
    return _RUNS.sub(" ", s)


alphabet = st.sampled_from(
    list("abcXYZ _-.,/()") + ["\t", "\n", "\xa0", "　", " ", "\x1c", "é", "é", "ß", "Ä",
                             "த", "மி", "்", "Σ", "ς", "İ", "١", "Ⅻ", "½", "​", "😀", "ǅ"]
)


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(alphabet, max_size=12).map("".join), min_size=1, max_size=25))
def test_match_key_and_strip_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = df.select(X.match_key("a").alias("k"), X.strip("a").alias("s")).collect()
    for text, row in zip(texts, got):
        assert row["s"] == text.strip(), repr(text)
        assert row["k"] == python_key(text), repr(text)
