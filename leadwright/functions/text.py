"""Text cleaning expressions: trimming, missing-value words and area match keys.

Every function maps Columns to a Column and stays a built-in JVM expression, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadwright.schema import EMPTY_WORDS, NULL_TOKENS

# Unicode whitespace as Python's str.isspace() sees it: Java's Unicode \s plus the
# four information separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = rf"(?U){WS}+"
_NOT_KEY_CHAR = r"(?U)[^\p{L}\p{N}_\s\x{1c}-\x{1f}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The 29 characters str.isspace() accepts: tab, line feed, vertical tab, form feed,
# carriage return, the separators U+001C-U+001F, space, U+0085, no-break space, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Spark's trim removes only spaces).

    Trimming a set of characters walks through the whole text, so only cells that begin or
    end with one of them are trimmed.
    """
    c = _col(c)
    ends = F.substring(c, 1, 1).isin(*WHITESPACE) | F.substring(c, -1, 1).isin(*WHITESPACE)
    return F.when(ends, F.btrim(c, F.lit(WHITESPACE))).otherwise(c)


def split_words(c: Column | str) -> Column:
    """Split already-trimmed text on runs of Unicode whitespace."""
    return F.split(_col(c), _WS_RUN)


def null_tokens(c: Column | str) -> Column:
    """Null when the whole cell is a spreadsheet missing-value token, else the cell."""
    c = _col(c)
    return F.when(~c.isin(NULL_TOKENS), c)


def is_blank(c: Column | str) -> Column:
    """True for null or whitespace-only text. Never null."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def blank_to_null(c: Column | str) -> Column:
    """Null when the text is null or whitespace-only, else the text unchanged."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def clean_value(c: Column | str) -> Column:
    """Trimmed text, or '' for null, blank and the words nan / none / null in any case."""
    s = strip(c)
    return F.when(s.isNull() | F.lower(s).isin(EMPTY_WORDS), F.lit("")).otherwise(s)


def as_text(c: Column | str) -> Column:
    """Trimmed text with null as ''."""
    return F.coalesce(strip(_col(c).cast("string")), F.lit(""))


def match_key(c: Column | str) -> Column:
    """Area key rules are matched on: trim, lower-case, drop punctuation, collapse spaces.

    Punctuation is removed after trimming and there is no second trim, so 'Adyar .'
    keys as 'adyar ' and 'T.Nagar' differs from 'T. Nagar'. Null gives ''.
    """
    s = F.lower(strip(c))
    s = F.regexp_replace(s, _NOT_KEY_CHAR, "")
    s = F.regexp_replace(s, _WS_RUN, " ")
    return F.coalesce(s, F.lit(""))


def compact_key(c: Column | str) -> Column:
    """A match key with every whitespace character removed."""
    return F.regexp_replace(_col(c), _WS_RUN, "")


def contains_any(c: Column | str, needles: list[str]) -> Column:
    """True when the text contains any needle as a plain substring; null text gives False."""
    c = _col(c)
    cond = None
    for n in needles:
        hit = c.contains(n)
        cond = hit if cond is None else (cond | hit)
    return F.coalesce(cond, F.lit(False))


def pool_members(pool: Column | str) -> Column:
    """Parse an owner pool label into is_shared, members, pool_key and n_members.

    A label is shared when it contains '/'. Members are the '/'-separated parts, trimmed,
    in order, empty parts kept. The key joins the members with ' / ' when shared and is
    the label unchanged otherwise.
    """
    pool = _col(pool)
    members = F.transform(F.split(pool, "/", -1), lambda m: strip(m))
    shared = pool.contains("/")
    return F.struct(
        shared.alias("is_shared"),
        members.alias("members"),
        F.when(shared, F.array_join(members, " / ")).otherwise(pool).alias("pool_key"),
        F.size(members).alias("n_members"),
    )
