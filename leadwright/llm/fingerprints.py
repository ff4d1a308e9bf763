"""Document fingerprints: the lowest hashes of a text's five-word shingles.

Equal texts have equal fingerprints. Two fingerprints tell how much of their texts is alike,
how much of one lies in the other and how many different shingles a text has. Those of parts
combine into the fingerprint of the whole, so a corpus can be measured piece by piece.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
# Hashes kept of each text. The error of a likeness is at most about 0.5 / sqrt(HASHES).
HASHES = 128
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value worked out once however often body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column, hashes: int = HASHES) -> Column:
    """The lowest different 63-bit shingle hashes of a text, ascending.

    Words end at ASCII white space and their case is ignored. A text of fewer than SHINGLE
    words is one shingle. A null text, or one without words, has none.
    """
    bare = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(SPACE))

    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
        # Places past the end of a short text are null, and nulls don't change the hash.
        return F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(words, i + n) for n in range(SHINGLE)]), 1))

    def lowest(bare: Column) -> Column:
        every = _with(F.split(bare, r"[\x20\x09-\x0D]+"), shingles)
        return F.when(bare != "", F.slice(F.sort_array(F.array_distinct(every)), 1, hashes)).otherwise(F.array().cast("array<bigint>"))

    return _with(bare, lowest)


def combined(a: Column, b: Column, hashes: int = HASHES) -> Column:
    """The fingerprint of two texts taken together, without the shingles across their border."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, hashes)


def combine_parts(parts: DataFrame, by: str, column: str = "fingerprint", hashes: int = HASHES) -> DataFrame:
    """(by, column): one fingerprint for all rows of each group, however large the group.

    Each task keeps only the lowest hashes of its rows before they are moved. A group whose
    rows have no shingles is left out.
    """
    lowest = F.row_number().over(Window.partitionBy(by).orderBy("hash"))
    single = parts.select(by, F.explode(column).alias("hash")).distinct()
    return single.withColumn("place", lowest).where(F.col("place") <= hashes).groupBy(by).agg(
        F.sort_array(F.collect_list("hash")).alias(column)
    )


def _shared(a: Column, b: Column, of: Callable[[Column], Column], hashes: int) -> Column:
    """Of the lowest hashes of both texts together, the part of `of` that is in both."""
    def share(both: Column) -> Column:
        return F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(of(both))

    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(
        _with(combined(a, b, hashes), share)
    )


def likeness(a: Column, b: Column, hashes: int = HASHES) -> Column:
    """Shared shingles as a part of all shingles of both texts, 0 to 1.

    Exact while both have at most half of `hashes`. Two texts without words are alike.
    """
    return _shared(a, b, lambda both: both, hashes)


def containment(a: Column, b: Column, hashes: int = HASHES) -> Column:
    """The part of a's shingles that b has too, 0 to 1; null if the hashes at hand can't tell."""
    return _shared(a, b, lambda both: F.nullif(F.array_intersect(both, a), F.array().cast("array<bigint>")), hashes)


def shingle_count(a: Column, hashes: int = HASHES) -> Column:
    """How many different shingles the text has: exact below `hashes`, else estimated."""
    spacing = F.element_at(a, -1) / F.lit(2.0**63)
    return F.when(F.size(a) < hashes, F.size(a).cast("double")).otherwise((hashes - 1) / spacing)


def as_text(a: Column) -> Column:
    """The fingerprint as one string, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def fingerprint_rows(rows: DataFrame, text: str = "text", column: str = "fingerprint", hashes: int = HASHES) -> DataFrame:
    """rows with the fingerprint of their text in one more column."""
    return rows.withColumn(column, fingerprint(F.col(text), hashes))
