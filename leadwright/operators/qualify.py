"""Qualification of permit rows by the dwelling and keyword rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadwright.functions.text import contains_any, is_blank
from leadwright.schema import QUALIFYING_KEYWORDS


def has_dwelling_info(dwelling: str = "dwelling_info") -> Column:
    """True when the dwelling cell holds any non-blank text, '0' and prose included."""
    return ~is_blank(dwelling)


def blank_area(area: str = "area_name") -> Column:
    """True when the area is null or whitespace-only; such rows can never be routed."""
    return is_blank(area)


def keyword_match(nature: str = "nature", keywords: list[str] = QUALIFYING_KEYWORDS) -> Column:
    """True when the lower-cased description contains any keyword as a substring."""
    return contains_any(F.lower(F.col(nature)), [k.lower() for k in keywords])


def qualified(
    dwelling: str = "dwelling_info", nature: str = "nature", keywords: list[str] = QUALIFYING_KEYWORDS
) -> Column:
    """A row qualifies when it has dwelling info or a keyword fires. Never null."""
    return has_dwelling_info(dwelling) | keyword_match(nature, keywords)


def qualify(rows: DataFrame, keywords: list[str] = QUALIFYING_KEYWORDS) -> DataFrame:
    """Add the boolean column 'qualified'; rejected rows are its exact complement."""
    return rows.withColumn("qualified", qualified(keywords=keywords))


def qualified_rows(rows: DataFrame, keywords: list[str] = QUALIFYING_KEYWORDS) -> DataFrame:
    return rows.where(qualified(keywords=keywords))
