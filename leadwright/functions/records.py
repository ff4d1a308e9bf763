"""Rows rendered as JSON records. to_json omits null fields, which does the pruning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadwright.functions.text import blank_to_null
from leadwright.schema import BUSINESS_COLUMNS, HEADER_OF


def drop_empty_fields(columns: list[str] = BUSINESS_COLUMNS) -> Column:
    """JSON object of the cells that are neither null nor blank, values unchanged."""
    return F.to_json(F.struct(*[blank_to_null(c).alias(c) for c in columns]))


def sparse_record(columns: list[str] = BUSINESS_COLUMNS) -> Column:
    """JSON object of the non-null cells keyed by their spreadsheet header."""
    return F.to_json(F.struct(*[F.col(c).alias(HEADER_OF[c]) for c in columns]))
