"""Quantities read out of free-text cells: first digit run, units, bathrooms, square feet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadwright.functions.text import _col, clean_value

_DIGITS = "([0-9]+)"


def first_digit_run(c: Column | str) -> Column:
    """First maximal run of ASCII digits, '' when there is none, null for null input."""
    return F.regexp_extract(_col(c), _DIGITS, 1)


def first_number(c: Column | str) -> Column:
    """First run of ASCII digits as text (leading zeros kept), '0' if none, '' for null."""
    run = first_digit_run(c)
    return F.when(run.isNull(), F.lit("")).when(run == "", F.lit("0")).otherwise(run)


def units(dwelling: Column | str) -> Column:
    """Dwelling units: 0 for an empty cell or one without digits, null past 64 bits."""
    run = first_digit_run(dwelling)
    return (
        F.when(clean_value(dwelling) == "", F.lit(0).cast("bigint"))
        .when(run == "", F.lit(0).cast("bigint"))
        .otherwise(run.try_cast("bigint"))
    )


def bathrooms(units_col: Column | str) -> Column:
    """Two bathrooms per unit, null when units is null or the product overflows."""
    return F.try_multiply(_col(units_col), F.lit(2).cast("bigint"))


def square_feet(units_col: Column | str) -> Column:
    """Units times 1000 as decimal text, null when units is null or the product overflows."""
    return F.try_multiply(_col(units_col), F.lit(1000).cast("bigint")).cast("string")
