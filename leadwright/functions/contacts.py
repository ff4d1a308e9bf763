"""Contact fields of a lead: email, phone, names and the architect line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadwright.functions.text import _col, contains_any, is_blank, split_words, strip
from leadwright.schema import COMPANY_MARKERS, FALLBACK_LAST_NAME, FALLBACK_OWNER_NAME, MAX_FIRST_NAME


def valid_email(c: Column | str) -> Column:
    """The trimmed text when it holds both '@' and '.', anywhere; else ''."""
    c = _col(c)
    return F.when(c.contains("@") & c.contains("."), strip(c)).otherwise(F.lit(""))


def clean_phone(c: Column | str) -> Column:
    """Only ASCII digits and '+' signs, wherever they stand; null gives ''."""
    return F.coalesce(F.regexp_replace(_col(c), "[^0-9+]", ""), F.lit(""))


def has_digit(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike("[0-9]"), F.lit(False))


def architect_line(name: Column | str, address: Column | str, email: Column | str) -> Column:
    """Name, address and email joined by one space, nulls skipped, then trimmed."""
    return strip(F.concat_ws(" ", _col(name), _col(address), _col(email)))


def display_name_trimmed(applicant: Column, company: Column, run_ts: Column) -> Column:
    """display_name for applicant and company text that is already trimmed."""
    return (
        F.when(applicant != "", applicant)
        .when(company != "", company)
        .otherwise(F.concat(F.lit("Record_"), F.date_format(run_ts, "yyyyMMddHHmmss")))
    )


def display_name(applicant: Column | str, company: Column | str, run_ts: Column) -> Column:
    """Trimmed applicant, else trimmed company, else 'Record_' and the run time."""
    return display_name_trimmed(strip(applicant), strip(company), run_ts)


def is_company(c: Column | str) -> Column:
    """True when the upper-cased name contains a company marker as a substring."""
    return contains_any(F.upper(_col(c)), COMPANY_MARKERS)


def _rest(words: Column) -> Column:
    return F.array_join(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), " ")


def owner_names_trimmed(s: Column, words: Column) -> Column:
    """split_owner for a name already trimmed (s) and split on whitespace (words)."""
    missing = F.coalesce(s == "", F.lit(True))
    one = F.size(words) == 1
    first = (
        F.when(missing, F.lit(FALLBACK_OWNER_NAME[0]))
        .when(one, s)
        .otherwise(F.substring(words.getItem(0), 1, MAX_FIRST_NAME))
    )
    last = (
        F.when(missing, F.lit(FALLBACK_OWNER_NAME[1]))
        .when(one, F.lit(FALLBACK_LAST_NAME))
        .otherwise(_rest(words))
    )
    return F.struct(first.alias("first_name"), last.alias("last_name"))


def split_owner(c: Column | str) -> Column:
    """First and last name of an owner, with ('Digital', 'Lead') when missing.

    One word gives (word, 'Digital Lead'); more give (first word cut to 40 characters,
    the other words joined by single spaces).
    """
    s = strip(c)
    return owner_names_trimmed(s, split_words(s))


def applicant_names_trimmed(s: Column, words: Column, fallback: Column) -> Column:
    """split_applicant for a trimmed applicant (s), its words, and the owner's names."""
    long_name = F.length(s) > MAX_FIRST_NAME
    use_owner = F.coalesce(s == "", F.lit(True)) | (long_name & is_company(s))
    one = F.size(words) == 1
    first = (
        F.when(use_owner, fallback["first_name"])
        .when(long_name, F.substring(s, 1, MAX_FIRST_NAME))
        .when(one, s)
        .otherwise(words.getItem(0))
    )
    last = (
        F.when(use_owner, fallback["last_name"])
        .when(long_name | one, F.lit(FALLBACK_LAST_NAME))
        .otherwise(_rest(words))
    )
    return F.struct(first.alias("first_name"), last.alias("last_name"))


def split_applicant(applicant: Column | str, owner: Column | str) -> Column:
    """First and last name of an applicant, falling back to the owner.

    A missing applicant, or a company name over 40 characters, takes split_owner of the
    owner. Other names over 40 characters give (first 40 characters, 'Digital Lead').
    One word gives (word, 'Digital Lead'); more give (first word, the rest).
    """
    s = strip(applicant)
    return applicant_names_trimmed(s, split_words(s), split_owner(owner))
