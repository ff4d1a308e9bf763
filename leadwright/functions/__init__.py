"""Column expressions for cleaning and shaping permit cells (Column -> Column)."""

from leadwright.functions.contacts import (
    architect_line,
    clean_phone,
    display_name,
    has_digit,
    is_company,
    split_applicant,
    split_owner,
    valid_email,
)
from leadwright.functions.dates import application_date, iso_date, iso_timestamp, permit_date
from leadwright.functions.numbers import bathrooms, first_number, square_feet, units
from leadwright.functions.records import drop_empty_fields, sparse_record
from leadwright.functions.text import (
    as_text,
    blank_to_null,
    clean_value,
    compact_key,
    contains_any,
    is_blank,
    match_key,
    null_tokens,
    pool_members,
    split_words,
    strip,
)

__all__ = [
    "application_date", "architect_line", "as_text", "bathrooms", "blank_to_null",
    "clean_phone", "clean_value", "compact_key", "contains_any", "display_name",
    "drop_empty_fields", "first_number", "has_digit", "is_blank", "is_company", "iso_date",
    "iso_timestamp", "match_key", "null_tokens", "permit_date", "pool_members",
    "sparse_record", "split_applicant", "split_owner", "split_words", "square_feet", "strip",
    "units", "valid_email",
]
