"""Date and time text in the CRM's forms.

Shapes are checked with anchored regular expressions and validity with a strict ISO
parse of the rebuilt text, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadwright.functions.text import _col, clean_value
from leadwright.schema import OFFSET_SUFFIX

_DATE_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
_ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_DAY_MONTH_YEAR_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"
_DAY_MONTH_YEAR_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _pad2(c: Column) -> Column:
    return F.lpad(c, 2, "0")


def _valid_date(y: Column, m: Column, d: Column) -> Column:
    """ISO text 'yyyy-MM-dd' of the parts when they form a real date, else null."""
    iso = F.concat_ws("-", y, _pad2(m), _pad2(d))
    return F.date_format(F.try_to_date(iso, "yyyy-MM-dd"), "yyyy-MM-dd")


def _parts(c: Column, pattern: str, n: int) -> list[Column]:
    return [F.regexp_extract(c, pattern, i) for i in range(1, n + 1)]


def iso_timestamp(c: Column | str) -> Column:
    """'y-M-d H:m:s' becomes 'yyyy-MM-ddTHH:mm:ss+05:30', 'y-M-d' becomes 'yyyy-MM-dd'.

    The wall-clock fields are kept and the offset is a literal. Anything else is
    returned unchanged and untrimmed; null gives ''.
    """
    c = _col(c)
    y, mo, d, h, mi, s = _parts(c, _DATE_TIME, 6)
    day = _valid_date(y, mo, d)
    time_ok = (h.cast("int") < 24) & (mi.cast("int") < 60) & (s.cast("int") < 60)
    date_time = F.when(
        c.rlike(_DATE_TIME) & day.isNotNull() & time_ok,
        F.concat(day, F.lit("T"), _pad2(h), F.lit(":"), _pad2(mi), F.lit(":"), _pad2(s), F.lit(OFFSET_SUFFIX)),
    )
    dy, dmo, dd = _parts(c, _ISO_DATE, 3)
    date_only = F.when(c.rlike(_ISO_DATE), _valid_date(dy, dmo, dd))
    return F.coalesce(date_time, date_only, c, F.lit(""))


def permit_date(c: Column | str) -> Column:
    """A 10-character 'd-M-yyyy' date becomes 'yyyy-MM-dd'; other text is clean_value.

    Empty after cleaning gives null.
    """
    c = _col(c)
    d, m, y = _parts(c, _DAY_MONTH_YEAR_DASH, 3)
    iso = F.when((F.length(c) == 10) & c.rlike(_DAY_MONTH_YEAR_DASH), _valid_date(y, m, d))
    cleaned = clean_value(c)
    return F.when(cleaned != "", F.coalesce(iso, cleaned))


def application_date(c: Column | str) -> Column:
    """A whole 'd/M/yyyy' date becomes 'yyyy-MM-dd'; other text is clean_value.

    Empty after cleaning gives null.
    """
    c = _col(c)
    d, m, y = _parts(c, _DAY_MONTH_YEAR_SLASH, 3)
    iso = F.when(c.rlike(_DAY_MONTH_YEAR_SLASH), _valid_date(y, m, d))
    cleaned = clean_value(c)
    return F.when(cleaned != "", F.coalesce(iso, cleaned))


def iso_date(c: Column | str) -> Column:
    """The date of text that is exactly a valid 'yyyy-MM-dd', else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def utc_day(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))
