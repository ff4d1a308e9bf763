"""Jobs that clean or flag single cells of every distinct permit row.

Each projects the few columns it needs before removing landing replays, so the one
shuffle carries only the key and the result columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright import functions as X
from leadwright.plans import sqltext
from leadwright.operators.layouts import picklist_defaults as picklist_defaults_op
from leadwright.operators.qualify import blank_area as blank_area_flag
from leadwright.operators.qualify import has_dwelling_info as dwelling_flag
from leadwright.operators.qualify import keyword_match as keyword_flag
from leadwright.operators.qualify import qualified
from leadwright.plans.run import latest_arrival
from leadwright.schema import ABSENT_HEADER_DEFAULTS, BUSINESS_COLUMNS, DEFAULT_REFERENCE, HEADER_OF, KEY_COLUMNS
from leadwright.sources.tables import Tables, conform_columns as conform_op, distinct_rows, with_null_tokens


def _cells(spark: SparkSession, tables_dir: str, *columns) -> DataFrame:
    rows = with_null_tokens(Tables(spark, tables_dir).permits())
    return distinct_rows(rows.select(*KEY_COLUMNS, *columns))


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every business cell with spreadsheet missing-value words turned into null."""
    return _cells(spark, tables_dir, *BUSINESS_COLUMNS)


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full column set per row, with defaults for headers the row's workbook lacks."""
    t = Tables(spark, tables_dir)
    return conform_op(distinct_rows(t.permits()), t.workbooks())


def match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The territory match key of every row's area."""
    return _cells(spark, tables_dir, X.match_key("area_name").alias("area_key"))


def clean_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email, mobile and brand trimmed, with missing-value words blanked."""
    return _cells(
        spark, tables_dir, *[X.clean_value(c).alias(c) for c in ("email", "mobile", "brand")]
    )


def first_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First digit run of the dwelling and square-feet cells."""
    return _cells(
        spark,
        tables_dir,
        X.first_number("dwelling_info").alias("dwelling"),
        X.first_number("square_feet").alias("square_feet"),
    )


def units_and_bathrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units read from the dwelling cell and twice as many bathrooms."""
    u = X.units("dwelling_info")
    return _cells(spark, tables_dir, u.alias("units"), X.bathrooms(u).alias("bathrooms"))


def square_feet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated square feet: units times 1000, as text."""
    return _cells(spark, tables_dir, X.square_feet(X.units("dwelling_info")).alias("square_feet"))


def valid_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, X.valid_email("email").alias("email"))


def clean_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, X.clean_phone("mobile").alias("mobile"))


def iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, X.iso_timestamp("creation_time").alias("creation_time"))


def permit_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, X.permit_date("permit_date").alias("permit_date"))


def application_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, X.application_date("application_date").alias("application_date"))


def display_name(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Applicant, else company, else 'Record_' with the run time (default: latest arrival)."""
    if run_ts is None:
        run_ts = latest_arrival(Tables(spark, tables_dir).workbooks())
    ts = F.lit(run_ts).cast("timestamp")
    return _cells(spark, tables_dir, X.display_name("applicant_name", "company_name", ts).alias("name"))


def architect_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(
        spark,
        tables_dir,
        X.architect_line("architect_name", "architect_address", "architect_email").alias("line"),
    )


def is_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, X.is_company("applicant_name").alias("flag"))


def split_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last name of the owner cell as landed."""
    names = X.split_owner("owner")
    return _cells(
        spark, tables_dir, names["first_name"].alias("first_name"), names["last_name"].alias("last_name")
    )


def as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, *[X.as_text(c).alias(c) for c in ("permit_no", "area_name", "reference")])


def drop_empty_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row as a JSON record of its cells that are neither missing nor blank, under our column names."""
    return _cells(spark, tables_dir, X.drop_empty_fields().alias("record"))


def sparse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row as a JSON record of its non-null cells keyed by spreadsheet header."""
    return _cells(spark, tables_dir, X.sparse_record().alias("record"))


def picklist_defaults(spark: SparkSession, tables_dir: str, reference: str = DEFAULT_REFERENCE) -> DataFrame:
    rows = _cells(spark, tables_dir, "brand")
    return picklist_defaults_op(rows, reference)


def has_dwelling_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, dwelling_flag().alias("flag"))


def blank_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, blank_area_flag().alias("flag"))


def keyword_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir, keyword_flag().alias("flag"))


def qualify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """qualified = has dwelling info or a keyword fires; rejected rows are the complement."""
    return _cells(spark, tables_dir, qualified().alias("qualified"))


# Reference SQL (DuckDB) of the jobs above, over the distinct rows with null tokens applied.
_C = f"({sqltext.CLEAN_ROWS})"


def _over_rows(*exprs: str) -> str:
    return f"SELECT source_file, row_id, {', '.join(exprs)} FROM {_C}"


NULL_TOKENS_SQL = f"SELECT * FROM {_C}"
MATCH_KEY_SQL = _over_rows(f"{sqltext.match_key('area_name')} AS area_key")
CLEAN_VALUE_SQL = _over_rows(*[f"{sqltext.clean_value(c)} AS {c}" for c in ("email", "mobile", "brand")])
FIRST_NUMBER_SQL = _over_rows(
    f"{sqltext.first_number('dwelling_info')} AS dwelling", f"{sqltext.first_number('square_feet')} AS square_feet"
)
UNITS_AND_BATHROOMS_SQL = _over_rows(
    f"{sqltext.units('dwelling_info')} AS units",
    f"TRY_CAST({sqltext.units('dwelling_info')}::HUGEINT * 2 AS BIGINT) AS bathrooms",
)
SQUARE_FEET_SQL = _over_rows(
    f"CAST(TRY_CAST({sqltext.units('dwelling_info')}::HUGEINT * 1000 AS BIGINT) AS VARCHAR) AS square_feet"
)
VALID_EMAIL_SQL = _over_rows(
    f"CASE WHEN contains(email, '@') AND contains(email, '.') THEN {sqltext.strip('email')} ELSE '' END AS email"
)
CLEAN_PHONE_SQL = _over_rows("coalesce(regexp_replace(mobile, '[^0-9+]', '', 'g'), '') AS mobile")
HAS_DWELLING_INFO_SQL = _over_rows(f"NOT {sqltext.blank('dwelling_info')} AS flag")
BLANK_AREA_SQL = _over_rows(f"{sqltext.blank('area_name')} AS flag")
KEYWORD_MATCH_SQL = _over_rows(f"{sqltext.keyword_hit('nature')} AS flag")
QUALIFY_SQL = _over_rows(f"(NOT {sqltext.blank('dwelling_info')} OR {sqltext.keyword_hit('nature')}) AS qualified")
IS_COMPANY_SQL = _over_rows(f"{sqltext.company('applicant_name')} AS flag")
AS_TEXT_SQL = _over_rows(*[f"{sqltext.as_text(c)} AS {c}" for c in ("permit_no", "area_name", "reference")])
ARCHITECT_LINE_SQL = _over_rows(
    sqltext.strip("concat_ws(' ', architect_name, architect_address, architect_email)") + " AS line"
)
PERMIT_DATE_SQL = _over_rows(f"{sqltext.permit_date('permit_date')} AS permit_date")
APPLICATION_DATE_SQL = _over_rows(f"{sqltext.application_date('application_date')} AS application_date")
ISO_TIMESTAMP_SQL = _over_rows(f"{sqltext.iso_timestamp('creation_time')} AS creation_time")

_CONFORMED = ", ".join(
    f"CASE WHEN headers IS NULL OR list_contains(headers, {sqltext.q(HEADER_OF[c])}) THEN {c} "
    f"ELSE {sqltext.q(ABSENT_HEADER_DEFAULTS[c]) if c in ABSENT_HEADER_DEFAULTS else 'NULL'} END AS {c}"
    for c in BUSINESS_COLUMNS
)
CONFORM_COLUMNS_SQL = f"""
SELECT source_file, row_id, {_CONFORMED}
FROM (SELECT DISTINCT * FROM permits) LEFT JOIN (SELECT source_file, headers FROM workbooks) USING (source_file)
"""

PICKLIST_DEFAULTS_SQL = f"""
SELECT source_file, row_id, nullif({sqltext.clean_value('brand')}, '') AS Which_Brand_Looking_for,
       '-None-' AS Future_Projects, 'Digital Leads' AS Lead_Source, 'Digital Lead' AS Reference
FROM ({sqltext.CLEAN_ROWS})
"""
