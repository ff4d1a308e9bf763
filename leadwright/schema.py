"""Column names, spreadsheet headers and fixed business values of the permit layout."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Spreadsheet header -> our column name, in the permits table's column order.
HEADERS: dict[str, str] = {
    "Planning Permission No.": "permit_no",
    "Area Name": "area_name",
    "Dwelling Unit Info": "dwelling_info",
    "Nature of Development": "nature",
    "Applicant Name": "applicant_name",
    "Applicant Address": "applicant_address",
    "Site Address": "site_address",
    "Company_Name": "company_name",
    "Email ID": "email",
    "Mobile No.": "mobile",
    "Date of permit": "permit_date",
    "Date of Application": "application_date",
    "Creation_Time": "creation_time",
    "Architect Name": "architect_name",
    "Architect Address": "architect_address",
    "Architect Email": "architect_email",
    "Architect Mobile": "architect_mobile",
    "Reference": "reference",
    "Future_Projects": "future_projects",
    "Which_Brand_Looking_for": "brand",
    "How_Much_Square_Feet": "square_feet",
    "Sales Person": "owner",
}

BUSINESS_COLUMNS: list[str] = list(HEADERS.values())
HEADER_OF: dict[str, str] = {column: header for header, column in HEADERS.items()}
KEY_COLUMNS: list[str] = ["source_file", "row_id"]
PERMIT_COLUMNS: list[str] = KEY_COLUMNS + BUSINESS_COLUMNS

# Headers a workbook must carry to be imported, in reporting order.
REQUIRED_HEADERS: list[str] = ["Area Name", "Dwelling Unit Info", "Nature of Development"]

# Default for a column whose header the workbook lacks (others default to null).
ABSENT_HEADER_DEFAULTS: dict[str, str] = {"architect_mobile": "Not Provided"}

PERMITS_SCHEMA = StructType(
    [StructField("source_file", StringType(), False), StructField("row_id", LongType(), False)]
    + [StructField(c, StringType(), True) for c in BUSINESS_COLUMNS]
)

# Words a spreadsheet reader treats as a missing cell, exact and case-sensitive.
NULL_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Lower-cased words that clean_value treats as an empty lead field.
EMPTY_WORDS: list[str] = ["", "nan", "none", "null"]

# Development-description keywords that qualify a permit, matched as lower-case substrings.
QUALIFYING_KEYWORDS: list[str] = [
    "premium fsi", "units", "mall", "theatre building", "screens", "dwelling units",
    "dwellings", "school building", "hospital", "college", "inst", "kalyana mandapam",
    "auditorium", "service apartment", "service apartments",
]

# Upper-case substrings that mark an applicant name as a company.
COMPANY_MARKERS: list[str] = ["PVT", "LTD", "INC", "LLC", "CORP", "ENTERPRISES", "COMPANY", "CO."]

LEAD_SOURCE = "Digital Leads"
DEFAULT_REFERENCE = "Digital Lead"
FUTURE_PROJECTS_VALUE = "-None-"
FALLBACK_LAST_NAME = "Digital Lead"
FALLBACK_OWNER_NAME = ("Digital", "Lead")
MAX_FIRST_NAME = 40
OFFSET_SUFFIX = "+05:30"

PERMIT_TRIGGERS = ["approval", "workflow", "blueprint"]
LEAD_TRIGGERS = ["workflow"]
PERMIT_TARGET = "permit_records"
LEAD_TARGET = "leads"
BATCH_SIZE = 100

# Review workbook name prefix per outcome.
EXPORT_PREFIXES: dict[str, str] = {
    "qualified": "Matched_Records_",
    "rejected": "Unmatched_Records_",
    "unmatched": "Unmatched_Areas_",
}
