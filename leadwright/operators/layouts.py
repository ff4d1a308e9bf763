"""The two CRM layouts a delivered permit row is shaped into, and the picklist defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadwright.functions.contacts import (
    applicant_names_trimmed,
    architect_line,
    clean_phone,
    display_name_trimmed,
    owner_names_trimmed,
    valid_email,
)
from leadwright.functions.dates import application_date, iso_timestamp, permit_date
from leadwright.functions.numbers import bathrooms, first_number, square_feet, units
from leadwright.functions.text import as_text, blank_to_null, clean_value, split_words, strip
from leadwright.schema import DEFAULT_REFERENCE, FUTURE_PROJECTS_VALUE, LEAD_SOURCE

PERMIT_RECORD_FIELDS = [
    "Lead_Owner", "Email", "Mobile_Number", "Date_of_Permit", "Lead_Name", "Nature_of_Developments",
    "Dwelling_Unit_Info", "Reference", "Company_Name", "Architect", "Plan_Permission",
    "Applicant_Address", "Future_Project", "Creation_Time", "Which_Brand_Looking_for",
    "How_Much_Square_Feet", "Area_Name", "Site_Address", "No_of_bathrooms", "Name", "Lead_Source",
]

LEAD_FIELDS = [
    "Planning_Permission_No", "Email", "Phone", "Company", "First_Name", "Last_Name",
    "Nature_of_Development", "Area_Name", "Site_Address", "Reference", "Architect_Name",
    "Architect_Phone", "Lead_Source", "How_Much_Square_Feet", "Billing_Area", "Owner",
    "No_of_Units", "No_of_Bathrooms", "Which_Brand_Looking_for", "Future_Projects",
    "Date_of_Permit", "Date_of_Application",
]

# The permit columns that each layout is made from, besides the balanced owner.
PERMIT_RECORD_CELLS = (
    "permit_no", "area_name", "dwelling_info", "nature", "applicant_name", "applicant_address", "site_address",
    "company_name", "email", "mobile", "permit_date", "creation_time", "architect_name", "reference",
    "future_projects", "brand", "square_feet",
)
LEAD_CELLS = (
    "permit_no", "area_name", "dwelling_info", "nature", "applicant_name", "applicant_address", "site_address",
    "company_name", "email", "mobile", "permit_date", "application_date", "architect_name", "architect_address",
    "architect_email", "architect_mobile", "brand",
)

# The permit columns that the outboxes of both layouts are made from.
OUTBOX_CELLS = tuple(dict.fromkeys(PERMIT_RECORD_CELLS + LEAD_CELLS))

LAYOUT_PARTS = ["_units", "_sa", "_so", "_sc", "_wa", "_wo", "_on", "_names"]


def with_layout_parts(rows: DataFrame) -> DataFrame:
    """Add the parts both layouts reuse, each computed once per row.

    Units, trimmed applicant, owner and company, their words and the split names are
    staged as columns; the optimizer keeps a staged regex from being repeated in every
    field that reads it.
    """
    staged = rows.withColumns(
        {
            "_units": units("dwelling_info"),
            "_sa": strip("applicant_name"),
            "_so": strip("owner"),
            "_sc": strip("company_name"),
        }
    )
    staged = staged.withColumns({"_wa": split_words("_sa"), "_wo": split_words("_so")})
    staged = staged.withColumn("_on", owner_names_trimmed(F.col("_so"), F.col("_wo")))
    return staged.withColumn("_names", applicant_names_trimmed(F.col("_sa"), F.col("_wa"), F.col("_on")))


def permit_record_columns(run_ts: Column) -> list[Column]:
    """The 21 permit-record fields; every field is text and missing values are ''.

    Expects with_layout_parts over the permit columns after null_tokens plus owner and
    owner_id.
    """
    n_units = F.col("_units")
    return [
        F.coalesce(F.col("owner_id"), F.col("_so"), F.lit("")).alias("Lead_Owner"),
        F.coalesce(valid_email("email"), F.lit("")).alias("Email"),
        clean_phone("mobile").alias("Mobile_Number"),
        as_text("permit_date").alias("Date_of_Permit"),
        F.coalesce(F.col("_sa"), F.lit("")).alias("Lead_Name"),
        as_text("nature").alias("Nature_of_Developments"),
        first_number("dwelling_info").alias("Dwelling_Unit_Info"),
        as_text("reference").alias("Reference"),
        F.coalesce(F.col("_sc"), F.lit("")).alias("Company_Name"),
        as_text("architect_name").alias("Architect"),
        as_text("permit_no").alias("Plan_Permission"),
        as_text("applicant_address").alias("Applicant_Address"),
        as_text("future_projects").alias("Future_Project"),
        iso_timestamp("creation_time").alias("Creation_Time"),
        as_text("brand").alias("Which_Brand_Looking_for"),
        first_number("square_feet").alias("How_Much_Square_Feet"),
        as_text("area_name").alias("Area_Name"),
        as_text("site_address").alias("Site_Address"),
        F.coalesce(bathrooms(n_units).cast("string"), F.lit("")).alias("No_of_bathrooms"),
        display_name_trimmed(F.col("_sa"), F.col("_sc"), run_ts).alias("Name"),
        F.lit(LEAD_SOURCE).alias("Lead_Source"),
    ]


def permit_records(rows: DataFrame, run_ts: Column) -> DataFrame:
    """Shape routed rows into the permit-record layout, keyed by source_file and row_id."""
    return with_layout_parts(rows).select("source_file", "row_id", *permit_record_columns(run_ts))


def lead_columns(reference: str = DEFAULT_REFERENCE) -> list[Column]:
    """The 22 lead fields with empty text as null, so serialisation omits them.

    Expects with_layout_parts over the permit columns after conform_columns and
    null_tokens plus owner and owner_id. Numeric fields are BIGINT and 0 is kept.
    """
    n_units = F.col("_units")
    names = F.col("_names")
    text = {
        "Planning_Permission_No": clean_value("permit_no"),
        "Email": clean_value("email"),
        "Phone": clean_value("mobile"),
        "Company": F.col("applicant_name"),
        "First_Name": names["first_name"],
        "Last_Name": names["last_name"],
        "Nature_of_Development": clean_value("nature"),
        "Area_Name": clean_value("area_name"),
        "Site_Address": clean_value("site_address"),
        "Reference": F.lit(reference),
        "Architect_Name": architect_line("architect_name", "architect_address", "architect_email"),
        "Architect_Phone": F.col("architect_mobile"),
        "Lead_Source": F.lit(LEAD_SOURCE),
        "How_Much_Square_Feet": square_feet(n_units),
        "Billing_Area": clean_value("applicant_address"),
        "Owner": F.col("owner_id"),
        "Which_Brand_Looking_for": clean_value("brand"),
        "Future_Projects": F.lit(FUTURE_PROJECTS_VALUE),
        "Date_of_Permit": permit_date("permit_date"),
        "Date_of_Application": application_date("application_date"),
    }
    numbers = {"No_of_Units": n_units, "No_of_Bathrooms": bathrooms(n_units)}
    # These are trimmed already, so a blank one is empty.
    trimmed = {
        "Planning_Permission_No", "Email", "Phone", "Nature_of_Development", "Area_Name", "Site_Address", "Architect_Name",
        "Billing_Area", "Which_Brand_Looking_for",
    }
    out = []
    for name in LEAD_FIELDS:
        if name in numbers:
            out.append(numbers[name].alias(name))
        elif name in trimmed:
            out.append(F.nullif(text[name], F.lit("")).alias(name))
        else:
            out.append(blank_to_null(text[name]).alias(name))
    return out


def leads(rows: DataFrame, reference: str = DEFAULT_REFERENCE) -> DataFrame:
    """Shape routed rows into the lead layout, keyed by source_file and row_id."""
    return with_layout_parts(rows).select("source_file", "row_id", *lead_columns(reference))


def picklist_defaults(rows: DataFrame, reference: str = DEFAULT_REFERENCE) -> DataFrame:
    """Brand kept when it is real text, fixed source, future-project and reference values."""
    brand = clean_value("brand")
    return rows.select(
        "source_file",
        "row_id",
        F.when(brand != "", brand).alias("Which_Brand_Looking_for"),
        F.lit(FUTURE_PROJECTS_VALUE).alias("Future_Projects"),
        F.lit(LEAD_SOURCE).alias("Lead_Source"),
        F.lit(reference).alias("Reference"),
    )
