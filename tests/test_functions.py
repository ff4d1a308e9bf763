"""Edge cases of the cell functions on small rows built here (all values made up)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from leadwright import functions as X
from leadwright.operators.qualify import qualified


def one(spark, col, *values, schema="a string"):
    df = spark.createDataFrame([tuple(values)], schema)
    return df.select(col.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "dwelling,nature,expected",
    [("0", None, True), (None, "Small workshop", True), ("  ", "Single dwelling unit", False),
     ("nil", None, True), (None, "INSTALLATION of pumps", True), (None, None, False), (" ", "wall", False)],
)
def test_qualify(spark, dwelling, nature, expected):
    df = spark.createDataFrame([(dwelling, nature)], "dwelling_info string, nature string")
    assert df.select(qualified()).first()[0] is expected


@pytest.mark.parametrize(
    "area,key",
    [("T.Nagar", "tnagar"), ("T. Nagar", "t nagar"), ("Kundrathur - A", "kundrathur a"),
     ("Kundrathur-A", "kundrathura"), ("Adyar .", "adyar "), (None, ""), ("  Café  ", "café"),
     ("étoile", "etoile"), ("Zone  12\tB", "zone 12 b"), (" VEPATTI. ", "vepatti")],
)
def test_match_key(spark, area, key):
    assert one(spark, X.match_key("a"), area) == key


def test_strip_is_unicode_whitespace(spark):
    assert one(spark, X.strip("a"), " 　 x y\t ") == "x y"
    assert one(spark, X.strip("a"), "\x1cx\x1f") == "x"
    assert one(spark, X.strip("a"), "​x") == "​x"


@pytest.mark.parametrize("v", [" NULL ", "None", "nan", None, "NONE", "  "])
def test_clean_value_blanks(spark, v):
    assert one(spark, X.clean_value("a"), v) == ""


def test_clean_value_keeps_text(spark):
    assert one(spark, X.clean_value("a"), " N.A. ") == "N.A."


@pytest.mark.parametrize("v,expected", [("N/A", None), (" NA", " NA"), ("NONE", "NONE"), ("-", "-"), ("", None), ("  ", "  "), ("null", None)])
def test_null_tokens(spark, v, expected):
    assert one(spark, X.null_tokens("a"), v) == expected


@pytest.mark.parametrize(
    "v,expected",
    [("12 units in 2 blocks", "12"), ("1,200", "1"), ("2.5", "2"), ("007 units", "007"), ("tbd", "0"),
     (None, ""), ("१२ units", "0")],
)
def test_first_number(spark, v, expected):
    assert one(spark, X.first_number("a"), v) == expected


@pytest.mark.parametrize(
    "v,units,baths,sqft",
    [("12 units", 12, 24, "12000"), (None, 0, 0, "0"), ("none", 0, 0, "0"), ("tbd", 0, 0, "0"),
     ("99999999999999999999", None, None, None), ("9223372036854775807", 9223372036854775807, None, None)],
)
def test_units_bathrooms_square_feet(spark, v, units, baths, sqft):
    u = X.units("a")
    df = spark.createDataFrame([(v,)], "a string")
    row = df.select(u.alias("u"), X.bathrooms(u).alias("b"), X.square_feet(u).alias("s")).first()
    assert (row["u"], row["b"], row["s"]) == (units, baths, sqft)


@pytest.mark.parametrize("v,expected", [(" a@b.c ", "a@b.c"), (".@", ".@"), ("a@b", ""), (None, ""), ("A@B.COM", "A@B.COM")])
def test_valid_email(spark, v, expected):
    assert one(spark, X.valid_email("a"), v) == expected


@pytest.mark.parametrize(
    "v,expected", [("+00 (555) 010-2030", "+005550102030"), ("5550102030.0", "55501020300"), ("NONE", ""), (None, ""), ("1+2", "1+2")]
)
def test_clean_phone(spark, v, expected):
    assert one(spark, X.clean_phone("a"), v) == expected


@pytest.mark.parametrize(
    "v,expected",
    [("2024-1-5 1:2:3", "2024-01-05T01:02:03+05:30"), ("2024-1-5", "2024-01-05"), ("pending", "pending"),
     (" pending ", " pending "), ("2024-02-30", "2024-02-30"), ("2024-1-5 24:00:00", "2024-1-5 24:00:00"),
     (None, ""), ("2024-01-05 00:00:00", "2024-01-05T00:00:00+05:30"), (" 2024-1-5", " 2024-1-5")],
)
def test_iso_timestamp(spark, v, expected):
    assert one(spark, X.iso_timestamp("a"), v) == expected


@pytest.mark.parametrize(
    "v,expected",
    [("05-01-2024", "2024-01-05"), ("5-1-2024", "5-1-2024"), ("31-02-2024", "31-02-2024"), ("  ", None),
     (" 05-01-2024 ", "05-01-2024"), ("2024-01-05", "2024-01-05"), ("nan", None), (None, None)],
)
def test_permit_date(spark, v, expected):
    assert one(spark, X.permit_date("a"), v) == expected


@pytest.mark.parametrize(
    "v,expected", [("5/1/2024", "2024-01-05"), ("5/1/24", "5/1/24"), ("13/13/2024", "13/13/2024"), (" 5/1/2024", "5/1/2024")]
)
def test_application_date(spark, v, expected):
    assert one(spark, X.application_date("a"), v) == expected


def test_architect_line_keeps_every_substring(spark):
    df = spark.createDataFrame([("Fernando", None, None)], "n string, a string, e string")
    assert df.select(X.architect_line("n", "a", "e")).first()[0] == "Fernando"
    df = spark.createDataFrame([(" Studio 4", None, "s@x.com ")], "n string, a string, e string")
    assert df.select(X.architect_line("n", "a", "e")).first()[0] == "Studio 4 s@x.com"


@pytest.mark.parametrize(
    "applicant,owner,first,last",
    [("Asha", "Rep A", "Asha", "Digital Lead"), ("Asha  K  Rao", None, "Asha", "K Rao"),
     ("Lakeview Housing and Estates Private Ltd Chennai", "Rep A", "Rep", "A"),
     ("Lakeview Housing and Estates of the Northern Ring", "Rep A", "Lakeview Housing and Estates of the Nort", "Digital Lead"),
     (None, None, "Digital", "Lead"), ("   ", "Kesav", "Kesav", "Digital Lead"),
     ("Vincent Rao", "Rep A", "Vincent", "Rao")],
)
def test_split_applicant(spark, applicant, owner, first, last):
    df = spark.createDataFrame([(applicant, owner)], "a string, o string")
    row = df.select(X.split_applicant("a", "o").alias("s")).first()["s"]
    assert (row["first_name"], row["last_name"]) == (first, last)


@pytest.mark.parametrize(
    "owner,first,last",
    [(None, "Digital", "Lead"), (" ", "Digital", "Lead"), ("Kesav", "Kesav", "Digital Lead"),
     ("Tarun  Velkar  Rao", "Tarun", "Velkar Rao"), ("A" * 45 + " B", "A" * 40, "B")],
)
def test_split_owner(spark, owner, first, last):
    row = one(spark, X.split_owner("a"), owner)
    assert (row["first_name"], row["last_name"]) == (first, last)


@pytest.mark.parametrize("v,expected", [("Vincent", True), ("abc co. ltd", True), ("Asha", False), (None, False)])
def test_is_company(spark, v, expected):
    assert one(spark, X.is_company("a"), v) is expected


def test_pool_members(spark):
    row = one(spark, X.pool_members("a"), "A/ B /")
    assert (row["is_shared"], list(row["members"]), row["pool_key"], row["n_members"]) == (True, ["A", "B", ""], "A / B / ", 3)
    row = one(spark, X.pool_members("a"), " Kesav ")
    assert (row["is_shared"], row["pool_key"], row["n_members"]) == (False, " Kesav ", 1)


def test_drop_empty_fields_keeps_zero(spark):
    df = spark.createDataFrame([(None, "  ", "0")], "permit_no string, area_name string, dwelling_info string")
    rec = df.select(X.drop_empty_fields(["permit_no", "area_name", "dwelling_info"])).first()[0]
    assert json.loads(rec) == {"dwelling_info": "0"}
    empty = df.select(X.drop_empty_fields(["permit_no", "area_name"])).first()[0]
    assert empty == "{}"


def test_display_name(spark):
    ts = F.lit("2024-03-01 09:05:07").cast("timestamp")
    df = spark.createDataFrame([(" Asha ", "Co"), ("  ", " Co "), (None, None)], "a string, c string")
    got = [r[0] for r in df.select(X.display_name("a", "c", ts)).collect()]
    assert got == ["Asha", "Co", "Record_20240301090507"]
