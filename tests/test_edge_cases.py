"""Cells, days and answers at the edges of what the jobs accept. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadwright.functions.dates import application_date, iso_timestamp, permit_date, utc_day
from leadwright.operators.audits import alias_clusters
from leadwright.operators.delivery import parse_responses


def test_long_alias_chains_are_one_cluster(spark):
    # Each name has one letter more than the last, so only neighbours are linked.
    chain = ["abcdef" + "g" * i for i in range(40)]
    got = alias_clusters(spark.createDataFrame([(a,) for a in [*chain, "elsewhere", "Else where"]], "area string"))
    assert {(r.cluster, r.cluster_size) for r in got.collect()} == {("abcdef", 40), ("elsewhere", 2)}


def test_a_final_line_feed_is_not_part_of_a_date(spark):
    row = spark.createDataFrame([("2024-01-05\n", "05-01-2024\n", "5/1/2024\n")], "a string, b string, c string").select(
        iso_timestamp("a"), permit_date("b"), application_date("c")
    ).first()
    assert tuple(row) == ("2024-01-05\n", "05-01-2024", "5/1/2024")


def test_days_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        late = spark.range(1).select(utc_day(F.timestamp_seconds(F.lit(86_399))), utc_day(F.timestamp_seconds(F.lit(-1)))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(late) == (dt.date(1970, 1, 1), dt.date(1969, 12, 31))


def test_answers_with_null_items_or_text_behind(spark):
    now = dt.datetime(2024, 1, 1)
    answers = ['{"data":[null,{"status":"success"}]}', '{"data":[{"status":"success"}]} and more', "{}"]
    rows = [("f.xlsx", "leads", i, 1, now, 201, a) for i, a in enumerate(answers)]
    df = spark.createDataFrame(rows, "source_file string, target string, batch_no long, attempt int, sent_at timestamp, http_status int, response string")
    got = sorted((r.batch_no, r.item_no is None, r.status) for r in parse_responses(df).collect())
    assert got == [(0, False, "Unknown"), (0, False, "success"), (1, True, None), (2, True, None)]
