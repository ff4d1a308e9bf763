"""Import runs that follow one another with other rules. Clients, rows and answers are made up."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from leadwright.operators import delivery as D
from leadwright.schema import BUSINESS_COLUMNS, REQUIRED_HEADERS

FILES = {"a.xlsx": 230, "b.xlsx": 3}


def _write_tables(spark, folder, territories):
    blank = {c: F.lit(None).cast("string").alias(c) for c in BUSINESS_COLUMNS}
    rows = [(f, i, str(i), "Adyar" if i % 3 else "Guindy", "2") for f, n in FILES.items() for i in range(1, n + 1)]
    permits = spark.createDataFrame(rows, "source_file string, row_id long, permit_no string, area_name string, dwelling_info string")
    permits.select("source_file", "row_id", *[c if c in permits.columns else blank[c] for c in BUSINESS_COLUMNS]).write.parquet(
        f"{folder}/permits.parquet"
    )
    books = [(f, None, [*REQUIRED_HEADERS, "Planning Permission No."]) for f in FILES]
    spark.createDataFrame(books, "source_file string, sheet_name string, headers array<string>").withColumn(
        "arrived_at", F.timestamp_seconds(F.lit(0))
    ).write.parquet(f"{folder}/workbooks.parquet")
    spark.createDataFrame([("Ana", "1"), ("Bo", "2")], "owner string, owner_id string").write.parquet(f"{folder}/owners.parquet")
    spark.createDataFrame([], D.RESPONSE_SCHEMA).write.parquet(f"{folder}/responses.parquet")
    _write_rules(spark, folder, territories)


def _write_rules(spark, folder, territories):
    rules = [(i, area, pool) for i, (area, pool) in enumerate(territories.items())]
    spark.createDataFrame(rules, "rule_order long, area string, pool string").write.mode("overwrite").parquet(f"{folder}/territories.parquet")


def _client(log, refuse=lambda target, numbers: False):
    def send(target, body):
        numbers = [r.get("Plan_Permission") or r.get("Planning_Permission_No") for r in json.loads(body)["data"]]
        status = 500 if refuse(target, numbers) else 201
        with open(log, "a") as out:
            out.write(json.dumps([target, status, numbers]) + "\n")
        return status, "{}"

    return send


def _accepted(log, target):
    return sorted(int(n) for t, status, numbers in map(json.loads, open(log)) if t == target and status == 201 for n in numbers)


def test_rest_of_a_body_keeps_its_records_as_they_were(spark):
    record = '{"Name":"é \\"x\\"","No":2}'
    body = f'{{"data":[{{"Name":"a"}},{record},{{}}],"trigger":["workflow"]}}'
    outbox = spark.createDataFrame([("f", "permit_records", 0, 3, [7, 8, 9], body)], D.OUTBOX_SCHEMA)
    earlier = spark.createDataFrame([("f", "permit_records", 4, [9, 7]), ("f", "permit_records", 5, [8])], ", ".join(
        ["source_file string", "target string", "batch_no long", "row_ids array<long>"]))
    answers = spark.createDataFrame([("f", "permit_records", 4, 201), ("f", "permit_records", 5, 500)],
                                    "source_file string, target string, batch_no long, http_status int")
    (rest,) = D.open_bodies(outbox, earlier, answers).collect()
    assert tuple(rest) == ("f", "permit_records", 5, 1, [8], f'{{"data":[{record}],"trigger":["workflow"]}}')
