"""Workbook round trips, written splits, and delivery against an in-test fake sender.

All rows and answers here are made up for the tests; nothing is sent anywhere.
"""

from __future__ import annotations

import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from support import data_dir
from leadwright.operators import delivery as D
from leadwright.plans import delivery
from leadwright.schema import BUSINESS_COLUMNS
from leadwright.sources.tables import distinct_rows


def _made_up_sender(log):
    def send(target, body):
        log.append((target, time.monotonic()))
        items = json.loads(body)["data"]
        if target == "leads" and "Kesav" in body:
            raise ConnectionError("made-up transport failure")
        answer = [{"code": "SUCCESS", "status": "success", "details": {"id": str(i)}} for i, _ in enumerate(items)]
        return 201, json.dumps({"data": answer})

    return send


def test_pause_between_permit_bodies_of_a_file(spark):
    bodies = [("f", "permit_records", i, json.dumps({"data": [{}]})) for i in range(4)]
    pending = spark.createDataFrame(bodies, "source_file string, target string, batch_no long, body string").withColumn(
        "attempt", F.lit(1)
    )
    sent = D.send_bodies(pending, _made_up_sender([]), tempfile.mkdtemp(prefix="answers-"), pause_s=0.3).collect()
    times = sorted(r["sent_at"].timestamp() for r in sent)
    assert len(times) == 4 and all(b - a >= 0.29 for a, b in zip(times, times[1:]))
    assert all(r["http_status"] == 201 for r in sent)


def test_pauses_of_different_files_overlap(spark):
    bodies = [(f"f{f}", "permit_records", i, json.dumps({"data": [{}]})) for f in range(8) for i in range(4)]
    pending = spark.createDataFrame(bodies, "source_file string, target string, batch_no long, body string")
    answers = tempfile.mkdtemp(prefix="answers-")
    sent = D.send_bodies(pending.withColumn("attempt", F.lit(1)), _made_up_sender([]), answers, pause_s=0.5, tasks=2).collect()
    times = sorted(r["sent_at"] for r in sent)
    assert len(times) == 32 and (times[-1] - times[0]).total_seconds() < 4


def test_no_body_waits_for_a_free_task(spark, tmp_path):
    outbox = spark.createDataFrame([("f", "leads", 0, 1, [1], "{}")], D.OUTBOX_SCHEMA)
    sent = D.send_bodies(D.pending_bodies(outbox, None), lambda target, body: (201, "{}"), str(tmp_path), 0)
    assert sent.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_permit_records_carry_only_their_cells(spark):
    plan = delivery.permit_records(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "applicant_name" in plan and "architect_mobile" not in plan


def test_replayed_rows_do_not_hide_a_repeated_workbook(spark):
    from leadwright.operators import audits

    # Made-up rows; one of a.xlsx landed twice.
    rows = spark.createDataFrame([("a.xlsx", 1), ("a.xlsx", 1), ("b.xlsx", 1), ("c.xlsx", 2)], "source_file string, row_id long")
    rows = rows.withColumns({c: F.lit("x") for c in BUSINESS_COLUMNS})
    books = spark.createDataFrame([("a.xlsx", 2), ("b.xlsx", 1), ("c.xlsx", 3)], "source_file string, arrived_at int")
    books = books.withColumn("arrived_at", F.timestamp_seconds("arrived_at"))
    assert [tuple(r) for r in audits.repeat_workbooks(rows, books).collect()] == [("a.xlsx", "b.xlsx", 1)]


def _plan(df) -> list[str]:
    return [line.strip(" :+-*0123456789()") for line in df._jdf.queryExecution().executedPlan().toString().splitlines()]


def test_replays_are_removed_without_sorting_what_a_task_reads(spark):
    rows = spark.createDataFrame([("a.xlsx", 1, "x"), ("a.xlsx", 1, "x"), ("a.xlsx", 2, "y")], "source_file string, row_id long, record string")
    distinct = distinct_rows(rows)
    plan = _plan(distinct)
    shuffle = next(i for i, step in enumerate(plan) if step.startswith("Exchange"))
    assert not [step for step in plan[shuffle:] if step.startswith(("Sort", "HashAggregate", "ObjectHashAggregate"))]
    assert sorted(map(tuple, distinct.collect())) == [("a.xlsx", 1, "x"), ("a.xlsx", 2, "y")]
