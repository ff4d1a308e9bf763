"""Outboxes of request bodies, delivery, and reading the CRM's answers back.

Bodies are built by grouping at most `size` records, so no group is unbounded. Answers
are parsed with from_json, and "latest per key" is a max over a struct, which aggregates
partially on the map side instead of sorting a hot key inside one task.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from leadwright.operators.layouts import LEAD_FIELDS, PERMIT_RECORD_FIELDS
from leadwright.schema import LEAD_TARGET, LEAD_TRIGGERS, PERMIT_TARGET, PERMIT_TRIGGERS
from leadwright.sources.files import line_log, read_lines

OUTBOX_KEY = ["source_file", "target", "batch_no"]
RESPONSE_KEY = OUTBOX_KEY + ["attempt"]

OUTBOX_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("target", StringType()),
        StructField("batch_no", LongType()),
        StructField("n_records", LongType()),
        StructField("row_ids", ArrayType(LongType())),
        StructField("body", StringType()),
    ]
)

RESPONSE_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("target", StringType(), False),
        StructField("batch_no", LongType(), False),
        StructField("attempt", IntegerType(), False),
        StructField("sent_at", TimestampType(), False),
        StructField("http_status", IntegerType(), True),
        StructField("response", StringType(), True),
    ]
)

# The answer body: 'details' is read as text so error payloads of any shape survive.
_ANSWER = StructType(
    [
        StructField(
            "data",
            ArrayType(
                StructType(
                    [
                        StructField("code", StringType()),
                        StructField("status", StringType()),
                        StructField("message", StringType()),
                        StructField("details", StringType()),
                    ]
                )
            ),
        )
    ]
)


def answer_items(response: Column | str) -> Column:
    """The top-level 'data' array of an answer, null when the text is not JSON or has none."""
    text = response if isinstance(response, Column) else F.col(response)
    # As the only element of an array, an answer can't have other text behind it.
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(_ANSWER))
    return F.when(F.size(whole) == 1, F.get(whole, F.lit(0))["data"])


def permit_outbox(rows: DataFrame) -> DataFrame:
    """One request body per (source_file, batch_no) of permit records, in delivery order.

    Expects source_file, row_id, seq, batch_no and the permit-record fields.
    """
    # Records are grouped as finished texts, which are cheaper to move and sort than their many fields.
    record = F.to_json(F.struct(*PERMIT_RECORD_FIELDS))
    items = rows.select("source_file", "batch_no", F.struct("seq", "row_id", record.alias("record")).alias("item"))
    grouped = items.groupBy("source_file", "batch_no").agg(F.array_sort(F.collect_list("item")).alias("_items"))
    triggers = json.dumps(PERMIT_TRIGGERS, separators=(",", ":"))
    return grouped.select(
        "source_file",
        F.lit(PERMIT_TARGET).alias("target"),
        "batch_no",
        F.size("_items").cast("bigint").alias("n_records"),
        F.transform("_items", lambda x: x["row_id"]).alias("row_ids"),
        F.concat(F.lit('{"data":['), F.array_join("_items.record", ","), F.lit(f'],"trigger":{triggers}}}')).alias("body"),
    )


def lead_outbox(rows: DataFrame) -> DataFrame:
    """One request body per lead; batch_no is the lead's delivery position in its file.

    Expects source_file, row_id, seq and the lead fields (nulls are omitted from JSON).
    """
    return rows.select(
        "source_file",
        F.lit(LEAD_TARGET).alias("target"),
        F.col("seq").alias("batch_no"),
        F.lit(1).cast("bigint").alias("n_records"),
        F.array(F.col("row_id")).alias("row_ids"),
        F.to_json(
            F.struct(
                F.array(F.struct(*LEAD_FIELDS)).alias("data"),
                F.array(*[F.lit(t) for t in LEAD_TRIGGERS]).alias("trigger"),
            )
        ).alias("body"),
    )


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Responses without exact replays; rows equal in the attempt key are copies."""
    return responses.dropDuplicates(RESPONSE_KEY)


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per item of each answer's 'data' array, with status, message and details.

    An answer that is not JSON or has no 'data' array gives one row with item fields null.
    """
    exploded = distinct_responses(responses).select(
        *RESPONSE_KEY, "http_status", F.posexplode_outer(answer_items("response")).alias("item_no", "item")
    )
    details = F.col("item.details")
    return exploded.select(
        *RESPONSE_KEY,
        "http_status",
        F.col("item_no").cast("int").alias("item_no"),
        F.when(F.col("item_no").isNotNull(), F.coalesce("item.status", F.lit("Unknown"))).alias("status"),
        F.col("item.code").alias("code"),
        F.when(F.col("item_no").isNotNull(), F.coalesce("item.message", F.lit("Unknown error"))).alias("message"),
        F.when(F.col("item_no").isNotNull(), F.coalesce(details, F.lit("No details"))).alias("details"),
        F.when(details.startswith("{"), F.get_json_object(details, "$.id")).alias("lead_id"),
        F.when(
            F.col("item_no").isNotNull(),
            F.coalesce(
                F.when(details.startswith("{"), F.get_json_object(details, "$.Created_By.name")), F.lit("Unknown")
            ),
        ).alias("created_by"),
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest attempt per (source_file, target, batch_no) and how many attempts were made.

    The highest attempt wins, then the latest sent_at, then the largest http_status.
    """
    d = distinct_responses(responses)
    best = F.max(F.struct("attempt", "sent_at", "http_status", "response"))
    return d.groupBy(*OUTBOX_KEY).agg(best.alias("_b"), F.count("*").alias("attempts")).select(
        *OUTBOX_KEY,
        F.col("_b.attempt").alias("attempt"),
        "attempts",
        F.col("_b.sent_at").alias("sent_at"),
        F.col("_b.http_status").alias("http_status"),
        F.col("_b.response").alias("response"),
        F.coalesce(F.col("_b.http_status") == 201, F.lit(False)).alias("accepted"),
    )


def delivery_tally(responses: DataFrame) -> DataFrame:
    """Per file: permit batches, items accepted and refused, and bodies that failed whole."""
    latest = latest_responses(responses.where(F.col("target") == PERMIT_TARGET))
    items = answer_items("response")
    ok = F.coalesce(F.col("http_status") == 201, F.lit(False))
    n_success = F.size(F.filter(items, lambda i: F.coalesce(i["status"] == "success", F.lit(False))))
    has_items = ok & items.isNotNull()
    return latest.groupBy("source_file").agg(
        F.count("*").alias("batches"),
        F.sum(F.when(has_items, n_success).otherwise(0)).cast("bigint").alias("succeeded"),
        F.sum(F.when(has_items, F.size(items) - n_success).otherwise(0)).cast("bigint").alias("failed_items"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("failed_batches"),
    )


def lead_tally(responses: DataFrame) -> DataFrame:
    """Per file: leads attempted, answered 201, and answered with a successful item."""
    latest = latest_responses(responses.where(F.col("target") == LEAD_TARGET))
    items = answer_items("response")
    success = F.coalesce(F.exists(items, lambda i: F.coalesce(i["status"] == "success", F.lit(False))), F.lit(False))
    return latest.groupBy("source_file").agg(
        F.count("*").alias("attempted"),
        F.count_if(F.coalesce(F.col("http_status") == 201, F.lit(False))).alias("created"),
        F.count_if(success).alias("item_success"),
    )


def redelivery_queue(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """Outbox bodies with no accepted (201) answer: 'never_sent' or 'failed', with attempts."""
    answered = distinct_responses(responses).groupBy(*OUTBOX_KEY).agg(
        F.count("*").alias("attempts"),
        F.max(F.coalesce(F.col("http_status") == 201, F.lit(False))).alias("_accepted"),
    )
    joined = outbox.select(*OUTBOX_KEY).join(answered, OUTBOX_KEY, "left")
    return joined.where(~F.coalesce("_accepted", F.lit(False))).select(
        *OUTBOX_KEY,
        F.when(F.col("attempts").isNull(), F.lit("never_sent")).otherwise(F.lit("failed")).alias("reason"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
    )


Sender = Callable[[str, str], tuple]


def pending_bodies(outbox: DataFrame, responses: DataFrame | None) -> DataFrame:
    """Outbox bodies not yet accepted, with the attempt number their next send gets."""
    if responses is None:
        return outbox.select(*OUTBOX_KEY, "body", F.lit(1).alias("attempt"))
    seen = distinct_responses(responses).groupBy(*OUTBOX_KEY).agg(
        F.max("attempt").alias("_last"),
        F.max(F.coalesce(F.col("http_status") == 201, F.lit(False))).alias("_accepted"),
    )
    return (
        outbox.join(seen, OUTBOX_KEY, "left")
        .where(~F.coalesce("_accepted", F.lit(False)))
        .select(*OUTBOX_KEY, "body", (F.coalesce("_last", F.lit(0)) + 1).cast("int").alias("attempt"))
    )


BODY_ROWS = ["source_file", "target", "batch_no", "row_ids"]


def open_bodies(outbox: DataFrame, numbered: DataFrame, responses: DataFrame) -> DataFrame:
    """The outbox without the records of rows that were accepted before, under lasting numbers.

    numbered (BODY_ROWS) tells which rows each body so far held, and responses how they were
    answered. Rules may have changed since, so that rows moved to other bodies: records are
    known by their row. A body with the rows of an earlier one keeps that number. Any other
    gets a new one, after all numbers that its file and target have had.
    """
    lane = ["source_file", "target"]
    accepted = responses.where("http_status = 201").select(*OUTBOX_KEY).distinct()
    done = numbered.join(accepted, OUTBOX_KEY).select(*lane, F.explode("row_ids").alias("row_id")).distinct()
    records = outbox.select(*OUTBOX_KEY, F.posexplode("row_ids").alias("at", "row_id"))
    left = records.join(done, [*lane, "row_id"], "left_anti").groupBy(*OUTBOX_KEY).agg(F.sort_array(F.collect_list("at")).alias("left"))
    # A record's text is taken over as it stands.
    parsed = F.from_json("body", "data array<string>, trigger array<string>")
    kept = F.transform("left", lambda at: F.get(parsed["data"], at))
    rest = F.concat(F.lit('{"data":['), F.array_join(kept, ","), F.lit('],"trigger":'), F.to_json(parsed["trigger"]), F.lit("}"))
    bodies = outbox.join(left, OUTBOX_KEY).select(
        *OUTBOX_KEY, F.size("left").cast("long").alias("n_records"),
        F.transform("left", lambda at: F.get("row_ids", at)).alias("row_ids"),
        F.when(F.size("left") == F.col("n_records"), F.col("body")).otherwise(rest).alias("body"),
    )
    known = numbered.groupBy(*lane, "row_ids").agg(F.max("batch_no").alias("_known"))
    last = numbered.groupBy(*lane).agg(F.max("batch_no").alias("_last"))
    number = F.coalesce("_known", F.col("_last") + 1 + F.col("batch_no"), "batch_no")
    return bodies.join(known, [*lane, "row_ids"], "left").join(last, lane, "left").select(
        *lane, number.alias("batch_no"), "n_records", "row_ids", "body"
    )


def send_bodies(
    pending: DataFrame, send: Sender, answers_dir: str, pause_s: float = 1.0, tasks: int | None = None
) -> DataFrame:
    """Send each pending body once and return one response row per send.

    Each task keeps one log under answers_dir and stores every answer in it before the next
    body goes out. A task that runs again reads the logs of its earlier runs and sends only
    the rest, so at most the body under way when a task died is sent twice.
    The permit bodies of one file go through one task with pause_s between them; a task
    takes its files in turns, so their pauses overlap. Lead bodies spread over all tasks.
    By default there are as many tasks as can run at once, as one that waited for its turn
    would begin its pauses only when others have ended theirs. An exception counts as a
    transport error and does not stop the other bodies.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_permit: dict[str, float] = {}
        lane = f"lane-{TaskContext.get().partitionId():06d}-"
        answered = {_body_key(row): row for row in map(json.loads, read_lines(answers_dir, lane))}
        with line_log(answers_dir, f"{lane}{uuid.uuid4().hex}.json") as store:
            for batch in batches:
                out = []
                for r in batch.to_pylist():
                    row = answered.get(_body_key(r))
                    if row is None:
                        permit = r["target"] == PERMIT_TARGET
                        if permit and r["source_file"] in last_permit:
                            time.sleep(max(0.0, last_permit[r["source_file"]] + pause_s - time.monotonic()))
                        row = _send_one(r, send)
                        store(json.dumps(row).encode())
                        if permit:
                            last_permit[r["source_file"]] = time.monotonic()
                    out.append({**row, "sent_at": dt.datetime.fromisoformat(row["sent_at"])})
                yield pa.RecordBatch.from_pylist(out, schema=_ARROW_RESPONSE)

    # A given number of partitions keeps adaptive execution from merging them into one task.
    tasks = tasks or pending.sparkSession.sparkContext.defaultParallelism
    part = F.when(F.col("target") != PERMIT_TARGET, F.col("batch_no"))
    spread = pending.repartition(tasks, "source_file", "target", part)
    return spread.sortWithinPartitions("batch_no", "source_file", "target").mapInArrow(run, RESPONSE_SCHEMA)


def _body_key(row: dict) -> tuple:
    return tuple(row[c] for c in RESPONSE_KEY)


def _send_one(body: dict, send: Sender) -> dict:
    """Send one body and give its response row, with the time as text."""
    try:
        status, text = send(body["target"], body["body"])
    except Exception as exc:  # a failed send is an answer, not a job failure
        status, text = None, f"transport error: {exc}"
    return {c: body[c] for c in RESPONSE_KEY} | {
        "sent_at": dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds"),
        "http_status": None if status is None else int(status),
        "response": None if text is None else str(text),
    }


_ARROW_RESPONSE = pa.schema(
    [
        ("source_file", pa.string()),
        ("target", pa.string()),
        ("batch_no", pa.int64()),
        ("attempt", pa.int32()),
        ("sent_at", pa.timestamp("us", tz="UTC")),
        ("http_status", pa.int32()),
        ("response", pa.string()),
    ]
)
