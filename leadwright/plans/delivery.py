"""Jobs that shape delivered rows, build outboxes and read the CRM's answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.functions.text import strip
from leadwright.operators import delivery as D
from leadwright.operators.layouts import LEAD_CELLS, PERMIT_RECORD_CELLS, lead_columns, permit_record_columns, with_layout_parts
from leadwright.operators.routing import number_batches
from leadwright.operators.snapshots import latest_versions
from leadwright.plans import sqltext
from leadwright.plans.run import ImportRun
from leadwright.schema import BATCH_SIZE, DEFAULT_REFERENCE, EXPORT_PREFIXES, LEAD_TARGET
from leadwright.sources.tables import Tables, distinct_rows
from leadwright.sources.tables import validate_input as validate_op


def validate_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed workbook with the required headers it lacks and a message."""
    return validate_op(Tables(spark, tables_dir).workbooks())


def export_name(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Review workbook name per file and outcome: prefix, run time, '.xlsx'."""
    t = Tables(spark, tables_dir)
    ts = ImportRun(t, run_ts=run_ts).run_ts_col
    kinds = F.array(*[F.struct(F.lit(k).alias("outcome"), F.lit(p).alias("prefix")) for k, p in EXPORT_PREFIXES.items()])
    return t.workbooks().select("source_file", F.explode(kinds).alias("_k")).select(
        "source_file",
        F.col("_k.outcome").alias("outcome"),
        F.concat(F.col("_k.prefix"), F.date_format(ts, "yyyyMMdd_HHmmss"), F.lit(".xlsx")).alias("file_name"),
    )


def delivered_run(
    spark: SparkSession, tables_dir: str, run_ts=None, reference: str = DEFAULT_REFERENCE, carry: tuple[str, ...] | None = None
) -> ImportRun:
    """The run whose matched rows of valid files are delivered."""
    return ImportRun(Tables(spark, tables_dir), valid_only=True, conform=True, run_ts=run_ts, reference=reference, carry=carry)


def permit_records(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The 21-field permit record of every matched row of a valid file."""
    run = delivered_run(spark, tables_dir, run_ts, carry=PERMIT_RECORD_CELLS)
    return with_layout_parts(run.matched).select("source_file", "row_id", *permit_record_columns(run.run_ts_col))


def leads(spark: SparkSession, tables_dir: str, reference: str = DEFAULT_REFERENCE) -> DataFrame:
    """The 22-field lead of every matched row of a valid file, empty fields as null."""
    run = delivered_run(spark, tables_dir, reference=reference, carry=LEAD_CELLS)
    return with_layout_parts(run.matched).select("source_file", "row_id", *lead_columns(reference))


def permit_outbox_of(run: ImportRun) -> DataFrame:
    rows = number_batches(with_layout_parts(run.matched), run.size).select(
        "source_file", "row_id", "seq", "batch_no", *permit_record_columns(run.run_ts_col)
    )
    return D.permit_outbox(rows)


def lead_outbox_of(run: ImportRun) -> DataFrame:
    rows = with_layout_parts(run.matched).select("source_file", "row_id", "seq", *lead_columns(run.reference))
    return D.lead_outbox(rows)


def permit_outbox(spark: SparkSession, tables_dir: str, size: int = BATCH_SIZE, run_ts=None) -> DataFrame:
    """Request bodies of at most `size` permit records per file, in delivery order."""
    run = delivered_run(spark, tables_dir, run_ts, carry=PERMIT_RECORD_CELLS)
    run.size = size
    return permit_outbox_of(run)


def lead_outbox(spark: SparkSession, tables_dir: str, reference: str = DEFAULT_REFERENCE) -> DataFrame:
    """One lead request body per matched row, numbered in delivery order."""
    return lead_outbox_of(delivered_run(spark, tables_dir, reference=reference, carry=LEAD_CELLS))


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.parse_responses(Tables(spark, tables_dir).responses())


def latest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_responses(Tables(spark, tables_dir).responses())


def delivery_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.delivery_tally(Tables(spark, tables_dir).responses())


def lead_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.lead_tally(Tables(spark, tables_dir).responses())


def failed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused items, and whole bodies that failed, from the latest attempt of each body."""
    responses = Tables(spark, tables_dir).responses()
    latest = D.latest_responses(responses).select(*D.RESPONSE_KEY)
    items = D.parse_responses(responses).join(latest, D.RESPONSE_KEY, "left_semi")
    refused = items.where(F.col("item_no").isNotNull() & (F.col("status") != "success")).select(
        *D.OUTBOX_KEY, "item_no", "http_status", "code", "message"
    )
    failed = (
        D.latest_responses(responses)
        .where(~F.coalesce(F.col("http_status") == 201, F.lit(False)))
        .select(
            *D.OUTBOX_KEY,
            F.lit(None).cast("int").alias("item_no"),
            "http_status",
            F.lit(None).cast("string").alias("code"),
            F.substring("response", 1, 200).alias("message"),
        )
    )
    return refused.unionByName(failed)


def redelivery_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox bodies that still need sending: never sent, or never accepted."""
    run = delivered_run(spark, tables_dir)
    outbox = permit_outbox_of(run).select(*D.OUTBOX_KEY).unionByName(lead_outbox_of(run).select(*D.OUTBOX_KEY))
    return D.redelivery_queue(outbox, run.tables.responses())


def _file_counts(run: ImportRun) -> DataFrame:
    """Per file: distinct rows, qualified rows and matched rows (all files)."""
    rows = distinct_rows(run.rows.select("source_file", "row_id")).groupBy("source_file").agg(F.count("*").alias("rows"))
    routed = run.balanced.groupBy("source_file").agg(
        F.count("*").alias("qualified"), F.count_if(F.col("pool").isNotNull()).alias("matched")
    )
    return rows.join(routed, "source_file", "left")


def run_status_of(t: Tables, responses: DataFrame) -> DataFrame:
    """Final status per workbook from the run's answers; see run_status."""
    run = ImportRun(t, valid_only=False, carry=())
    counts = _file_counts(run).select("source_file", "matched")
    tally = D.delivery_tally(responses).select("source_file", "succeeded")
    v = validate_op(t.workbooks())
    j = v.join(counts, "source_file", "left").join(tally, "source_file", "left")
    failure = F.coalesce(
        F.col("message"),
        F.when(F.coalesce("matched", F.lit(0)) == 0, F.lit("no records")),
        F.when(F.coalesce("succeeded", F.lit(0)) == 0, F.lit("permit records not accepted")),
    )
    ok = failure.isNull()
    return j.select(
        "source_file",
        ok.alias("status"),
        F.when(ok, F.lit(200)).otherwise(F.lit(400)).cast("int").alias("status_code"),
        F.coalesce(failure, F.lit("success")).alias("message"),
    )


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final status per workbook: 200 'success', or 400 with the first reason that holds.

    Reasons, in order: missing required headers; no matched row; no accepted permit
    record. One accepted permit record is enough; lead outcomes never change the status.
    """
    t = Tables(spark, tables_dir)
    return run_status_of(t, t.responses())


def lead_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook: rows landed, qualified, matched, records accepted and leads created."""
    t = Tables(spark, tables_dir)
    run = ImportRun(t, valid_only=False, carry=())
    counts = _file_counts(run)
    tally = D.delivery_tally(t.responses()).select("source_file", "succeeded")
    leads_ok = D.lead_tally(t.responses()).select("source_file", "item_success")
    j = (
        t.workbooks()
        .select("source_file")
        .join(counts, "source_file", "left")
        .join(tally, "source_file", "left")
        .join(leads_ok, "source_file", "left")
    )
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        "source_file", z("rows").alias("rows"), z("qualified").alias("qualified"), z("matched").alias("matched"),
        z("succeeded").alias("records_ok"), z("item_success").alias("leads_created"),
    )


def latest_lead_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's current version in the CRM export, and how many versions it has."""
    return latest_versions(Tables(spark, tables_dir).lead_snapshot())


def _created_leads(responses: DataFrame) -> DataFrame:
    """Lead ids the CRM reported created: one row per id from its latest answer.

    Of answers sent at the same time, that of the first file and body counts.
    """
    d = D.distinct_responses(responses).where((F.col("target") == LEAD_TARGET) & (F.col("http_status") == 201))
    items = d.select(
        "source_file", "batch_no", "sent_at", F.posexplode(D.answer_items("response")).alias("item_no", "item")
    ).where(F.col("item.status") == "success")
    ids = items.select(
        "source_file",
        "batch_no",
        "sent_at",
        F.when(F.col("item.details").startswith("{"), F.get_json_object("item.details", "$.id")).alias("lead_id"),
        F.coalesce(
            F.when(
                F.col("item.details").startswith("{"), F.get_json_object("item.details", "$.Created_By.name")
            ),
            F.lit("Unknown"),
        ).alias("created_by"),
    ).where(F.col("lead_id").isNotNull())
    newest_first = F.struct((-F.unix_micros("sent_at")).alias("_age"), "source_file", "batch_no", "created_by")
    latest = ids.groupBy("lead_id").agg(F.min(newest_first).alias("_x"))
    return latest.select(
        "lead_id",
        F.col("_x.source_file").alias("source_file"),
        F.col("_x.batch_no").alias("batch_no"),
        F.col("_x.created_by").alias("created_by"),
    )


def reconcile_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead the CRM reported created, matched to its latest exported version."""
    t = Tables(spark, tables_dir)
    created = _created_leads(t.responses())
    snap = latest_versions(t.lead_snapshot(), with_versions=False).select(
        F.col("id").alias("lead_id"), "owner_name", "First_Name", "Last_Name", F.lit(True).alias("_found")
    )
    j = created.join(snap, "lead_id", "left")
    return j.select(
        "lead_id",
        "source_file",
        "created_by",
        F.coalesce("_found", F.lit(False)).alias("found"),
        "owner_name",
        F.col("First_Name").alias("first_name"),
        F.col("Last_Name").alias("last_name"),
    )


def owner_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created leads whose CRM owner now differs from the owner routing assigned."""
    t = Tables(spark, tables_dir)
    created = _created_leads(t.responses())
    assigned = ImportRun(t, valid_only=True, carry=()).balanced.where(F.col("pool").isNotNull()).select(
        "source_file", F.col("seq").alias("batch_no"), "row_id", F.col("owner").alias("assigned_owner")
    )
    snap = latest_versions(t.lead_snapshot(), with_versions=False).select(
        F.col("id").alias("lead_id"), F.col("owner_name").alias("crm_owner")
    )
    j = created.join(assigned, ["source_file", "batch_no"]).join(snap, "lead_id")
    differs = F.coalesce(strip("crm_owner") != strip("assigned_owner"), F.lit(True))
    return j.where(differs).select("lead_id", "source_file", "row_id", "assigned_owner", "crm_owner")


# Reference SQL (DuckDB) of the jobs above.
VALIDATE_INPUT_SQL = """
SELECT source_file, len(missing) = 0 AS ok, missing,
       CASE WHEN len(missing) > 0 THEN 'Missing required column: ' || array_to_string(missing, ', ') END AS message
FROM (SELECT source_file,
             list_filter(['Area Name', 'Dwelling Unit Info', 'Nature of Development'],
                         lambda h: NOT list_contains(headers, h)) AS missing
      FROM workbooks)
"""

_DISTINCT_RESPONSES = "SELECT DISTINCT * FROM responses"

LATEST_RESPONSES_SQL = f"""
WITH d AS ({_DISTINCT_RESPONSES}),
r AS (SELECT d.*, row_number() OVER (PARTITION BY source_file, target, batch_no
                                     ORDER BY attempt DESC, sent_at DESC, http_status DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY source_file, target, batch_no) AS attempts
      FROM d)
SELECT source_file, target, batch_no, attempt, attempts, sent_at, http_status, response,
       coalesce(http_status = 201, false) AS accepted
FROM r WHERE rn = 1
"""

_LATEST_OF = f"""
SELECT * FROM (
  SELECT d.*, row_number() OVER (PARTITION BY source_file, target, batch_no ORDER BY attempt DESC) AS rn
  FROM ({_DISTINCT_RESPONSES}) d) WHERE rn = 1
"""

_ITEMS = "json_extract(CASE WHEN json_valid(response) THEN response END, '$.data')"

DELIVERY_TALLY_SQL = f"""
WITH l AS (SELECT *, CASE WHEN json_type({_ITEMS}) = 'ARRAY' THEN {_ITEMS} END AS items
           FROM ({_LATEST_OF}) WHERE target = 'permit_records'),
c AS (SELECT source_file, http_status, items,
             (SELECT count(*) FROM unnest(CAST(items AS JSON[])) AS u(x) WHERE x->>'status' = 'success') AS ok_items,
             json_array_length(items) AS all_items
      FROM l)
SELECT source_file, count(*) AS batches,
       CAST(sum(CASE WHEN http_status = 201 AND items IS NOT NULL THEN ok_items ELSE 0 END) AS BIGINT) AS succeeded,
       CAST(sum(CASE WHEN http_status = 201 AND items IS NOT NULL THEN all_items - ok_items ELSE 0 END) AS BIGINT)
         AS failed_items,
       CAST(sum(CASE WHEN http_status = 201 THEN 0 ELSE 1 END) AS BIGINT) AS failed_batches
FROM c GROUP BY source_file
"""

LEAD_TALLY_SQL = f"""
WITH l AS (SELECT *, CASE WHEN json_type({_ITEMS}) = 'ARRAY' THEN {_ITEMS} END AS items
           FROM ({_LATEST_OF}) WHERE target = 'leads')
SELECT source_file, count(*) AS attempted,
       count(*) FILTER (WHERE http_status = 201) AS created,
       count(*) FILTER (WHERE coalesce((SELECT count(*) FROM unnest(CAST(items AS JSON[])) AS u(x)
                                         WHERE x->>'status' = 'success') > 0, false)) AS item_success
FROM l GROUP BY source_file
"""

_BAL_VALID = sqltext.balanced(valid_only=True)

REDELIVERY_QUEUE_SQL = f"""
WITH b AS (SELECT source_file, seq FROM ({_BAL_VALID}) WHERE pool IS NOT NULL),
o AS (SELECT DISTINCT source_file, 'permit_records' AS target, seq // 100 AS batch_no FROM b
      UNION ALL SELECT source_file, 'leads', seq FROM b),
r AS (SELECT source_file, target, batch_no, count(DISTINCT attempt) AS attempts,
             bool_or(coalesce(http_status = 201, false)) AS accepted
      FROM responses GROUP BY ALL)
SELECT o.source_file, o.target, o.batch_no,
       CASE WHEN r.attempts IS NULL THEN 'never_sent' ELSE 'failed' END AS reason,
       coalesce(r.attempts, 0) AS attempts
FROM o LEFT JOIN r USING (source_file, target, batch_no)
WHERE NOT coalesce(r.accepted, false)
"""

LATEST_LEAD_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT id, First_Name, Last_Name, Owner.name AS owner_name, Owner.id AS owner_id, Modified_Time
           FROM lead_snapshot),
r AS (SELECT d.*, row_number() OVER (PARTITION BY id ORDER BY Modified_Time DESC, owner_name ASC NULLS LAST,
                                     First_Name ASC NULLS LAST, Last_Name ASC NULLS LAST, owner_id ASC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY id) AS versions
      FROM d)
SELECT id, First_Name, Last_Name, owner_name, owner_id, Modified_Time, versions FROM r WHERE rn = 1
"""

_BAL_ALL = sqltext.balanced(valid_only=False)

RUN_STATUS_SQL = f"""
WITH m AS (SELECT source_file, count(*) FILTER (WHERE pool IS NOT NULL) AS matched FROM ({_BAL_ALL}) GROUP BY 1),
t AS ({DELIVERY_TALLY_SQL}),
v AS ({VALIDATE_INPUT_SQL}),
j AS (SELECT v.source_file,
             list_filter([v.message,
                          CASE WHEN coalesce(m.matched, 0) = 0 THEN 'no records' END,
                          CASE WHEN coalesce(t.succeeded, 0) = 0 THEN 'permit records not accepted' END],
                         lambda x: x IS NOT NULL) AS reasons
      FROM v LEFT JOIN m USING (source_file) LEFT JOIN t USING (source_file))
SELECT source_file, len(reasons) = 0 AS status, CASE WHEN len(reasons) = 0 THEN 200 ELSE 400 END AS status_code,
       CASE WHEN len(reasons) = 0 THEN 'success' ELSE reasons[1] END AS message
FROM j
"""

LEAD_FUNNEL_SQL = f"""
WITH rw AS (SELECT source_file, count(*) AS rows FROM (SELECT DISTINCT source_file, row_id FROM permits) GROUP BY 1),
b AS (SELECT source_file, count(*) AS qualified, count(*) FILTER (WHERE pool IS NOT NULL) AS matched
      FROM ({_BAL_ALL}) GROUP BY 1),
t AS ({DELIVERY_TALLY_SQL}),
l AS ({LEAD_TALLY_SQL})
SELECT w.source_file, coalesce(rw.rows, 0) AS rows, coalesce(b.qualified, 0) AS qualified,
       coalesce(b.matched, 0) AS matched, coalesce(t.succeeded, 0) AS records_ok,
       coalesce(l.item_success, 0) AS leads_created
FROM workbooks w LEFT JOIN rw USING (source_file) LEFT JOIN b USING (source_file)
LEFT JOIN t USING (source_file) LEFT JOIN l USING (source_file)
"""

EXPORT_NAME_SQL = """
SELECT w.source_file, k.outcome,
       k.prefix || strftime((SELECT max(arrived_at) FROM workbooks), '%Y%m%d_%H%M%S') || '.xlsx' AS file_name
FROM workbooks w CROSS JOIN (VALUES ('qualified', 'Matched_Records_'), ('rejected', 'Unmatched_Records_'),
                                    ('unmatched', 'Unmatched_Areas_')) k(outcome, prefix)
"""

_MATCHED = f"""
SELECT b.*, o.owner_id, w.headers
FROM ({sqltext.balanced(valid_only=True)}) b
LEFT JOIN owners o ON {sqltext.strip('b.owner')} = o.owner
JOIN workbooks w USING (source_file)
WHERE b.pool IS NOT NULL
"""
_UNITS = sqltext.units("dwelling_info")

PERMIT_RECORDS_SQL = f"""
SELECT source_file, row_id,
  coalesce(owner_id, {sqltext.strip('owner')}, '') AS Lead_Owner,
  CASE WHEN contains(email, '@') AND contains(email, '.') THEN {sqltext.strip('email')} ELSE '' END AS Email,
  coalesce(regexp_replace(mobile, '[^0-9+]', '', 'g'), '') AS Mobile_Number,
  {sqltext.as_text('permit_date')} AS Date_of_Permit,
  {sqltext.as_text('applicant_name')} AS Lead_Name,
  {sqltext.as_text('nature')} AS Nature_of_Developments,
  {sqltext.first_number('dwelling_info')} AS Dwelling_Unit_Info,
  {sqltext.as_text('reference')} AS Reference,
  {sqltext.as_text('company_name')} AS Company_Name,
  {sqltext.as_text('architect_name')} AS Architect,
  {sqltext.as_text('permit_no')} AS Plan_Permission,
  {sqltext.as_text('applicant_address')} AS Applicant_Address,
  {sqltext.as_text('future_projects')} AS Future_Project,
  {sqltext.iso_timestamp('creation_time')} AS Creation_Time,
  {sqltext.as_text('brand')} AS Which_Brand_Looking_for,
  {sqltext.first_number('square_feet')} AS How_Much_Square_Feet,
  {sqltext.as_text('area_name')} AS Area_Name,
  {sqltext.as_text('site_address')} AS Site_Address,
  coalesce(CAST(TRY_CAST({_UNITS}::HUGEINT * 2 AS BIGINT) AS VARCHAR), '') AS No_of_bathrooms,
  CASE WHEN {sqltext.strip('applicant_name')} <> '' THEN {sqltext.strip('applicant_name')}
       WHEN {sqltext.strip('company_name')} <> '' THEN {sqltext.strip('company_name')}
       ELSE 'Record_' || strftime((SELECT max(arrived_at) FROM workbooks), '%Y%m%d%H%M%S') END AS Name,
  'Digital Leads' AS Lead_Source
FROM ({_MATCHED})
"""


def _nonblank(x: str) -> str:
    return f"CASE WHEN {sqltext.blank(x)} THEN NULL ELSE {x} END"


def _cv(x: str) -> str:
    return f"nullif({sqltext.clean_value(x)}, '')"


_FIRST, _LAST = sqltext.applicant_names("applicant_name", "owner")

LEADS_SQL = f"""
SELECT source_file, row_id,
  {_cv('permit_no')} AS Planning_Permission_No,
  {_cv('email')} AS Email,
  {_cv('mobile')} AS Phone,
  {_nonblank('applicant_name')} AS Company,
  {_FIRST} AS First_Name,
  {_LAST} AS Last_Name,
  {_cv('nature')} AS Nature_of_Development,
  {_cv('area_name')} AS Area_Name,
  {_cv('site_address')} AS Site_Address,
  'Digital Lead' AS Reference,
  nullif({sqltext.strip("concat_ws(' ', architect_name, architect_address, architect_email)")}, '') AS Architect_Name,
  CASE WHEN NOT list_contains(headers, 'Architect Mobile') THEN 'Not Provided' ELSE {_nonblank('architect_mobile')} END
    AS Architect_Phone,
  'Digital Leads' AS Lead_Source,
  CAST(TRY_CAST({_UNITS}::HUGEINT * 1000 AS BIGINT) AS VARCHAR) AS How_Much_Square_Feet,
  {_cv('applicant_address')} AS Billing_Area,
  owner_id AS Owner,
  {_UNITS} AS No_of_Units,
  TRY_CAST({_UNITS}::HUGEINT * 2 AS BIGINT) AS No_of_Bathrooms,
  {_cv('brand')} AS Which_Brand_Looking_for,
  '-None-' AS Future_Projects,
  {sqltext.permit_date('permit_date')} AS Date_of_Permit,
  {sqltext.application_date('application_date')} AS Date_of_Application
FROM ({_MATCHED})
"""


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook with answers: hours from arrival to its first send, its first accepted
    permit record (HTTP 201) and its last send, and how many bodies were sent."""
    t = Tables(spark, tables_dir)
    d = D.distinct_responses(t.responses())
    accepted = (F.col("target") == "permit_records") & F.coalesce(F.col("http_status") == 201, F.lit(False))
    per_file = d.groupBy("source_file").agg(
        F.min("sent_at").alias("first_sent_at"),
        F.min(F.when(accepted, F.col("sent_at"))).alias("first_accepted_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count("*").alias("sends"),
    )

    def hours(c: str) -> F.Column:
        return F.round((F.unix_micros(c) - F.unix_micros("arrived_at")) / F.lit(3_600_000_000.0), 3)

    return t.workbooks().select("source_file", "arrived_at").join(per_file, "source_file").select(
        "source_file",
        "arrived_at",
        hours("first_sent_at").alias("hours_to_first_send"),
        hours("first_accepted_at").alias("hours_to_first_accept"),
        hours("last_sent_at").alias("hours_to_last_send"),
        "sends",
    )


DELIVERY_LATENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses),
f AS (SELECT source_file, min(sent_at) AS first_sent_at,
             min(sent_at) FILTER (WHERE target = 'permit_records' AND http_status = 201) AS first_accepted_at,
             max(sent_at) AS last_sent_at, count(*) AS sends
      FROM d GROUP BY 1)
SELECT w.source_file, w.arrived_at,
       round((epoch_us(f.first_sent_at) - epoch_us(w.arrived_at)) / 3600000000.0, 3) AS hours_to_first_send,
       round((epoch_us(f.first_accepted_at) - epoch_us(w.arrived_at)) / 3600000000.0, 3) AS hours_to_first_accept,
       round((epoch_us(f.last_sent_at) - epoch_us(w.arrived_at)) / 3600000000.0, 3) AS hours_to_last_send,
       f.sends
FROM workbooks w JOIN f USING (source_file)
"""


def owner_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per balanced owner: leads of valid files still waiting for an accepted answer.

    A lead waits when its body (file, delivery position) has no answer with HTTP 201,
    whether it was never sent or every attempt failed. oldest_arrival is the earliest
    arrival among the waiting leads' workbooks.
    """
    t = Tables(spark, tables_dir)
    leads = ImportRun(t, valid_only=True, carry=()).balanced.where(F.col("pool").isNotNull()).select(
        "source_file", F.col("seq").alias("batch_no"), "owner"
    )
    accepted = (
        D.distinct_responses(t.responses())
        .where((F.col("target") == LEAD_TARGET) & F.coalesce(F.col("http_status") == 201, F.lit(False)))
        .select("source_file", "batch_no")
        .distinct()
    )
    waiting = leads.join(accepted, ["source_file", "batch_no"], "left_anti").join(
        t.workbooks().select("source_file", "arrived_at"), "source_file"
    )
    return waiting.groupBy("owner").agg(
        F.count("*").alias("waiting_leads"),
        F.count_distinct("source_file").alias("files"),
        F.min("arrived_at").alias("oldest_arrival"),
    )


OWNER_BACKLOG_SQL = f"""
WITH b AS (SELECT source_file, seq AS batch_no, owner FROM ({_BAL_VALID}) WHERE pool IS NOT NULL),
a AS (SELECT DISTINCT source_file, batch_no FROM responses WHERE target = 'leads' AND http_status = 201)
SELECT b.owner, count(*) AS waiting_leads, count(DISTINCT b.source_file) AS files, min(w.arrived_at) AS oldest_arrival
FROM b LEFT JOIN a USING (source_file, batch_no) JOIN workbooks w USING (source_file)
WHERE a.batch_no IS NULL
GROUP BY b.owner
"""

RECONCILE_LEADS_SQL = f"""
WITH d AS ({_DISTINCT_RESPONSES}),
i AS (SELECT source_file, sent_at, unnest(CAST({_ITEMS} AS JSON[])) AS x
      FROM d WHERE target = 'leads' AND http_status = 201 AND json_type({_ITEMS}) = 'ARRAY'),
c AS (SELECT source_file, sent_at,
             CASE WHEN json_type(x->'details') = 'OBJECT' THEN x->'details'->>'id' END AS lead_id,
             coalesce(CASE WHEN json_type(x->'details') = 'OBJECT' THEN x->'details'->'Created_By'->>'name' END,
                      'Unknown') AS created_by
      FROM i WHERE x->>'status' = 'success'),
l AS (SELECT lead_id, arg_min(source_file, (-epoch_us(sent_at), source_file, created_by)) AS source_file,
             arg_min(created_by, (-epoch_us(sent_at), source_file, created_by)) AS created_by
      FROM c WHERE lead_id IS NOT NULL GROUP BY lead_id),
s AS ({LATEST_LEAD_SNAPSHOT_SQL})
SELECT l.lead_id, l.source_file, l.created_by, s.id IS NOT NULL AS found, s.owner_name,
       s.First_Name AS first_name, s.Last_Name AS last_name
FROM l LEFT JOIN s ON s.id = l.lead_id
"""

PARSE_RESPONSES_SQL = f"""
WITH d AS ({_DISTINCT_RESPONSES}),
a AS (SELECT *, CASE WHEN json_type({_ITEMS}) = 'ARRAY' THEN CAST({_ITEMS} AS JSON[]) END AS items FROM d),
e AS (SELECT source_file, target, batch_no, attempt, http_status, NULL::INTEGER AS item_no, NULL::JSON AS x
      FROM a WHERE items IS NULL OR len(items) = 0
      UNION ALL
      SELECT source_file, target, batch_no, attempt, http_status,
             CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_no, unnest(items) AS x
      FROM a WHERE len(items) > 0)
SELECT source_file, target, batch_no, attempt, http_status, item_no,
       CASE WHEN item_no IS NOT NULL THEN coalesce(x->>'status', 'Unknown') END AS status,
       x->>'code' AS code,
       CASE WHEN item_no IS NOT NULL THEN coalesce(x->>'message', 'Unknown error') END AS message,
       CASE WHEN item_no IS NULL THEN NULL
            WHEN json_type(x->'details') IS NULL OR json_type(x->'details') = 'NULL' THEN 'No details'
            WHEN json_type(x->'details') = 'VARCHAR' THEN x->>'details'
            ELSE CAST(x->'details' AS VARCHAR) END AS details,
       CASE WHEN json_type(x->'details') = 'OBJECT' THEN x->'details'->>'id' END AS lead_id,
       CASE WHEN item_no IS NOT NULL THEN
            coalesce(CASE WHEN json_type(x->'details') = 'OBJECT' THEN x->'details'->'Created_By'->>'name' END,
                     'Unknown') END AS created_by
FROM e
"""

_LATEST_RESPONSES = """
SELECT * FROM (SELECT DISTINCT ON (source_file, target, batch_no, attempt) * FROM responses)
QUALIFY row_number() OVER (PARTITION BY source_file, target, batch_no ORDER BY attempt DESC) = 1
"""

FAILED_DELIVERIES_SQL = f"""
WITH l AS ({_LATEST_RESPONSES})
SELECT source_file, target, batch_no, i.item_no, i.http_status, i.code, i.message
FROM ({PARSE_RESPONSES_SQL}) i JOIN (SELECT source_file, target, batch_no, attempt FROM l) USING (source_file, target, batch_no, attempt)
WHERE i.item_no IS NOT NULL AND i.status <> 'success'
UNION ALL
SELECT source_file, target, batch_no, NULL, http_status, NULL, substr(response, 1, 200) FROM l WHERE http_status IS DISTINCT FROM 201
"""

OWNER_MISMATCHES_SQL = f"""
WITH b AS (SELECT source_file, row_id, seq AS batch_no, owner FROM ({sqltext.balanced(valid_only=True)}) WHERE pool IS NOT NULL),
r AS (SELECT DISTINCT ON (source_file, target, batch_no, attempt) * FROM responses),
i AS (SELECT i.lead_id, i.source_file, i.batch_no FROM ({PARSE_RESPONSES_SQL}) i JOIN r USING (source_file, target, batch_no, attempt)
      WHERE target = 'leads' AND i.http_status = 201 AND i.status = 'success' AND i.lead_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY i.lead_id ORDER BY r.sent_at DESC, source_file, batch_no) = 1)
SELECT lead_id, source_file, row_id, owner AS assigned_owner, s.owner_name AS crm_owner
FROM i JOIN b USING (source_file, batch_no) JOIN ({LATEST_LEAD_SNAPSHOT_SQL}) s ON s.id = lead_id
WHERE {sqltext.strip('owner')} IS DISTINCT FROM {sqltext.strip('s.owner_name')}
"""
