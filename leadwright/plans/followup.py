"""Jobs that follow permit rows up: where each went, which leads repeat, whose customers overlap.

Bodies are not built again for it. A matched row's place in its permit body and in its lead
body follows from its delivery position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright import functions as X
from leadwright.operators import delivery as D
from leadwright.operators.components import connected_components
from leadwright.operators.joins import checked_broadcast
from leadwright.operators.routing import assign_owners, route_territory
from leadwright.plans import sqltext
from leadwright.plans.delivery import PARSE_RESPONSES_SQL
from leadwright.plans.run import ImportRun
from leadwright.schema import BATCH_SIZE, BUSINESS_COLUMNS, KEY_COLUMNS, LEAD_TARGET, PERMIT_TARGET
from leadwright.sources.tables import Tables, valid_files


def _answers(responses: DataFrame, target: str) -> DataFrame:
    """(source_file, batch_no, answered, items): each body's latest answer.

    items has the outcome and the new id of each record in the body's order. It is null when
    the whole body failed.
    """
    details = lambda item: F.when(item["details"].startswith("{"), F.get_json_object(item["details"], "$.id"))
    outcome = lambda item: F.when(item["status"] == "success", F.lit("accepted")).otherwise(F.lit("refused"))
    items = F.transform(
        F.coalesce(D.answer_items("response"), F.array().cast("array<struct<code string, status string, message string, details string>>")),
        lambda item: F.struct(outcome(item).alias("outcome"), details(item).alias("id")),
    )
    return D.latest_responses(responses.where(F.col("target") == target)).select(
        "source_file", "batch_no", F.lit(True).alias("answered"), F.when(F.col("accepted"), items).alias("items")
    )


def _outcome(place: F.Column) -> F.Column:
    """How the CRM answered the record at this place of a joined body."""
    item = F.coalesce(F.get("items", place)["outcome"], F.lit("no_result"))
    return F.when(F.col("answered").isNull(), "not_sent").when(F.col("items").isNull(), "failed").otherwise(item)


def permit_trace(spark: SparkSession, tables_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Each landed row's way: 'invalid_file', 'rejected', 'unmatched' or 'matched', and the CRM's answers.

    A matched row has its owner and, for its permit record and its lead, 'not_sent', 'failed'
    (the whole body), 'accepted', 'refused' or 'no_result' (an answer without this record).
    """
    t = Tables(spark, tables_dir)
    routed = ImportRun(t, carry=()).balanced.select(*KEY_COLUMNS, "pool", "owner", "seq")
    matched = routed.where("pool is not null").withColumn("batch_no", F.floor(F.col("seq") / size))
    records = matched.join(_answers(t.responses(), PERMIT_TARGET), ["source_file", "batch_no"], "left").select(
        *KEY_COLUMNS, "owner", "seq", _outcome((F.col("seq") % size).cast("int")).alias("record_status")
    )
    leads = records.withColumn("batch_no", F.col("seq")).join(_answers(t.responses(), LEAD_TARGET), ["source_file", "batch_no"], "left")
    status = _outcome(F.lit(0))
    delivered = leads.select(
        *KEY_COLUMNS, F.lit("matched").alias("outcome"), "owner", "record_status", status.alias("lead_status"),
        F.when(status == "accepted", F.get("items", F.lit(0))["id"]).alias("lead_id"),
    )
    unmatched = routed.where("pool is null").select(*KEY_COLUMNS, F.lit("unmatched").alias("outcome"))
    valid = checked_broadcast(valid_files(t.workbooks()).withColumn("valid", F.lit(True)), bound=t.workbooks())
    landed = t.permits().select(*KEY_COLUMNS).distinct().join(valid, "source_file", "left")
    other = F.when(F.col("valid"), F.lit("rejected")).otherwise(F.lit("invalid_file"))
    return landed.join(delivered.unionByName(unmatched, allowMissingColumns=True), KEY_COLUMNS, "left").select(
        *KEY_COLUMNS, F.coalesce("outcome", other).alias("outcome"), "owner", "record_status", "lead_status", "lead_id"
    )


def duplicate_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads created again for permits with equal cells, each with the earliest one, which to keep.

    Rows are compared over all cells, null being equal to null, by a checksum of 256 bits. So
    only the checksums of permit rows are moved, not their texts.
    """
    t = Tables(spark, tables_dir)
    created = D.parse_responses(t.responses()).where(
        (F.col("target") == LEAD_TARGET) & (F.col("http_status") == 201) & (F.col("status") == "success") & F.col("lead_id").isNotNull()
    )
    sent = D.distinct_responses(t.responses()).select(*D.RESPONSE_KEY, "sent_at")
    rows = ImportRun(t, carry=()).balanced.where("pool is not null").select(*KEY_COLUMNS, F.col("seq").alias("batch_no"))
    first = F.min(F.struct("sent_at", "source_file", "batch_no", "row_id")).alias("first")
    leads = created.join(sent, D.RESPONSE_KEY).join(rows, ["source_file", "batch_no"]).groupBy("lead_id").agg(first).select(
        "lead_id", "first.sent_at", "first.source_file", "first.row_id"
    )
    cells = F.sha2(F.to_json(F.array(*BUSINESS_COLUMNS)), 256).alias("cells")
    # Several reads of one small table: one row for each created lead.
    known = leads.join(t.permits().select(*KEY_COLUMNS, cells).distinct(), KEY_COLUMNS).checkpoint()
    kept = known.groupBy("cells").agg(F.min(F.struct("sent_at", "lead_id")).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return known.join(kept, "cells").where("lead_id <> kept.lead_id").select(
        "lead_id", F.col("kept.lead_id").alias("kept_lead_id"), "source_file", "row_id"
    )


def applicant_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers behind the matched rows: rows that share a phone or an email, also by a chain.

    Each row has its account's first row, how many leads the account has and over how many
    owners they are spread. The chains are followed between phones and emails, not between
    rows, so a number that a third of all rows carry counts as one.
    """
    run = ImportRun(Tables(spark, tables_dir), carry=("mobile", "email"))
    phone, email = X.clean_phone("mobile"), F.lower(X.valid_email("email"))
    contacts = run.balanced.where("pool is not null").select(
        *KEY_COLUMNS, "owner",
        F.when(phone.rlike("[0-9]"), F.concat(F.lit("phone "), phone)).alias("phone"),
        F.when(email.rlike(r"[\p{L}\p{N}]"), F.concat(F.lit("email "), email)).alias("email"),
    ).checkpoint()
    either = F.coalesce("phone", "email")
    groups = connected_components(contacts.select(either, F.coalesce("email", "phone")))
    # A row without either is an account of its own, named after itself.
    alone = F.concat_ws(" ", F.lit("row"), "row_id", "source_file")
    rows = contacts.withColumn("id", either).join(groups, "id", "left").select(
        *KEY_COLUMNS, "owner", F.coalesce("component", alone).alias("account")
    )
    accounts = rows.groupBy("account", "owner").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*KEY_COLUMNS)).alias("first")).groupBy(
        "account"
    ).agg(F.min("first").alias("first"), F.sum("n").alias("n_leads"), F.count("owner").alias("n_owners"))
    return rows.join(accounts, "account").select(
        *KEY_COLUMNS, F.col("first.source_file").alias("account_file"), F.col("first.row_id").alias("account_row"), "n_leads", "n_owners"
    )


def rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per file that would change owner if proposed_territories replaced territories.

    Pools are divided anew, so rows of areas whose rule stays the same can change owner too.
    """
    t = Tables(spark, tables_dir)
    # Both divisions read the same qualified rows; the rules that choose them run once.
    rows = ImportRun(t).qualified.select(*KEY_COLUMNS, "area_name").checkpoint()
    current, proposed = (
        assign_owners(route_territory(rows, rules)).select(*KEY_COLUMNS, F.col("owner").alias(name))
        for name, rules in (("current_owner", t.territories()), ("proposed_owner", t.read("proposed_territories")))
    )
    changed = current.join(proposed, KEY_COLUMNS).where(~F.col("current_owner").eqNullSafe(F.col("proposed_owner")))
    return changed.groupBy("source_file", "current_owner", "proposed_owner").agg(F.count(F.lit(1)).alias("n_rows"))


RULE_CHANGE_IMPACT_SQL = f"""
SELECT c.source_file, c.owner AS current_owner, p.owner AS proposed_owner, count(*) AS n_rows
FROM ({sqltext.balanced(valid_only=True)}) c
JOIN ({sqltext.balanced(valid_only=True, territories="proposed_territories")}) p USING (source_file, row_id)
WHERE c.owner IS DISTINCT FROM p.owner GROUP BY ALL
"""

_ITEMS = f"""
SELECT i.*, r.sent_at FROM ({PARSE_RESPONSES_SQL}) i
JOIN (SELECT DISTINCT ON (source_file, target, batch_no, attempt) * FROM responses) r USING (source_file, target, batch_no, attempt)
"""

DUPLICATE_LEADS_SQL = f"""
WITH b AS (SELECT source_file, row_id, seq AS batch_no FROM ({sqltext.balanced(valid_only=True)}) WHERE pool IS NOT NULL),
l AS (SELECT lead_id, sent_at, source_file, row_id FROM ({_ITEMS}) JOIN b USING (source_file, batch_no)
      WHERE target = 'leads' AND http_status = 201 AND status = 'success' AND lead_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY sent_at, source_file, batch_no) = 1),
k AS (SELECT l.*, first_value(lead_id) OVER (PARTITION BY {", ".join(BUSINESS_COLUMNS)} ORDER BY sent_at, lead_id) AS kept_lead_id
      FROM l JOIN (SELECT DISTINCT * FROM permits) USING (source_file, row_id))
SELECT lead_id, kept_lead_id, source_file, row_id FROM k WHERE lead_id <> kept_lead_id
"""

_LATEST = """
SELECT source_file, target, batch_no, attempt, http_status FROM responses
QUALIFY row_number() OVER (PARTITION BY source_file, target, batch_no ORDER BY attempt DESC, sent_at DESC) = 1
"""


def _status_sql(body: str, item: str) -> str:
    return f"""CASE WHEN {body}.attempt IS NULL THEN 'not_sent' WHEN {body}.http_status IS DISTINCT FROM 201 THEN 'failed'
        WHEN {item}.item_no IS NULL THEN 'no_result' WHEN {item}.status = 'success' THEN 'accepted' ELSE 'refused' END"""


PERMIT_TRACE_SQL = f"""
WITH p AS (SELECT DISTINCT source_file, row_id FROM permits),
b AS (SELECT source_file, row_id, pool, owner, seq FROM ({sqltext.balanced(valid_only=True)})),
i AS (SELECT * FROM ({PARSE_RESPONSES_SQL})),
t AS ({_LATEST})
SELECT p.source_file, p.row_id,
       CASE WHEN p.source_file NOT IN ({sqltext.VALID_FILES}) THEN 'invalid_file' WHEN b.row_id IS NULL THEN 'rejected'
            WHEN b.pool IS NULL THEN 'unmatched' ELSE 'matched' END AS outcome,
       b.owner,
       CASE WHEN b.pool IS NOT NULL THEN {_status_sql("tp", "ip")} END AS record_status,
       CASE WHEN b.pool IS NOT NULL THEN {_status_sql("tl", "il")} END AS lead_status,
       CASE WHEN tl.http_status = 201 AND il.status = 'success' THEN il.lead_id END AS lead_id
FROM p LEFT JOIN b USING (source_file, row_id)
LEFT JOIN t tp ON tp.source_file = b.source_file AND tp.target = 'permit_records' AND tp.batch_no = b.seq // {BATCH_SIZE}
LEFT JOIN i ip ON ip.source_file = tp.source_file AND ip.target = tp.target AND ip.batch_no = tp.batch_no
     AND ip.attempt = tp.attempt AND ip.item_no = b.seq % {BATCH_SIZE}
LEFT JOIN t tl ON tl.source_file = b.source_file AND tl.target = 'leads' AND tl.batch_no = b.seq
LEFT JOIN i il ON il.source_file = tl.source_file AND il.target = tl.target AND il.batch_no = tl.batch_no
     AND il.attempt = tl.attempt AND il.item_no = 0
"""
