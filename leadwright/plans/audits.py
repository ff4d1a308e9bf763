"""Jobs that audit the rule tables and the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright import functions as X
from leadwright.operators import audits as A
from leadwright.operators.routing import first_rule_wins
from leadwright.plans import sqltext
from leadwright.plans.reports import area_coverage_gaps
from leadwright.schema import BUSINESS_COLUMNS, KEY_COLUMNS
from leadwright.sources.tables import Tables, distinct_rows, with_null_tokens


def territory_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: key, winner, conflicting pools and pool members unknown to the CRM."""
    t = Tables(spark, tables_dir)
    return A.territory_rule_audit(t.territories(), t.owners())


def repeat_permits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planning permission numbers landed in more than one distinct row."""
    rows = distinct_rows(
        with_null_tokens(Tables(spark, tables_dir).permits()).select(
            *KEY_COLUMNS, X.as_text("permit_no").alias("permit_no")
        )
    )
    return A.repeat_permits(rows)


def repeat_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks that repeat an earlier workbook cell for cell, and which one."""
    t = Tables(spark, tables_dir)
    return A.repeat_workbooks(t.permits().select(*KEY_COLUMNS, *BUSINESS_COLUMNS), t.workbooks())


def late_workbooks(spark: SparkSession, tables_dir: str, max_days: int = 90) -> DataFrame:
    """Workbooks that arrived more than max_days after the newest permit they list."""
    t = Tables(spark, tables_dir)
    days = with_null_tokens(t.permits()).select(
        "source_file", X.iso_date(X.permit_date("permit_date")).alias("permit_day")
    )
    return A.late_workbooks(days, t.workbooks(), max_days)


def suggest_territory(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """The closest rule key (within max_distance edits) for each unmatched area key."""
    gaps = area_coverage_gaps(spark, tables_dir).select("area_key", "n_rows")
    rules = first_rule_wins(Tables(spark, tables_dir).territories())
    return A.suggest_territory(gaps, rules, max_distance)


def area_alias_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of one locality chained into clusters by equal keys or one edit."""
    t = Tables(spark, tables_dir)
    areas = (
        t.permits()
        .select(F.col("area_name").alias("area"))
        .unionByName(t.territories().select("area"))
        .where(F.col("area").isNotNull())
        .distinct()
    )
    return A.alias_clusters(areas)


# Reference SQL (DuckDB) of the jobs above.
TERRITORY_RULE_AUDIT_SQL = f"""
WITH r AS (SELECT rule_order, {sqltext.match_key('area')} AS area_key,
                  CASE WHEN contains(pool, '/')
                       THEN array_to_string(list_transform(string_split(pool, '/'), lambda x: {sqltext.strip('x')}), ' / ')
                       ELSE pool END AS pool_key,
                  list_transform(string_split(pool, '/'), lambda x: {sqltext.strip('x')}) AS members
           FROM territories),
k AS (SELECT area_key, min(rule_order) AS first_rule, count(DISTINCT pool_key) AS pools FROM r GROUP BY 1),
u AS (SELECT rule_order, list(member ORDER BY pos) AS unknown_members
      FROM (SELECT rule_order, member, min(pos) AS pos
            FROM (SELECT rule_order, unnest(members) AS member, unnest(range(len(members))) AS pos FROM r)
            WHERE member NOT IN (SELECT owner FROM owners) GROUP BY ALL)
      GROUP BY 1)
SELECT r.rule_order, r.area_key, r.rule_order = k.first_rule AS wins, k.pools > 1 AS conflict,
       coalesce(u.unknown_members, []) AS unknown_members
FROM r JOIN k USING (area_key) LEFT JOIN u USING (rule_order)
"""

REPEAT_PERMITS_SQL = f"""
SELECT permit_no, count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM (SELECT source_file, {sqltext.as_text('permit_no')} AS permit_no FROM ({sqltext.CLEAN_ROWS}))
WHERE permit_no <> '' GROUP BY 1 HAVING count(*) >= 2
"""

LATE_WORKBOOKS_SQL = f"""
WITH d AS (SELECT source_file,
                  max(CASE WHEN length(permit_date) = 10
                            AND regexp_full_match(permit_date, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
                           THEN CAST(try_strptime(permit_date, '%d-%m-%Y') AS DATE)
                           WHEN regexp_full_match({sqltext.clean_value('permit_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                           THEN TRY_CAST({sqltext.clean_value('permit_date')} AS DATE) END) AS latest_permit
           FROM ({sqltext.CLEAN_ROWS}) GROUP BY 1)
SELECT w.source_file, w.arrived_at, d.latest_permit,
       CAST(date_diff('day', d.latest_permit, CAST(w.arrived_at AS DATE)) AS INTEGER) AS lag_days
FROM workbooks w JOIN d USING (source_file)
WHERE date_diff('day', d.latest_permit, CAST(w.arrived_at AS DATE)) > 90
"""

REPEAT_WORKBOOKS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM permits),
s AS (SELECT source_file, count(*) AS n_rows,
             md5(string_agg(to_json([CAST(row_id AS VARCHAR), {', '.join(BUSINESS_COLUMNS)}]), '#' ORDER BY row_id))
               AS sig
      FROM d GROUP BY source_file),
a AS (SELECT s.*, w.arrived_at,
             first_value(s.source_file) OVER (PARTITION BY sig
               ORDER BY w.arrived_at ASC NULLS LAST, s.source_file ASC) AS original
      FROM s LEFT JOIN workbooks w USING (source_file))
SELECT source_file, original, n_rows FROM a WHERE source_file <> original
"""
