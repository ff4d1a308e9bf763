"""Jobs over routed and balanced rows: lookups, balancing, order and batches.

All of them share ImportRun's plan: qualify, broadcast territory lookup, and the one
blocked shuffle that removes replays, balances pools and numbers delivery order.
Balancing is per file, so jobs over every file and jobs over valid files only give
the same rows for the files they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright import functions as X
from leadwright.plans import sqltext
from leadwright.operators.routing import first_rule_wins as first_rule_wins_op
from leadwright.operators.routing import number_batches as number_batches_op
from leadwright.operators.routing import route_territory as route_op
from leadwright.operators.qualify import qualified_rows
from leadwright.plans.run import ImportRun
from leadwright.schema import BATCH_SIZE
from leadwright.sources.tables import Tables, distinct_rows, with_null_tokens


def _all_files(spark: SparkSession, tables_dir: str, *carry: str) -> ImportRun:
    return ImportRun(Tables(spark, tables_dir), valid_only=False, carry=carry)


def first_rule_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rule per normalised area key; the earliest rule wins."""
    return first_rule_wins_op(Tables(spark, tables_dir).territories())


def pool_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each territory rule's pool parsed into members and a normalised key."""
    p = X.pool_members("pool")
    return Tables(spark, tables_dir).territories().select(
        F.col("rule_order").cast("bigint").alias("rule_order"),
        p["is_shared"].alias("is_shared"),
        p["members"].alias("members"),
        p["pool_key"].alias("pool_key"),
        p["n_members"].alias("n_members"),
    )


def route_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match key and winning pool of every distinct qualified row."""
    t = Tables(spark, tables_dir)
    rows = qualified_rows(with_null_tokens(t.permits()).select("source_file", "row_id", "area_name", "dwelling_info", "nature"))
    routed = route_op(rows, t.territories())
    return distinct_rows(routed.select("source_file", "row_id", "match_key", "pool"))


def balanced_columns(run: ImportRun) -> DataFrame:
    """A run's balanced rows with the area cell as landed. The run carries landed_area."""
    area = F.col("landed_area").alias("area_name")
    return run.balanced.select("source_file", "row_id", area, "match_key", "pool", "owner")


def balance_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each qualified row with its pool and balanced owner (null when unmatched)."""
    return balanced_columns(_all_files(spark, tables_dir, "landed_area"))


def split_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_files(spark, tables_dir).balanced.select(
        "source_file", "row_id", F.col("pool").isNotNull().alias("matched")
    )


def recombine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched, one-member-pool and rebalanced rows reunited, each exactly once."""
    return _all_files(spark, tables_dir).balanced.select("source_file", "row_id", "owner", "part")


def resolve_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_files(spark, tables_dir).matched.select("source_file", "row_id", "owner", "owner_id")


def delivery_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_files(spark, tables_dir).matched.select("source_file", "row_id", "is_shared", "seq")


def number_batches(spark: SparkSession, tables_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    rows = _all_files(spark, tables_dir).matched
    return number_batches_op(rows, size).select("source_file", "row_id", "seq", "batch_no")


def split_applicant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last name of each matched row's applicant, the owner as fallback."""
    names = X.split_applicant("applicant_name", "owner")
    return _all_files(spark, tables_dir, "applicant_name").matched.select(
        "source_file", "row_id", names["first_name"].alias("first_name"), names["last_name"].alias("last_name")
    )


def unmatched_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw area values per file that found no rule (null is a value)."""
    rows = _all_files(spark, tables_dir, "landed_area").unmatched
    return rows.select("source_file", F.col("landed_area").alias("area_name")).distinct()


# Reference SQL (DuckDB) of the jobs above, over views named after the landed tables.
_ALL = sqltext.balanced(valid_only=False)

FIRST_RULE_WINS_SQL = f"""
SELECT {sqltext.match_key('area')} AS area_key, arg_min(pool, rule_order) AS pool,
       min(rule_order) AS rule_order, count(*) AS n_rules
FROM territories GROUP BY 1 HAVING area_key <> ''
"""

POOL_MEMBERS_SQL = f"""
SELECT rule_order, contains(pool, '/') AS is_shared,
       list_transform(string_split(pool, '/'), lambda x: {sqltext.strip('x')}) AS members,
       CASE WHEN contains(pool, '/')
            THEN array_to_string(list_transform(string_split(pool, '/'), lambda x: {sqltext.strip('x')}), ' / ')
            ELSE pool END AS pool_key,
       len(string_split(pool, '/'))::INTEGER AS n_members
FROM territories
"""

ROUTE_TERRITORY_SQL = f"SELECT source_file, row_id, match_key, pool FROM ({_ALL})"
BALANCE_POOLS_SQL = f"SELECT source_file, row_id, landed_area AS area_name, match_key, pool, owner FROM ({_ALL})"
SPLIT_MATCHED_SQL = f"SELECT source_file, row_id, pool IS NOT NULL AS matched FROM ({_ALL})"
RECOMBINE_SQL = f"""
SELECT source_file, row_id, owner,
       CASE WHEN pool IS NULL THEN 'unmatched' WHEN is_shared THEN 'shared' ELSE 'single' END AS part
FROM ({_ALL})
"""
RESOLVE_OWNER_SQL = f"""
SELECT b.source_file, b.row_id, b.owner, o.owner_id
FROM ({_ALL}) b LEFT JOIN owners o ON {sqltext.strip('b.owner')} = o.owner WHERE b.pool IS NOT NULL
"""
DELIVERY_ORDER_SQL = f"SELECT source_file, row_id, is_shared, seq FROM ({_ALL}) WHERE pool IS NOT NULL"
NUMBER_BATCHES_SQL = f"SELECT source_file, row_id, seq, seq // 100 AS batch_no FROM ({_ALL}) WHERE pool IS NOT NULL"
UNMATCHED_AREAS_SQL = f"SELECT DISTINCT source_file, landed_area AS area_name FROM ({_ALL}) WHERE pool IS NULL"
