"""Per-file and per-owner reports of a run. All are partial (map-side) aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadwright import functions as X
from leadwright.plans import sqltext
from leadwright.operators.qualify import has_dwelling_info, qualified
from leadwright.plans.run import ImportRun
from leadwright.schema import KEY_COLUMNS, QUALIFYING_KEYWORDS
from leadwright.sources.tables import Tables, distinct_rows, with_null_tokens


def _run(spark: SparkSession, tables_dir: str, valid_only: bool, *carry: str) -> ImportRun:
    return ImportRun(Tables(spark, tables_dir), valid_only=valid_only, carry=carry)


def qualification_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: distinct rows, qualified and rejected, with shares to one decimal."""
    rows = distinct_rows(
        with_null_tokens(Tables(spark, tables_dir).permits()).select(*KEY_COLUMNS, qualified().alias("q"))
    )
    counts = rows.groupBy("source_file").agg(
        F.count("*").alias("total"), F.count_if("q").alias("qualified"), F.count_if(~F.col("q")).alias("rejected")
    )
    def pct(c: str) -> F.Column:
        return F.bround(F.lit(100.0) * F.col(c) / F.col("total"), 1)

    return counts.select(
        "source_file", "total", "qualified", "rejected", pct("qualified").alias("qualified_pct"),
        pct("rejected").alias("rejected_pct"),
    )


def routing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with qualified rows: how many found an owner pool and how many did not."""
    b = _run(spark, tables_dir, False).balanced
    return b.groupBy("source_file").agg(
        F.count_if(F.col("pool").isNotNull()).alias("matched"),
        F.count_if(F.col("pool").isNull()).alias("unmatched"),
    )


def unmatched_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with unmatched rows: their count and distinct raw areas (null excluded)."""
    u = _run(spark, tables_dir, False, "landed_area").unmatched
    return u.groupBy("source_file").agg(
        F.count("*").alias("unmatched_rows"), F.count_distinct("landed_area").alias("distinct_areas")
    )


def owner_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads per balanced owner per file."""
    m = _run(spark, tables_dir, False).balanced.where(F.col("pool").isNotNull())
    return m.groupBy("source_file", "owner").agg(F.count("*").alias("n_leads"))


def rank_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners of each file ranked by leads, most first, ties by owner name."""
    d = owner_distribution(spark, tables_dir)
    w = Window.partitionBy("source_file").orderBy(F.desc("n_leads"), F.asc("owner"))
    return d.withColumn("rank", F.row_number().over(w).cast("int"))


def owner_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, dwelling units and square feet per owner over the matched rows of valid files."""
    m = _run(spark, tables_dir, True, "dwelling_info").matched
    u = F.coalesce(X.units("dwelling_info"), F.lit(0))
    return m.groupBy("owner").agg(
        F.first("owner_id", ignorenulls=True).alias("owner_id"),
        F.count("*").alias("leads"),
        F.try_sum(u).alias("units"),
        F.try_sum(F.coalesce(F.try_multiply(u, F.lit(1000)), F.lit(0))).alias("square_feet"),
    )


def keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each qualifying keyword fires, and how often it alone qualifies a row."""
    rows = distinct_rows(
        with_null_tokens(Tables(spark, tables_dir).permits()).select(
            *KEY_COLUMNS, F.lower("nature").alias("_nature"), has_dwelling_info().alias("_dwell")
        )
    )
    aggs = []
    for i, k in enumerate(QUALIFYING_KEYWORDS):
        hit = F.coalesce(F.col("_nature").contains(k), F.lit(False))
        aggs += [F.count_if(hit).alias(f"n{i}"), F.count_if(hit & ~F.col("_dwell")).alias(f"o{i}")]
    wide = rows.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(k).alias("keyword"), F.col(f"n{i}").alias("n_rows"), F.col(f"o{i}").alias("n_only"))
                for i, k in enumerate(QUALIFYING_KEYWORDS)
            ]
        )
    )
    return wide.select(stacked.alias("_k")).select("_k.*")


def pool_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads per member of each shared pool over all valid files, and the pool's spread."""
    m = _run(spark, tables_dir, True).matched.where("is_shared")
    counts = m.groupBy("pool", "owner").agg(F.count("*").alias("n_leads"))
    members = m.groupBy("pool").agg(F.first("members").alias("members"))
    slots = members.select("pool", F.posexplode("members").alias("member_index", "member"))
    slots = slots.groupBy("pool", "member").agg(F.min("member_index").cast("int").alias("member_index"))
    joined = slots.join(
        counts.withColumnRenamed("owner", "member"), ["pool", "member"], "left"
    ).withColumn("n_leads", F.coalesce("n_leads", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("pool")
    return joined.select(
        F.col("pool").alias("pool_key"),
        "member",
        "member_index",
        "n_leads",
        (F.max("n_leads").over(w) - F.min("n_leads").over(w)).alias("spread"),
    )


def monthly_owner_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads per owner per permit month ('yyyy-MM', null for unreadable dates)."""
    m = _run(spark, tables_dir, True, "permit_date").matched
    month = F.date_format(X.iso_date(X.permit_date("permit_date")), "yyyy-MM")
    return m.groupBy("owner", month.alias("month")).agg(F.count("*").alias("leads"))


def contact_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: delivered leads with a usable email, phone, architect, and all three."""
    m = _run(spark, tables_dir, True, "email", "mobile", "architect_name", "architect_address", "architect_email").matched
    email = X.valid_email("email") != ""
    phone = X.has_digit(X.clean_phone("mobile"))
    arch = X.architect_line("architect_name", "architect_address", "architect_email") != ""
    return m.groupBy("source_file").agg(
        F.count("*").alias("leads"),
        F.count_if(email).alias("with_email"),
        F.count_if(phone).alias("with_phone"),
        F.count_if(arch).alias("with_architect"),
        F.count_if(email & phone & arch).alias("complete"),
    )


def approx_distinct_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct applicants per owner, counted exactly in two aggregation steps.

    The first step is partial on the map side and spreads (owner, applicant) pairs over
    all tasks, so a busy owner never lands in one task with all its rows.
    """
    m = _run(spark, tables_dir, True, "applicant_name").matched
    ident = F.lower(F.regexp_replace(X.strip("applicant_name"), r"(?U)[\s\x{1c}-\x{1f}]+", " "))
    pairs = m.select("owner", ident.alias("_a")).where(F.col("_a").isNotNull() & (F.col("_a") != "")).distinct()
    owners = m.select("owner").distinct()
    counts = pairs.groupBy("owner").agg(F.count("*").alias("est_applicants"))
    return owners.join(counts, "owner", "left").select(
        "owner", F.coalesce("est_applicants", F.lit(0)).cast("bigint").alias("est_applicants")
    )


def unit_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of dwelling units per owner (rank error <= 0.01%)."""
    m = _run(spark, tables_dir, True, "dwelling_info").matched.withColumn("_u", X.units("dwelling_info")).where(
        F.col("_u").isNotNull()
    )
    q = F.percentile_approx("_u", [0.5, 0.9, 0.99], 10000)
    return m.groupBy("owner").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "owner", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def area_heavy_hitters(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k localities with the most distinct permit rows (exact counts, partial aggregation)."""
    rows = distinct_rows(
        with_null_tokens(Tables(spark, tables_dir).permits()).select(*KEY_COLUMNS, X.match_key("area_name").alias("k"))
    ).where(F.col("k") != "")
    counts = rows.groupBy("k").agg(F.count("*").alias("est_rows"))
    top = counts.orderBy(F.desc("est_rows"), F.asc("k")).limit(k)
    w = Window.orderBy(F.desc("est_rows"), F.asc("area_key"))
    return top.select(F.col("k").alias("area_key"), "est_rows").withColumn("rank", F.row_number().over(w).cast("int"))


def area_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area keys that unmatched qualified rows of valid files keep naming, with a sample."""
    u = _run(spark, tables_dir, True, "area_name").unmatched.where(F.col("match_key") != "")
    return u.groupBy(F.col("match_key").alias("area_key")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        F.min("area_name").alias("sample_area"),
    )


# Reference SQL (DuckDB) of the jobs above.
_ALL = sqltext.balanced(valid_only=False)
_VALID = sqltext.balanced(valid_only=True)

OWNER_WORKLOAD_SQL = f"""
WITH m AS (SELECT * FROM ({_VALID}) WHERE pool IS NOT NULL),
u AS (SELECT m.owner, o.owner_id, coalesce({sqltext.units('m.dwelling_info')}, 0) AS units
      FROM m LEFT JOIN owners o ON {sqltext.strip('m.owner')} = o.owner)
SELECT owner, any_value(owner_id) AS owner_id, count(*) AS leads, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(coalesce(TRY_CAST(units::HUGEINT * 1000 AS BIGINT), 0)) AS BIGINT) AS square_feet
FROM u GROUP BY owner
"""

ROUTING_SUMMARY_SQL = f"""
SELECT source_file, count(*) FILTER (WHERE pool IS NOT NULL) AS matched,
       count(*) FILTER (WHERE pool IS NULL) AS unmatched
FROM ({_ALL}) GROUP BY source_file
"""

QUALIFICATION_SUMMARY_SQL = f"""
WITH c AS (SELECT source_file, (NOT {sqltext.blank('dwelling_info')} OR {sqltext.keyword_hit('nature')}) AS q
           FROM ({sqltext.CLEAN_ROWS})),
g AS (SELECT source_file, count(*) AS total, count(*) FILTER (WHERE q) AS qualified,
             count(*) FILTER (WHERE NOT q) AS rejected FROM c GROUP BY 1)
SELECT source_file, total, qualified, rejected,
       round_even(100.0 * qualified / total, 1) AS qualified_pct, round_even(100.0 * rejected / total, 1) AS rejected_pct
FROM g
"""

UNMATCHED_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS unmatched_rows, count(DISTINCT landed_area) AS distinct_areas
FROM ({_ALL}) WHERE pool IS NULL GROUP BY source_file
"""

OWNER_DISTRIBUTION_SQL = f"""
SELECT source_file, owner, count(*) AS n_leads FROM ({_ALL}) WHERE pool IS NOT NULL GROUP BY ALL
"""

RANK_OWNERS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY source_file ORDER BY n_leads DESC, owner ASC) AS INTEGER) AS rank
FROM ({OWNER_DISTRIBUTION_SQL})
"""

KEYWORD_HITS_SQL = f"""
WITH c AS (SELECT lower(nature) AS nat, NOT {sqltext.blank('dwelling_info')} AS dwell FROM ({sqltext.CLEAN_ROWS})),
k AS (SELECT unnest({'[' + ', '.join(sqltext.q(k) for k in QUALIFYING_KEYWORDS) + ']'}) AS keyword)
SELECT keyword, count(*) FILTER (WHERE contains(nat, keyword)) AS n_rows,
       count(*) FILTER (WHERE contains(nat, keyword) AND NOT dwell) AS n_only
FROM k CROSS JOIN c GROUP BY keyword
"""

CONTACT_QUALITY_SQL = f"""
WITH m AS (SELECT *,
             (CASE WHEN contains(email, '@') AND contains(email, '.') THEN {sqltext.strip('email')} ELSE '' END) <> ''
               AS e,
             coalesce(regexp_matches(mobile, '[0-9]'), false) AS p,
             {sqltext.strip("concat_ws(' ', architect_name, architect_address, architect_email)")} <> '' AS a
           FROM ({_VALID}) WHERE pool IS NOT NULL)
SELECT source_file, count(*) AS leads, count(*) FILTER (WHERE e) AS with_email,
       count(*) FILTER (WHERE p) AS with_phone, count(*) FILTER (WHERE a) AS with_architect,
       count(*) FILTER (WHERE e AND p AND a) AS complete
FROM m GROUP BY source_file
"""

AREA_COVERAGE_GAPS_SQL = f"""
SELECT match_key AS area_key, count(*) AS n_rows, count(DISTINCT source_file) AS n_files, min(area_name) AS sample_area
FROM ({_VALID}) WHERE pool IS NULL AND match_key <> '' GROUP BY match_key
"""

DISTINCT_APPLICANTS_SQL = f"""
SELECT owner, count(DISTINCT CASE WHEN a <> '' THEN a END) AS est_applicants
FROM (SELECT owner, lower(regexp_replace({sqltext.strip('applicant_name')}, '{sqltext.WS}+', ' ', 'g')) AS a
      FROM ({_VALID}) WHERE pool IS NOT NULL)
GROUP BY owner
"""

POOL_FAIRNESS_SQL = f"""
WITH m AS (SELECT * FROM ({_VALID}) WHERE pool IS NOT NULL AND is_shared),
mem AS (SELECT pool, member, CAST(min(idx) - 1 AS INTEGER) AS member_index
        FROM (SELECT DISTINCT pool, unnest(members) AS member, unnest(range(1, len(members) + 1)) AS idx FROM m)
        GROUP BY ALL),
c AS (SELECT pool, owner AS member, count(*) AS n FROM m GROUP BY ALL),
j AS (SELECT mem.pool, mem.member, mem.member_index, coalesce(c.n, 0) AS n_leads
      FROM mem LEFT JOIN c USING (pool, member))
SELECT pool AS pool_key, member, member_index, n_leads,
       max(n_leads) OVER (PARTITION BY pool) - min(n_leads) OVER (PARTITION BY pool) AS spread
FROM j
"""

MONTHLY_OWNER_LEADS_SQL = f"""
WITH m AS (SELECT owner, {sqltext.permit_date('permit_date')} AS d FROM ({_VALID}) WHERE pool IS NOT NULL)
SELECT owner, CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(d AS DATE) IS NOT NULL
                   THEN substr(d, 1, 7) END AS month,
       count(*) AS leads
FROM m GROUP BY ALL
"""

AREA_HEAVY_HITTERS_SQL = f"""
SELECT area_key, count(*) AS est_rows, CAST(row_number() OVER (ORDER BY count(*) DESC, area_key) AS INTEGER) AS rank
FROM (SELECT {sqltext.match_key('area_name')} AS area_key FROM ({sqltext.CLEAN_ROWS})) WHERE area_key <> ''
GROUP BY area_key ORDER BY rank LIMIT 20
"""

UNIT_QUANTILES_SQL = f"""
WITH u AS (SELECT owner, {sqltext.units('dwelling_info')} AS units FROM ({_VALID}) WHERE pool IS NOT NULL),
r AS (SELECT owner, units, row_number() OVER (PARTITION BY owner ORDER BY units) AS place, count(*) OVER (PARTITION BY owner) AS n
      FROM u WHERE units IS NOT NULL)
SELECT owner, any_value(n) AS n, {", ".join(f"max(units) FILTER (WHERE place = ceil({p} * n / 100.0)) AS p{p}" for p in (50, 90, 99))}
FROM r GROUP BY owner
"""
