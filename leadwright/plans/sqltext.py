"""DuckDB SQL pieces that state the business rules a second, independent way.

The reference SQL of a job (a constant named after what it computes, next to the job)
is built from these pieces and runs over views named after the landed tables. Tests run
it in DuckDB and compare its rows with the Spark job's rows.
"""

from __future__ import annotations

from leadwright.schema import (
    BUSINESS_COLUMNS,
    COMPANY_MARKERS,
    EMPTY_WORDS,
    NULL_TOKENS,
    QUALIFYING_KEYWORDS,
    REQUIRED_HEADERS,
)

# The characters Python's str.isspace() accepts, as an RE2 class body.
WS_CHARS = r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
WS = f"[{WS_CHARS}]"


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def in_list(values: list[str]) -> str:
    return "(" + ", ".join(q(v) for v in values) + ")"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def nt(x: str) -> str:
    """Null for spreadsheet missing-value tokens."""
    return f"(CASE WHEN {x} IN {in_list(NULL_TOKENS)} THEN NULL ELSE {x} END)"


def blank(x: str) -> str:
    return f"coalesce({strip(x)} = '', true)"


def match_key(x: str) -> str:
    inner = f"regexp_replace(lower({strip(x)}), '[^\\p{{L}}\\p{{N}}_{WS_CHARS}]', '', 'g')"
    return f"coalesce(regexp_replace({inner}, '{WS}+', ' ', 'g'), '')"


def clean_value(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR lower({strip(x)}) IN {in_list(EMPTY_WORDS)} THEN '' ELSE {strip(x)} END)"


def as_text(x: str) -> str:
    return f"coalesce({strip(x)}, '')"


def keyword_hit(x: str) -> str:
    return "coalesce(" + " OR ".join(f"contains(lower({x}), {q(k)})" for k in QUALIFYING_KEYWORDS) + ", false)"


def company(x: str) -> str:
    return "coalesce(" + " OR ".join(f"contains(upper({x}), {q(k)})" for k in COMPANY_MARKERS) + ", false)"


def units(x: str) -> str:
    run = f"regexp_extract({x}, '[0-9]+')"
    return (
        f"(CASE WHEN {clean_value(x)} = '' THEN 0::BIGINT WHEN {run} = '' THEN 0::BIGINT "
        f"ELSE TRY_CAST({run} AS BIGINT) END)"
    )


def first_number(x: str) -> str:
    run = f"regexp_extract({x}, '[0-9]+')"
    return f"(CASE WHEN {x} IS NULL THEN '' WHEN {run} = '' THEN '0' ELSE {run} END)"


def permit_date(x: str) -> str:
    return f"""(CASE WHEN {clean_value(x)} = '' THEN NULL
        ELSE coalesce(CASE WHEN length({x}) = 10 AND regexp_full_match({x}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
                           THEN strftime(try_strptime({x}, '%d-%m-%Y'), '%Y-%m-%d') END,
                      {clean_value(x)}) END)"""


def application_date(x: str) -> str:
    return f"""(CASE WHEN {clean_value(x)} = '' THEN NULL
        ELSE coalesce(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                           THEN strftime(try_strptime({x}, '%d/%m/%Y'), '%Y-%m-%d') END,
                      {clean_value(x)}) END)"""


def iso_timestamp(x: str) -> str:
    return f"""coalesce(
         CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
              THEN strftime(try_strptime({x}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%dT%H:%M:%S') || '+05:30' END,
         CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN strftime(try_strptime({x}, '%Y-%m-%d'), '%Y-%m-%d') END,
         {x}, '')"""


def words(x: str) -> str:
    """The trimmed text split on whitespace runs."""
    return f"string_split_regex({strip(x)}, '{WS}+')"


def owner_names(o: str) -> tuple[str, str]:
    """(first, last) of an owner name, ('Digital', 'Lead') when missing."""
    so, wo = strip(o), words(o)
    first = (
        f"(CASE WHEN {blank(o)} THEN 'Digital' WHEN len({wo}) = 1 THEN {so} "
        f"ELSE substr({wo}[1], 1, 40) END)"
    )
    last = (
        f"(CASE WHEN {blank(o)} THEN 'Lead' WHEN len({wo}) = 1 THEN 'Digital Lead' "
        f"ELSE array_to_string({wo}[2:], ' ') END)"
    )
    return first, last


def applicant_names(a: str, o: str) -> tuple[str, str]:
    """(first, last) of an applicant, falling back to the owner's names."""
    sa, wa = strip(a), words(a)
    of, ol = owner_names(o)
    use_owner = f"({blank(a)} OR (length({sa}) > 40 AND {company(sa)}))"
    first = (
        f"(CASE WHEN {use_owner} THEN {of} WHEN length({sa}) > 40 THEN substr({sa}, 1, 40) "
        f"WHEN len({wa}) = 1 THEN {sa} ELSE {wa}[1] END)"
    )
    last = (
        f"(CASE WHEN {use_owner} THEN {ol} WHEN length({sa}) > 40 OR len({wa}) = 1 THEN 'Digital Lead' "
        f"ELSE array_to_string({wa}[2:], ' ') END)"
    )
    return first, last


VALID_FILES = (
    "SELECT source_file FROM workbooks WHERE "
    + " AND ".join(f"list_contains(headers, {q(h)})" for h in REQUIRED_HEADERS)
)

# Distinct permit rows with null tokens applied to every business column.
CLEAN_ROWS = (
    "SELECT source_file, row_id, area_name AS landed_area, "
    + ", ".join(f"{nt(c)} AS {c}" for c in BUSINESS_COLUMNS)
    + " FROM (SELECT DISTINCT * FROM permits)"
)

def rules(territories: str) -> str:
    """One rule per key: the pool of the smallest rule_order, parsed into members."""
    return f"""
SELECT k AS match_key,
       CASE WHEN contains(pool, '/') THEN array_to_string(list_transform(string_split(pool, '/'), lambda x: {strip('x')}), ' / ')
            ELSE pool END AS pool,
       contains(pool, '/') AS is_shared,
       list_transform(string_split(pool, '/'), lambda x: {strip('x')}) AS members
FROM (SELECT {match_key('area')} AS k, arg_min(pool, rule_order) AS pool
      FROM {territories} GROUP BY 1) WHERE k <> ''
"""


def balanced(valid_only: bool, territories: str = "territories") -> str:
    """Distinct qualified rows with match_key, pool, owner and delivery seq, by direct windows."""
    files = f"WHERE source_file IN ({VALID_FILES})" if valid_only else ""
    return f"""
WITH c AS (SELECT * FROM ({CLEAN_ROWS}) {files}),
qr AS (SELECT * EXCLUDE (owner) FROM c WHERE NOT {blank('dwelling_info')} OR {keyword_hit('nature')}),
rt AS (SELECT qr.*, {match_key('qr.area_name')} AS match_key FROM qr),
ro AS (SELECT rt.*, r.pool, r.is_shared, r.members FROM rt LEFT JOIN ({rules(territories)}) r ON rt.match_key = r.match_key),
rk AS (SELECT ro.*,
         row_number() OVER (PARTITION BY source_file, pool ORDER BY row_id) - 1 AS r,
         count(*) OVER (PARTITION BY source_file, pool) AS n,
         min(row_id) OVER (PARTITION BY source_file, pool) AS first_row,
         len(members) AS k FROM ro),
ix AS (SELECT rk.*, n // k AS qq, n % k AS mm FROM rk),
bal AS (SELECT ix.*,
          CASE WHEN pool IS NULL THEN NULL
               WHEN NOT is_shared THEN members[1]
               WHEN r < mm * (qq + 1) THEN members[(r // (qq + 1)) + 1]
               ELSE members[(mm + (r - mm * (qq + 1)) // qq) + 1] END AS owner
        FROM ix),
ord AS (SELECT bal.*,
          CASE WHEN pool IS NULL THEN NULL ELSE
            row_number() OVER (PARTITION BY source_file, pool IS NULL
                               ORDER BY is_shared, CASE WHEN is_shared THEN first_row ELSE 0 END, row_id) - 1 END AS seq
        FROM bal)
SELECT * FROM ord
"""
