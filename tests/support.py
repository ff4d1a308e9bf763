"""Helpers shared by the tests: table folders, a DuckDB view set and row comparison.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["permits", "workbooks", "territories", "proposed_territories", "owners", "responses", "lead_snapshot"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table, timestamps in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr
    )


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same_rows(left, right, label=""):
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)}"
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{label}: first differences {diffs[:5]}"
