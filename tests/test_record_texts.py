"""JSON texts that jobs build, and suggested rules, against plain Python. All rows are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from leadwright.plans import audits, cells, delivery, followup, routing
from leadwright.schema import BUSINESS_COLUMNS, HEADER_OF, LEAD_TRIGGERS, PERMIT_TRIGGERS
from support import data_dir


@pytest.mark.parametrize("outbox,records,triggers", [
    (delivery.permit_outbox, delivery.permit_records, PERMIT_TRIGGERS), (delivery.lead_outbox, delivery.leads, LEAD_TRIGGERS),
])
def test_bodies_hold_the_records_of_their_rows(spark, outbox, records, triggers):
    tables = data_dir("sf0.001")
    rows = {(r["source_file"], r["row_id"]): r.asDict(recursive=True) for r in records(spark, tables).collect()}
    for body in outbox(spark, tables).collect():
        text = json.loads(body["body"])
        assert list(text) == ["data", "trigger"] and text["trigger"] == list(triggers)
        assert body["n_records"] == len(body["row_ids"]) == len(text["data"])
        for row_id, record in zip(body["row_ids"], text["data"]):
            row = rows.pop((body["source_file"], row_id))
            assert record == {k: v for k, v in row.items() if v is not None and k not in ("source_file", "row_id")}
    assert not rows


def test_sparse_records_name_cells_by_header(spark):
    tables = data_dir("odd")
    want = {(r["source_file"], r["row_id"]): {HEADER_OF[c]: r[c] for c in BUSINESS_COLUMNS if r[c] is not None}
            for r in cells.null_tokens(spark, tables).collect()}
    got = cells.sparse_records(spark, tables).collect()
    assert len(got) == len(want) and all(json.loads(r["record"]) == want[r["source_file"], r["row_id"]] for r in got)


def test_records_without_empty_fields(spark):
    tables = data_dir("odd")
    want = {(r["source_file"], r["row_id"]): {c: r[c] for c in BUSINESS_COLUMNS if (r[c] or "").strip()}
            for r in cells.null_tokens(spark, tables).collect()}
    got = cells.drop_empty_fields(spark, tables).collect()
    assert len(got) == len(want) and all(json.loads(r["record"]) == want[r["source_file"], r["row_id"]] for r in got)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_rules_are_the_nearest(spark):
    tables = data_dir("sf0.01")
    rules = routing.first_rule_wins(spark, tables).collect()
    got = audits.suggest_territory(spark, tables).collect()
    assert any(r["suggested_key"] for r in got)
    for r in got:
        best = min((distance(r["area_key"], x["area_key"]), x["rule_order"], x["area_key"], x["pool"]) for x in rules)
        want = (best[0], best[2], best[3]) if best[0] <= 2 else (None, None, None)
        assert (r["distance"], r["suggested_key"], r["pool"]) == want


def test_unchanged_or_respelled_rules_change_nothing(spark, tmp_path):
    tables = data_dir("sf0.001")
    for name in ("permits", "workbooks", "territories"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tables}/{name}.parquet")
    rules = spark.read.parquet(f"{tables}/territories.parquet")
    respelled = rules.select((F.col("rule_order") * 3 + 7).alias("rule_order"), F.concat(F.lit(" "), F.upper("area"), F.lit(" ")).alias("area"), "pool")
    respelled.write.parquet(f"{tmp_path}/proposed_territories.parquet")
    assert followup.rule_change_impact(spark, str(tmp_path)).count() == 0
