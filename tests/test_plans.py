"""Physical plans: lookups broadcast, cleaning stays in the JVM, windows are partitioned.

Each check reads the executed plan of a job after it has run, with adaptive execution
on, so it sees the plan Spark actually used.
"""

from __future__ import annotations

import re

from support import data_dir
from leadwright.plans import cells, delivery, reports, routing


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_routing_uses_broadcast_lookups_and_no_python(spark):
    plan = executed_plan(reports.owner_workload(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan or plan.count("BroadcastHashJoin") >= 2
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInArrow", plan)


def test_layouts_and_answers_stay_in_the_jvm(spark):
    for df in (
        delivery.permit_outbox(spark, data_dir("sf0.01")),
        delivery.leads(spark, data_dir("sf0.01")),
        delivery.parse_responses(spark, data_dir("sf0.01")),
        cells.match_key(spark, data_dir("sf0.01")),
    ):
        plan = executed_plan(df)
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)


def test_every_window_has_a_partition_key(spark):
    plan = executed_plan(routing.delivery_order(spark, data_dir("sf0.01")))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    assert specs
    assert all(s.split(",")[0].strip().startswith("source_file") for s in specs)


def test_scan_reads_only_needed_columns(spark):
    df = cells.match_key(spark, data_dir("sf0.01"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.replace(":string", "").replace(":bigint", "").split(",")) <= {"source_file", "row_id", "area_name"} for s in schemas)
