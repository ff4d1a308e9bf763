"""Arrival streams: restarts, replays and re-sent files give the batch result exactly once.

The landing folders are built here by splitting the given workbooks and export tables
into several files, landed in two steps with a restart in between.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from support import data_dir, rows_of_spark
from leadwright.plans import delivery
from leadwright.sources.tables import Tables
from leadwright.streaming import state


def _land(spark, df, folder, name, parts):
    """Write df as `parts` parquet files named name_<i>.parquet into folder."""
    staging = tempfile.mkdtemp(prefix="stage-", dir=folder)
    df.repartition(parts).write.mode("overwrite").parquet(staging)
    written = sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))
    for i, p in enumerate(written):
        os.replace(os.path.join(staging, p), os.path.join(folder, f"{name}_{i:03d}.parquet"))


def test_lead_state_is_order_independent_and_replay_safe(spark):
    tables_dir = data_dir("sf0.01")
    t = Tables(spark, tables_dir)
    exports = tempfile.mkdtemp(prefix="exports-")
    snap = t.lead_snapshot().withColumn("_m", F.month("Modified_Time"))
    for i, month in enumerate([7, 1, 12, 3, 9, 5, 11, 2, 8, 4, 10, 6]):
        part = snap.where(F.col("_m") == month).drop("_m")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(exports, f"_tmp{i}"))
        produced = [p for p in os.listdir(os.path.join(exports, f"_tmp{i}")) if p.endswith(".parquet")]
        for p in produced:
            os.replace(os.path.join(exports, f"_tmp{i}", p), os.path.join(exports, f"export_{i:02d}_{p}"))
    state_dir = os.path.join(tempfile.mkdtemp(prefix="state-"), "leads")
    state.upsert_exports(spark, exports, state_dir, pattern="export_*.parquet")
    replay = sorted(p for p in os.listdir(exports) if p.startswith("export_"))[0]
    with open(os.path.join(exports, replay), "rb") as src, open(os.path.join(exports, "export_99_replay.parquet"), "wb") as dst:
        dst.write(src.read())
    got = state.upsert_exports(spark, exports, state_dir, pattern="export_*.parquet")
    want = delivery.latest_lead_snapshot(spark, tables_dir).drop("versions")
    cols = want.columns
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)
