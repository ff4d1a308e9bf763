"""Current state of CRM leads from exports that hold several versions per lead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ["id", "First_Name", "Last_Name", "owner_name", "owner_id", "Modified_Time"]


def _flat(snapshot: DataFrame) -> DataFrame:
    cols = snapshot.columns
    if "owner_name" in cols:
        return snapshot.select(*STATE_COLUMNS)
    return snapshot.select(
        "id",
        "First_Name",
        "Last_Name",
        F.col("Owner.name").alias("owner_name"),
        F.col("Owner.id").alias("owner_id"),
        "Modified_Time",
    )


def _preference() -> Column:
    """Smallest is best: latest time, then smallest owner, first and last name, nulls last."""
    return F.struct(
        (-F.unix_micros("Modified_Time")).alias("_t"),
        F.col("owner_name").isNull().alias("_on"),
        F.col("owner_name").alias("_o"),
        F.col("First_Name").isNull().alias("_fn"),
        F.col("First_Name").alias("_f"),
        F.col("Last_Name").isNull().alias("_ln"),
        F.col("Last_Name").alias("_l"),
        F.col("owner_id").isNull().alias("_in"),
        F.col("owner_id").alias("_i"),
        F.col("Modified_Time").alias("_m"),
    )


def latest_versions(snapshot: DataFrame, with_versions: bool = True) -> DataFrame:
    """One row per lead id: its preferred version, and how many distinct versions it has.

    A min over a struct is a partial aggregation, so a lead with very many versions is
    reduced on the map side rather than sorted inside one task.
    """
    rows = _flat(snapshot).distinct()
    aggs = [F.min(_preference()).alias("_p")]
    if with_versions:
        aggs.append(F.count("*").alias("versions"))
    best = rows.groupBy("id").agg(*aggs)
    out = [
        "id",
        F.col("_p._f").alias("First_Name"),
        F.col("_p._l").alias("Last_Name"),
        F.col("_p._o").alias("owner_name"),
        F.col("_p._i").alias("owner_id"),
        F.col("_p._m").alias("Modified_Time"),
    ]
    if with_versions:
        out.append("versions")
    return best.select(*out)


def merge_state(state: DataFrame | None, export: DataFrame) -> DataFrame:
    """Merge one export into the current state: per id the preferred version survives.

    The preference is a total order, so merging is idempotent and independent of order.
    """
    incoming = _flat(export)
    both = incoming if state is None else state.select(*STATE_COLUMNS).unionByName(incoming)
    return latest_versions(both, with_versions=False)
