"""The shared stages of an import run, built once per job as one logical plan."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadwright.operators.qualify import qualified_rows
from leadwright.operators.routing import assign_owners, resolve_owner, route_territory
from leadwright.schema import BATCH_SIZE, BUSINESS_COLUMNS, DEFAULT_REFERENCE, KEY_COLUMNS
from leadwright.sources.tables import Tables, landed_rows, with_null_tokens


def latest_arrival(workbooks: DataFrame) -> dt.datetime | None:
    """The run time used when none is given: the latest workbook arrival.

    Using the data rather than the wall clock keeps reruns on the same inputs identical.
    """
    return workbooks.agg(F.max("arrived_at")).first()[0]


@dataclass
class ImportRun:
    """Stages of one run over the landed tables.

    valid_only keeps only rows of files whose workbook has every required header.
    conform applies the header defaults of conform_columns (needed by the lead layout).
    carry names the business columns later steps read; only those (with the key) go
    through the balancing shuffle, because its persisted result is not column-pruned.
    None carries every column. "landed_area" names the area cell as landed, before
    missing-value words became null.
    """

    tables: Tables
    valid_only: bool = True
    conform: bool = False
    run_ts: dt.datetime | None = None
    reference: str = DEFAULT_REFERENCE
    size: int = BATCH_SIZE
    carry: tuple[str, ...] | None = None
    _persisted: list = field(default_factory=list, repr=False)

    @cached_property
    def run_ts_col(self) -> Column:
        ts = self.run_ts if self.run_ts is not None else latest_arrival(self.tables.workbooks())
        if ts is None:
            ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return F.lit(ts).cast("timestamp")

    @cached_property
    def rows(self) -> DataFrame:
        """Landed permit rows after header defaults and null tokens (replays still present)."""
        rows = landed_rows(self.tables.permits(), self.tables.workbooks(), self.valid_only, self.conform)
        return with_null_tokens(rows.withColumn("landed_area", F.col("area_name")))

    @cached_property
    def qualified(self) -> DataFrame:
        return qualified_rows(self.rows)

    @cached_property
    def balanced(self) -> DataFrame:
        """One row per distinct qualified row with pool, owner, part, pool_rank and seq."""
        rows = self.qualified
        if self.carry is not None:
            wanted = set(self.carry) | {"area_name"}
            rows = rows.select(*KEY_COLUMNS, *[c for c in [*BUSINESS_COLUMNS, "landed_area"] if c in wanted])
        return assign_owners(route_territory(rows, self.tables.territories()), persisted=self._persisted)

    def release(self) -> None:
        """Free the balanced rows that the session keeps for this run."""
        while self._persisted:
            self._persisted.pop().unpersist()

    @cached_property
    def matched(self) -> DataFrame:
        """Distinct matched rows with their balanced owner and its CRM id."""
        return resolve_owner(self.balanced.where(F.col("pool").isNotNull()), self.tables.owners())

    @cached_property
    def unmatched(self) -> DataFrame:
        return self.balanced.where(F.col("pool").isNull())
