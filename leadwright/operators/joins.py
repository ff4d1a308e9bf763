"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 100_000


def checked_broadcast(
    small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Mark a lookup table for broadcast only when it has at most max_rows rows.

    The rows are counted on `bound` when given: a table the lookup is derived from
    without adding rows (its source before grouping, filtering or projecting), whose
    count is then a proven upper bound and, for a stored table, read from file metadata.
    Beyond the limit the table is returned unmarked and Spark plans a shuffle join,
    where adaptive execution still splits skewed partitions.
    """
    n = (bound if bound is not None else small).limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
