"""Landed tables: reading them, removing replayed rows, header checks and column defaults."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.functions.text import null_tokens
from leadwright.operators.joins import checked_broadcast
from leadwright.schema import (
    ABSENT_HEADER_DEFAULTS,
    BUSINESS_COLUMNS,
    HEADER_OF,
    KEY_COLUMNS,
    REQUIRED_HEADERS,
)


@dataclass(frozen=True)
class Tables:
    """The landed tables of one folder, each stored as '<folder>/<name>.parquet'."""

    spark: SparkSession
    root: str
    frames: dict = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """The same tables with some replaced by given DataFrames (a micro-batch, say)."""
        return replace(self, frames={**self.frames, **frames})

    def permits(self) -> DataFrame:
        return self.read("permits")

    def workbooks(self) -> DataFrame:
        return self.read("workbooks")

    def territories(self) -> DataFrame:
        return self.read("territories")

    def owners(self) -> DataFrame:
        return self.read("owners")

    def responses(self) -> DataFrame:
        return self.read("responses")

    def lead_snapshot(self) -> DataFrame:
        return self.read("lead_snapshot")


def distinct_rows(df: DataFrame, keys: list[str] = KEY_COLUMNS) -> DataFrame:
    """One row per key. Rows equal in the key are landing replays of each other.

    Rows are dealt out by key first. Otherwise each task would also sort all it reads of the
    table, whose compressed files grow to many times their size in memory.
    """
    return df.repartition(*keys).dropDuplicates(keys)


def with_null_tokens(df: DataFrame, columns: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Turn spreadsheet missing-value words into nulls in the business columns."""
    return df.withColumns({c: null_tokens(c) for c in columns if c in df.columns})


def missing_headers(headers: str = "headers") -> F.Column:
    """The required headers absent from a header row, in reporting order."""
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    return F.filter(required, lambda h: ~F.array_contains(F.col(headers), h))


def validate_input(workbooks: DataFrame) -> DataFrame:
    """One row per workbook: ok, the missing required headers in order, and a message."""
    missing = missing_headers("headers")
    return workbooks.select(
        "source_file",
        (F.size(missing) == 0).alias("ok"),
        missing.alias("missing"),
        F.when(
            F.size(missing) > 0,
            F.concat(F.lit("Missing required column: "), F.array_join(missing, ", ")),
        ).alias("message"),
    )


def file_profile(workbooks: DataFrame) -> DataFrame:
    """One small row per workbook: header validity and, per known column, whether its
    header is present. Computed once per file so rows only look up booleans."""
    return workbooks.select(
        "source_file",
        (F.size(missing_headers("headers")) == 0).alias("_ok"),
        *[F.array_contains("headers", HEADER_OF[c]).alias(f"_has_{c}") for c in BUSINESS_COLUMNS],
    )


def valid_files(workbooks: DataFrame) -> DataFrame:
    """The names of workbooks that carry every required header."""
    return validate_input(workbooks).where("ok").select("source_file")


def only_valid_files(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Keep rows of files that passed header validation (files absent from workbooks drop)."""
    return rows.join(checked_broadcast(valid_files(workbooks), bound=workbooks), "source_file", "left_semi")


def landed_rows(permits: DataFrame, workbooks: DataFrame, valid_only: bool, conform: bool) -> DataFrame:
    """Permit rows joined once with their file's header profile.

    valid_only keeps rows of files that passed validation; conform applies the defaults
    of headers the file lacks ('Not Provided' for architect_mobile, null otherwise).
    Rows of files absent from workbooks keep their values (and are not valid).
    """
    if not (valid_only or conform):
        return permits
    profile = checked_broadcast(file_profile(workbooks), bound=workbooks)
    how = "inner" if valid_only else "left"
    joined = permits.join(profile, "source_file", how)
    if valid_only:
        joined = joined.where("_ok")
    cols = []
    for c in BUSINESS_COLUMNS:
        if conform:
            keep = F.coalesce(F.col(f"_has_{c}"), F.lit(True))
            cols.append(F.when(keep, F.col(c)).otherwise(F.lit(ABSENT_HEADER_DEFAULTS.get(c))).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*KEY_COLUMNS, *cols)


def conform_columns(permits: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Give every row the full column set, with defaults for headers its file lacks.

    A column whose header is missing from the file's header row takes its default
    ('Not Provided' for architect_mobile, null otherwise). Rows of files that are not
    in workbooks keep their values.
    """
    return landed_rows(permits, workbooks, valid_only=False, conform=True)
