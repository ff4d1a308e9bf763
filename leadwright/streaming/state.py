"""A current-state table of CRM leads, merged in place from successive exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.operators.snapshots import STATE_COLUMNS, merge_state
from leadwright.sources.files import exists

SNAPSHOT_SCHEMA = (
    "id STRING, First_Name STRING, Last_Name STRING, Owner STRUCT<name: STRING, id: STRING>, "
    "Modified_Time TIMESTAMP"
)


def merge_export(spark: SparkSession, export: DataFrame, state_dir: str, buckets: int = 64) -> None:
    """Merge one export into the state table at state_dir, keyed by lead id.

    The state is partitioned into hash buckets of id; only the buckets an export touches
    are read, merged and rewritten. The merged rows are checkpointed before the rewrite
    so the new files never depend on the files they replace. Merging keeps, per id, the
    latest Modified_Time (ties: smallest owner name, first and last name, nulls last),
    so replaying an export or merging out of order gives the same state.
    """
    incoming = export.select(
        "id",
        "First_Name",
        "Last_Name",
        F.col("Owner.name").alias("owner_name"),
        F.col("Owner.id").alias("owner_id"),
        "Modified_Time",
    )
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    incoming = incoming.withColumn("bucket", bucket)
    current = None
    if exists(state_dir):
        touched = incoming.select("bucket").distinct()
        current = spark.read.parquet(state_dir).join(F.broadcast(touched), "bucket", "left_semi")
    merged = merge_state(current, incoming.drop("bucket")).withColumn("bucket", bucket).checkpoint()
    # Each bucket's rows go to one task, or to a few if they are many, and not to a file from every task.
    (
        merged.hint("rebalance", F.col("bucket")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(state_dir)
    )


def upsert_exports(spark: SparkSession, exports_dir: str, state_dir: str, pattern: str = "*.parquet") -> DataFrame:
    """Merge every export landing in exports_dir into the state table, once each.

    An export is a Parquet file or a folder of them whose name matches pattern. All that wait
    are merged together by merge_export, as their order doesn't matter. The stream checkpoint
    records merged files, and a replayed batch leaves the state unchanged.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_export(spark, batch, state_dir)

    stream = spark.readStream.schema(SNAPSHOT_SCHEMA).parquet(f"{exports_dir}/{pattern}")
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state_dir}_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(state_dir).select(*STATE_COLUMNS)
