"""Running totals kept by a streaming aggregation and stored per micro-batch.

The stream aggregates with Spark's state store (checkpointed, so totals survive a restart)
in update mode: each micro-batch emits the new running totals of the keys it touched. Those
rows are written into the partition ``batch_id=<n>`` of a Parquet table, replacing it if the
batch is replayed after a failure, so the table is updated once per batch and never counts a
row twice. No watermark is set, so no row is ever dropped as late. The current totals are,
per key, the row of the latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(rows: DataFrame, batch_id: int, table_dir: str) -> None:
    """Replace the ``batch_id`` partition of ``table_dir`` with ``rows``."""
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(table_dir)
    )


def start(
    totals: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True, name: str | None = None
):
    """Start writing a streaming aggregate's updated totals to ``table_dir`` once per batch.

    With ``available_now`` the stream processes every file present and stops; otherwise it
    keeps polling for new files.
    """
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda rows, batch_id: write_batch(rows, batch_id, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest(spark: SparkSession, table_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current totals: for each key, the values written by the latest batch that touched it."""
    rows = spark.read.parquet(table_dir)
    return rows.groupBy(*keys).agg(*[F.max_by(v, BATCH_COLUMN).alias(v) for v in values])


def snapshot(spark: SparkSession, table_dir: str, keys: Sequence[str], values: Sequence[str], out_dir: str) -> None:
    """Write the current totals of ``table_dir`` as a plain table at ``out_dir`` (replaced).

    Readers that need the totals often can read this snapshot instead of resolving the
    latest row per key over every stored batch.
    """
    latest(spark, table_dir, keys, values).write.mode("overwrite").parquet(out_dir)
