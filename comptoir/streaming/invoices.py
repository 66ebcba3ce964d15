"""Incremental invoice ingestion: daily CSV files enriched as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.invoices import enrich_invoices
from ..sources.files import EXACT_TEXT
from ..sources.schemas import INVOICE_FILE_SCHEMA


def start_invoice_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_batch: int | None = None,
):
    """Enrich each new daily invoice file and append its rows to the Parquet table ``table_dir``.

    Files are read with their header, every column as text; ``file_name`` is the file's name
    and ``Created_dt`` the time its batch was processed. The file sink commits each batch
    exactly once, and the checkpoint remembers the files taken, so a restart neither loses
    nor repeats a file.
    """
    reader = spark.readStream.schema(INVOICE_FILE_SCHEMA).options(**EXACT_TEXT).option("header", "true").option("multiLine", "true")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    raw = reader.csv(landing_dir).withColumn("file_name", F.col("_metadata.file_name"))
    writer = (
        enrich_invoices(raw)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("invoice_ingest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows committed so far by the ingest stream."""
    return spark.read.parquet(table_dir)
