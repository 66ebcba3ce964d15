"""Running word counts over text files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.text import word_count
from . import batches


def start_word_count_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_batch: int | None = None,
    max_bytes_per_batch: int | None = None,
):
    """Count the words of every new text file; store the updated counts once per batch.

    The checkpoint records which files were taken and the running counts, so after a restart
    no file is counted twice or missed. A batch can be bounded by its files or by their bytes, not
    both; bytes suit small files, of which a batch then takes many.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    counts = word_count(reader.load(landing_dir))
    return batches.start(counts, table_dir, checkpoint_dir, available_now, "word_count_stream")


def read_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current counts: ``texte`` and ``valeur``."""
    return batches.latest(spark, table_dir, ["texte"], ["valeur"])
