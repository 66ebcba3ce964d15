"""File sinks: CSV folders, per-key CSV exports, plain text and multi-location delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Writer options that keep text exactly as it is (no trimming) and quote RFC 4180 style.
EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def csv_sink(df: DataFrame, path: str, sep: str = ",") -> None:
    """Replace ``path`` with a folder of headed CSV files, one per writing task."""
    df.write.mode("overwrite").options(**EXACT_TEXT).option("sep", sep).option("header", "true").csv(path)


def csv_sink_partitioned(df: DataFrame, path: str, key: str, folder_column: str = "department", sep: str = ";") -> None:
    """Headed CSVs per non-null ``key`` value, in a folder ``<folder_column>=<value>``.

    The key also stays as a column inside the files. Only the folders of keys present in
    ``df`` are replaced; the others are left as they were. A small key is one file. Adaptive
    execution splits a key with more data than ``spark.sql.adaptive.advisoryPartitionSizeInBytes``
    among several tasks, each of which writes a file, even when its rows are copies of one row.
    """
    # the folder's name is added after the exchange, which then carries the key once
    dealt = df.where(F.col(key).isNotNull()).hint("rebalance", F.col(key))
    (
        dealt.withColumn(folder_column, F.col(key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**EXACT_TEXT)
        .option("sep", sep)
        .option("header", "true")
        .partitionBy(folder_column)
        .csv(path)
    )


def publish(df: DataFrame, paths: Sequence[str], key: str, folder_column: str = "department", sep: str = ";") -> None:
    """Deliver one per-key export (as :func:`csv_sink_partitioned`) to each of several locations."""
    for path in paths:
        csv_sink_partitioned(df, path, key, folder_column, sep)


def as_tuple_lines(df: DataFrame) -> DataFrame:
    """Each row written as one ``(a,b,c)`` text line, nulls as ``null``, without escaping."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")")).alias("value"))


def text_sink(lines: DataFrame, path: str) -> None:
    """Write a one-column text DataFrame as plain text, one row per line.

    Fails when ``path`` already exists, so an earlier export is never replaced by accident.
    """
    lines.write.mode("errorifexists").text(path)
