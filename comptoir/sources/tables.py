"""Parquet tables stored one folder per table under a common directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from .schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``; filters and projections reach the scan.

    Known tables are read with their declared schema, which spares a schema-inference job per
    read; other tables take the schema stored in their files.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the session's shared folder and read it back.

    Nothing is computed twice, and a lost executor costs at most a new read.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
