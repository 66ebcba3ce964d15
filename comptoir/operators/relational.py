"""Generic relational steps: previews, emptiness, appends, counts and distinct keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_rows(df: DataFrame, n: int = 15, order_by: str | Column | None = None) -> DataFrame:
    """A preview of ``n`` rows: the first ``n`` by ``order_by``, or any ``n`` without it.

    Ordered previews run as a per-partition top-n followed by a merge of those small lists,
    never as a full sort.
    """
    return (df if order_by is None else df.orderBy(order_by)).limit(n)


def is_empty(df: DataFrame) -> DataFrame:
    """One row, ``empty``: whether ``df`` has no rows.

    Spark reads one partition first and widens the search only while no row has been found, so a
    table with rows costs about one task.
    """
    return df.sparkSession.range(1).select(F.lit(not df.select(F.lit(1)).take(1)).alias("empty"))


def union_all(*frames: DataFrame) -> DataFrame:
    """Append tables by column position, keeping repeated rows."""
    return reduce(DataFrame.union, frames)


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_non_null(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-null values of one column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def constant_column(df: DataFrame, name: str, value=50) -> DataFrame:
    """Add a column holding the same literal on every row."""
    return df.withColumn(name, F.lit(value))


def keep_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not null."""
    return df.where(F.col(column).isNotNull())


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``."""
    return df.where(F.col(column) == F.lit(value))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, for instance to keep two tables' columns apart before a join."""
    return df.withColumnsRenamed(mapping)


def project_alias(df: DataFrame, aliases: list[tuple[str, str]]) -> DataFrame:
    """Select columns under new names, in the given order; a column may be selected twice."""
    return df.select([F.col(source).alias(target) for source, target in aliases])
