"""Relational database sources over JDBC.

The caller supplies the URL and credentials; nothing here stores either. Large tables can be
read in parallel ranges of a numeric column, and aggregates can be pushed to the database as a
subquery so only the summary crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A whole database table.

    With ``partition_column`` and its bounds, the read is split into ``num_partitions`` ranges
    read by parallel tasks; the bounds only decide the split, every row is still read once.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def jdbc_query_scan(
    spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """The result of a query that the database itself evaluates (sent as a derived table)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for name, value in (properties or {}).items():
        reader = reader.option(name, value)
    return reader.load()


def revenue_by_city_query(table: str) -> str:
    """Database-side total order value per state and city, each order rounded to whole units."""
    return (
        "SELECT state, city, "
        "SUM(ROUND(numunits * CAST(totalprice AS DECIMAL(18, 2)), 0)) AS commandes_totales "
        f"FROM {table} GROUP BY state, city"
    )


def db_revenue_by_city(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Total order value per state and city, aggregated inside the database."""
    totals = jdbc_query_scan(spark, url, revenue_by_city_query(table), properties)
    return totals.selectExpr("state", "city", "CAST(commandes_totales AS DOUBLE) AS commandes_totales")
