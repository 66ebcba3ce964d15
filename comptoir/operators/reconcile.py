"""Comparison of order headers with the order lines they sum up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import cents, exact_decimal, whole_number


def reconcile_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order id of either table: header values, exact sums of the lines, and whether they agree.

    Repeated rows count once. Lines whose order id is no integer share one row with a null id. They are
    summed within each task first, so neither they nor a hot order gather in one place. An agreement
    is null where one side has no value; totals agree when they are equal to the cent.
    """
    headers = orders.select(
        "orderid", F.lit(True).alias("has_header"), F.col("numorderlines").alias("header_lines"),
        F.col("numunits").alias("header_units"), F.col("totalprice").alias("header_total"),
    ).distinct()
    kept = lines.select("orderlineid", "orderid", "numunits", "totalprice").distinct()
    summed = kept.groupBy(whole_number(F.col("orderid")).alias("line_order")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(exact_decimal(F.col("numunits"))).alias("line_units"), F.sum(exact_decimal(F.col("totalprice"))).alias("line_total"),
    )
    both = headers.join(summed, F.col("orderid") == F.col("line_order"), "full_outer").withColumn("lines", F.coalesce("lines", F.lit(0)))
    return both.select(
        F.coalesce("orderid", "line_order").alias("orderid"), F.coalesce("has_header", F.lit(False)).alias("has_header"),
        "header_lines", "lines", "header_units", F.col("line_units").cast("double").alias("line_units"),
        "header_total", F.col("line_total").cast("double").alias("line_total"),
        (F.col("header_lines") == F.col("lines")).alias("lines_agree"),
        (F.col("header_units") == F.col("line_units")).alias("units_agree"),
        (cents(F.col("header_total")) == F.round("line_total", 2)).alias("total_agree"),
    )
