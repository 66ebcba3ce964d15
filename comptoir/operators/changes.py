"""Month-to-month changes in sales, split into what units sold and what prices contributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rounded half away from zero by whole numbers, as a quotient of decimals would be cut before it is rounded.
_VOLUME_CENTS = """
CAST(sign(_cents * (units - previous_units)) AS INT) * ((2 * abs(_cents * (units - previous_units)) + previous_units) div (2 * previous_units))
"""


def change_drivers(sales: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and month: units and amount, those of the month before, and the two parts of the change.

    ``sales`` has ``key``, ``month`` (its first day), decimal ``units`` above 0 and decimal ``amount``. The
    months run from the one after the first sale of all to that of the last; a key has a row if it sold in
    the month or the one before. ``volume_effect`` is what the change in units would have brought at last
    month's average price (all of the amount where nothing was sold then), ``price_effect`` the rest.

    Each month's sums are handed on to the next month and added up there, so no key's history meets in one task.
    """
    monthly = sales.groupBy(key, "month").agg(F.sum("units").cast("decimal(18,6)").alias("units"), F.sum("amount").cast("decimal(18,2)").alias("amount"))
    first, last = sales.agg(F.min("month"), F.max("month")).first()
    # one source for both months: a union of two selections would sum up and exchange all sales twice
    handed = monthly.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("month", F.add_months("month", F.col("later")))
    handed = handed.where((F.col("month") > F.lit(first)) & (F.col("month") <= F.lit(last)))
    parts = {"units": ("units", 0), "previous_units": ("units", 1), "amount": ("amount", 0), "previous_amount": ("amount", 1)}
    both = handed.groupBy(key, "month").agg(*(
        F.sum(F.when(F.col("later") == later, F.col(m)).otherwise(0)).cast(monthly.schema[m].dataType).alias(name) for name, (m, later) in parts.items()
    ))
    both = both.withColumn("_cents", (F.col("previous_amount") * 100).cast("decimal(18,0)"))
    by_units = F.when(F.col("previous_units") == 0, F.col("amount")).otherwise((F.expr(_VOLUME_CENTS).cast("decimal(20,0)") / 100).cast("decimal(20,2)"))
    both = both.withColumn("volume_effect", by_units).withColumn("price_effect", F.col("amount") - F.col("previous_amount") - F.col("volume_effect"))
    columns = ("previous_units", "units", "previous_amount", "amount", "volume_effect", "price_effect")
    return both.select(key, "month", *(F.col(c).cast("double").alias(c) for c in columns))
