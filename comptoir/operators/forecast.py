"""Forecasts of weekly amounts for many items at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How much a week counts, against the week after it; 1 makes all weeks count alike.
DECAYS = (1.0, 0.98, 0.95, 0.9, 0.8, 0.65)


def forecast_weeks(sales: DataFrame, item: str, until: dt.date, first: dt.date, weeks: int = 4, decays: Sequence[float] = DECAYS) -> DataFrame:
    """Amounts expected in each of the ``weeks`` after ``until``: the item, week (from 1), week_start, units, forecast.

    ``sales`` has the item, a day and units. The forecast is an item's level: the mean of ln(1 + units) over
    all full weeks from ``first`` on, weeks without sales included, in which earlier weeks count less
    by a constant factor. That factor is the one that would have foretold the last ``weeks`` best for
    all items together, judged from the weeks before them. ``units`` is what was sold in the week.
    Items not sold by ``until`` have no rows.
    """
    full = max(0, ((until - first).days + 1) // 7)
    age = F.floor(F.datediff(F.lit(until), "day") / 7).cast("int")  # 0: the week that ends with ``until``
    weekly = sales.groupBy(item, age.alias("age")).agg(F.sum("units").cast("double").alias("units"))
    size, old = F.log1p("units"), F.col("age")

    def level(decay: float, start: int) -> Column:
        """Weighted mean of an item's sizes in the full weeks from age ``start`` on."""
        total = sum(decay**i for i in range(full - start)) or 1.0
        counts = (old >= start) & (old < full)
        return F.coalesce(F.sum(F.when(counts, size * F.pow(F.lit(decay), old - start))), F.lit(0.0)) / total

    recent = (old >= 0) & (old < weeks)
    past = weekly.where(old >= 0).groupBy(item).agg(
        *(level(d, 0).alias(f"level{i}") for i, d in enumerate(decays)),
        *(level(d, weeks).alias(f"before{i}") for i, d in enumerate(decays)),
        F.coalesce(F.sum(F.when(recent, size)), F.lit(0.0)).alias("sum"),
        F.max(old).alias("oldest"),
    )
    best = 0
    if full >= 2 * weeks:  # of each squared error, the part that is the same for all factors is left out
        errors = [F.sum(weeks * F.pow(f"before{i}", F.lit(2)) - 2 * F.col(f"before{i}") * F.col("sum")) for i in range(len(decays))]
        found = past.where(F.col("oldest") >= weeks).agg(*errors).first()
        best = min(range(len(decays)), key=lambda i: found[i] or 0.0)

    rows = past.select(item, F.expm1(f"level{best}").alias("forecast"), F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    sold = weekly.where((old < 0) & (old >= -weeks)).select(item, (-old).alias("week"), "units")
    start = F.date_add(F.lit(until), (F.col("week") - 1) * 7 + 1)
    return rows.join(sold, [item, "week"], "left").select(item, "week", start.alias("week_start"), F.coalesce("units", F.lit(0.0)).alias("units"), "forecast")
