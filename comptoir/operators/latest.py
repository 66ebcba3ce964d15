"""Joins of events to the latest earlier record of the same keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def join_latest_before(
    events: DataFrame, history: DataFrame, keys: Sequence[str], at: str, columns: Sequence[str], span: int = SECONDS_PER_DAY
) -> DataFrame:
    """``events`` with the latest ``history`` row of equal ``keys`` whose time ``at`` is not after their own.

    The row's time is added as ``found_at`` and its ``columns`` under their own names; all are null if
    there is none. Of several rows at that time one is taken, all columns from the same row. A null
    key or time matches nothing, and every event stays exactly once.

    Keys may be very frequent. History rows of one key and time are merged before they are
    exchanged, and time is cut into spans of ``span`` seconds: a task looks back within one span of a
    key only, and each span gets what the spans before it leave behind, one row for each.
    """
    whole = F.lit(True)
    for c in (*keys, at):
        whole = whole & F.col(c).isNotNull()
    period = F.floor(F.unix_seconds(at) / span)
    latest = F.struct(F.col(at).alias("found_at"), *columns)
    merged = history.where(whole).groupBy(*keys, at).agg(F.min(F.struct(*columns)).alias("_row")).select(*keys, at, "_row.*")
    past = merged.select(*keys, period.alias("_span"), F.col(at).alias("_at"), latest.alias("_latest"))
    asked = events.where(whole).select(*keys, period.alias("_span"), F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"))

    # what each span of a key finds in the spans before it
    ends = past.groupBy(*keys, "_span").agg(F.max("_latest").alias("_latest"))
    spans = ends.unionByName(asked.select(*keys, "_span").distinct(), allowMissingColumns=True)
    spans = spans.groupBy(*keys, "_span").agg(F.max("_latest").alias("_latest"))
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(*keys, "_span", F.max("_latest").over(before).alias("_before")).where("_before is not null")

    # within a span, history rows come before the events of the same second
    so_far = Window.partitionBy(*keys, "_span").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = past.unionByName(asked, allowMissingColumns=True)
    near = rows.withColumn("_latest", F.last("_latest", ignorenulls=True).over(so_far)).where("_event is not null")
    found = near.join(carried, [*keys, "_span"], "left").select("_event.*", F.coalesce("_latest", "_before").alias("_found"))
    found = found.select(*events.columns, "_found.*")
    return found.unionByName(events.where(~F.coalesce(whole, F.lit(False))), allowMissingColumns=True)
