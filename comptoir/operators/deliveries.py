"""Comparison of two deliveries of the same table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored
from .joins import BROADCAST_MAX_ROWS


def unlike_groups(old: DataFrame, new: DataFrame, group: Column) -> DataFrame:
    """The values of ``group`` whose rows two deliveries do not hold alike, as a stored column ``_group``.

    Rows are added up as two 64-bit checksums each, negative ones for the old delivery, so that only sums
    are exchanged. Groups with a row that comes more often in one delivery are listed as well, and so is
    the null group, as a null key has no counterpart.
    """
    def sums(delivery: DataFrame, sign: int) -> DataFrame:
        # checksums pass over nulls, so the row also says which columns are null
        row = [part for c in new.columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
        checks = (F.xxhash64(*row), F.xxhash64(F.lit("second"), *row))
        return delivery.select(group.alias("_group"), *((c.cast("decimal(20,0)") * sign).alias(f"_{i}") for i, c in enumerate(checks)))

    both = sums(old, -1).unionByName(sums(new, 1)).groupBy("_group").agg(F.sum("_0").alias("_0"), F.sum("_1").alias("_1"))
    return stored(both.where("_0 <> 0 or _1 <> 0 or _group is null").select("_group"), "unlike-groups")


def compare_deliveries(old: DataFrame, new: DataFrame, key: str, keep: str, group: Column, max_groups: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per ``key`` that two deliveries do not hold alike; equal deliveries give none.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names, in table order, the columns
    that differ (null equals null) and is null unless the row changed. ``old_<keep>`` and ``new_<keep>``
    carry the column ``keep`` of each side. Rows of equal key are copies and count once.

    ``group`` is a coarser key, made from ``key`` alone. Only rows of groups that differ are exchanged and
    compared; with more than ``max_groups`` of these, all rows are.
    """
    groups = unlike_groups(old, new, group)
    if groups.count() <= max_groups:
        old, new = (d.join(F.broadcast(groups), group.eqNullSafe(F.col("_group")), "left_semi") for d in (old, new))
    others = [c for c in new.columns if c != key]
    before = old.dropDuplicates([key]).select(key, F.struct(*others).alias("old"))
    after = new.dropDuplicates([key]).select(key, F.struct(*others).alias("new"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in others)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    rows = before.join(after, key, "full_outer").withColumn("change", change).where("change is not null")
    return rows.select(
        key, "change", F.when(F.col("change") == "changed", differing).alias("changed_columns"),
        F.col(f"old.`{keep}`").alias(f"old_{keep}"), F.col(f"new.`{keep}`").alias(f"new_{keep}"),
    )
