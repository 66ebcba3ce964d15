"""Dividing rows into groups that are alike, by shares of ranks and k-means."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored
from .joins import bounded_broadcast

#: Cells along each axis of the grid that centres are sought on.
CELLS = 20
#: Starting points tried on the grid.
TRIES = 24
#: Share of rows that may lie nearer to another group's mean when rounds end.
MOVING = 0.002


def share_below(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with the share of its rows whose ``column`` is strictly smaller, as ``name``; null for null.

    Ranks are exact and no task sorts the whole table: each counts within its own range of values
    and adds what the lower ranges hold.
    """
    values = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranges = stored(values.repartitionByRange(column).withColumn("_range", F.spark_partition_id()), "value-ranges")
    totals = ranges.groupBy("_range").agg(F.sum("_n").alias("_held"))  # one row for each task
    lower, all_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    totals = totals.select("_range", F.coalesce(F.sum("_held").over(lower), F.lit(0)).alias("_lower"), F.sum("_held").over(all_ranges).alias("_all"))
    within = Window.partitionBy("_range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.coalesce(F.sum("_n").over(within), F.lit(0)) + F.col("_lower")
    ranked = ranges.join(F.broadcast(totals), "_range").select(column, (smaller / F.col("_all")).alias(name))
    return df.join(bounded_broadcast(ranked), column, "left")


def _best_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Centres of ``k`` groups of weighted points: the best of several starts, each improved until it rests."""
    random, best = np.random.default_rng(13), (np.inf, points[:k])
    for _ in range(TRIES):
        centres = points[[random.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:  # far points are likelier starts
            far = weights * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.append(centres, points[[random.choice(len(points), p=far / far.sum())]], axis=0)
        cost = np.inf
        while True:
            squared = ((points[:, None] - centres) ** 2).sum(axis=2)
            own, now = squared.argmin(axis=1), float((weights * squared.min(axis=1)).sum())
            held = np.bincount(own, weights, k)
            if (held == 0).any() or now >= cost * (1 - 1e-6):
                break
            cost = now
            centres = np.stack([np.bincount(own, weights * x, k) for x in points.T], axis=1) / held[:, None]
        if cost < best[0]:
            best = cost, centres
    return best[1]


def _nearest(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Number of the nearest centre, from 1; the lower one of two equally near."""
    squared = [sum(((F.col(c) - float(x)) * (F.col(c) - float(x)) for c, x in zip(columns, centre, strict=True)), F.lit(0.0)) for centre in centres]
    return F.array_position(F.array(*squared), F.array_min(F.array(*squared))).cast("int")


def k_means(df: DataFrame, columns: Sequence[str], k: int, name: str = "segment") -> DataFrame:
    """``df`` with the number, 1 to ``k``, of its group of rows that lie together in ``columns`` (values from 0 to 1).

    Good centres are first sought on a grid of cells, which is as small for any number of rows, with
    many starts. Then whole rounds over the rows move the centres until at most ``MOVING`` of all rows
    lie nearer to the mean of another group. With fewer than ``k`` different rows, groups are fewer.
    """
    df = stored(df, "rows-to-group")
    cell = [F.least(F.floor(F.col(c) * CELLS), F.lit(CELLS - 1)).alias(f"_{i}") for i, c in enumerate(columns)]
    cells = df.groupBy(*cell).agg(F.count(F.lit(1)).cast("double").alias("n"), *(F.avg(c).alias(c) for c in columns)).toPandas()
    points = cells[list(columns)].to_numpy(float)
    if len(points) >= k:
        centres = _best_centres(points, cells["n"].to_numpy(), k)
    else:  # rows differ by less than a cell
        some = df.select(*columns).distinct().limit(k).toPandas()
        centres = some.to_numpy(float)
    if not len(centres):
        return df.withColumn(name, F.lit(None).cast("int"))
    while True:
        grouped = df.withColumn(name, _nearest(columns, centres))
        means = {r[0]: r[1:] for r in grouped.groupBy(name).agg(*(F.avg(c) for c in columns)).collect()}
        moved = np.array([means.get(i + 1, tuple(centre)) for i, centre in enumerate(centres)], float)
        share = grouped.agg(F.avg((_nearest(columns, moved) != F.col(name)).cast("double"))).first()[0]
        if share <= MOVING:
            return grouped
        centres = moved
