"""Array expressions evaluated element by element inside the JVM (higher-order functions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .strings import upper_first


def ending_with(values: Column, suffix: str = "n") -> Column:
    """Elements that end with ``suffix`` (case-sensitive), in order; null elements are skipped."""
    return F.filter(values, lambda x: x.endswith(suffix))


def scaled(values: Column, factor: int = 2) -> Column:
    """Every element multiplied by ``factor``; null elements stay null."""
    return F.transform(values, lambda x: x * F.lit(factor))


def stepped_range_above(start: Column, stop: Column, step: Column, bound: int = 5) -> Column:
    """Values ``start, start + step, ...`` below ``stop`` (excluded) that exceed ``bound``.

    The first value above the bound is computed directly, so values at or below the bound are
    never generated; a range that is empty, or has no value above the bound, gives ``[]``.
    Steps must be positive.
    """
    skip = F.when(start > F.lit(bound), F.lit(0)).otherwise(
        F.floor((F.lit(bound) - start) / step) + 1
    )
    first = start + skip * step
    return F.when(
        first < stop, F.sequence(first.cast("int"), (stop - 1).cast("int"), step.cast("int"))
    ).otherwise(F.array().cast("array<int>"))


def capitalized(values: Column) -> Column:
    """Each element with its first character upper-cased, the rest unchanged."""
    return F.transform(values, upper_first)
