"""Which items are found together in the same baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored
from .joins import bounded_broadcast

#: Items of a basket that are paired in one step; a larger basket is cut into parts that meet two by two.
PART_ITEMS = 64


def together(items: DataFrame, basket: str, item: str, part_items: int = PART_ITEMS) -> DataFrame:
    """Pairs of items that share a basket: item_a < item_b, together, baskets_a, baskets_b, lift.

    ``lift`` is how many times more baskets hold both than if they were chosen independently. An item
    counts once in a basket; null items and baskets are left out, single items count as baskets.

    The pairs of a very large basket are made by many tasks: its items are dealt into parts of about
    ``part_items``, and every two parts meet on their own. Pairs are counted before they are exchanged.
    """
    held = stored(items.where(F.col(basket).isNotNull() & F.col(item).isNotNull()).select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct(), "basket-items")
    sizes = held.groupBy("basket").agg(F.count(F.lit(1)).alias("size"))
    several = sizes.where("size > 1").select("basket", F.ceil(F.col("size") / part_items).cast("int").alias("parts"))
    dealt = held.join(several, "basket").withColumn("part", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int"))
    parts = dealt.groupBy("basket", "part").agg(F.sort_array(F.collect_list("item")).alias("items"))

    within = F.transform("items", lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))
    pairs = parts.where(F.size("items") > 1).select(F.explode(F.flatten(within)).alias("pair"))
    cut = parts.join(several.where("parts > 1").select("basket"), "basket", "left_semi")
    other = cut.select("basket", F.col("part").alias("part2"), F.col("items").alias("items2"))
    met = cut.join(other, "basket").where("part < part2").repartition("basket", "part", "part2")
    across = F.transform("items", lambda a: F.transform("items2", lambda b: F.struct(F.least(a, b).alias("item_a"), F.greatest(a, b).alias("item_b"))))
    pairs = pairs.unionByName(met.select(F.explode(F.flatten(across)).alias("pair")))

    counted = pairs.groupBy("pair.item_a", "pair.item_b").agg(F.count(F.lit(1)).alias("together"))
    baskets = bounded_broadcast(held.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")))
    for side in ("a", "b"):
        counted = counted.join(baskets.select(F.col("item").alias(f"item_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"item_{side}")
    lift = F.col("together") * F.lit(float(sizes.count())) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.select("item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift"))
