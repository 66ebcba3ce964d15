"""Joins of order lines to order headers and products, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import whole_number

# Rows under which a dimension table is broadcast to every task instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it provably has at most ``max_rows`` rows.

    The check is a count, to which every task adds one number. A larger table is returned
    unmarked and is joined by a shuffle, where adaptive execution still splits skewed keys.
    """
    fits = df.count() <= max_rows
    return F.broadcast(df) if fits else df


def product_catalogue(products: DataFrame, max_products: int | None = BROADCAST_MAX_ROWS) -> DataFrame:
    """The catalogue keyed by ``productid`` for joining lines, broadcast when its size allows.

    ``max_products=None`` takes ``products`` as given, for a caller that already decided (for
    instance by passing a catalogue checked once and shared by several joins).
    """
    catalogue = products.withColumnRenamed("PRODUCTID", "productid")
    return catalogue if max_products is None else bounded_broadcast(catalogue, max_products)


def join_lines_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of order lines to order headers on the order id.

    Lines carry the id as text; it is read as an integer (surrounding spaces allowed, anything
    else matches nothing). The order's ``numunits`` and ``totalprice`` become
    ``numunits_orders`` and ``totalprice_orders`` so they do not clash with the line's.
    The result has one ``orderid`` column, the integer key.
    """
    keyed = lines.withColumn("orderid", whole_number(F.col("orderid")))
    headers = orders.withColumnsRenamed(
        {"numunits": "numunits_orders", "totalprice": "totalprice_orders"}
    )
    return keyed.join(headers, "orderid", "inner")


def join_sales(
    lines: DataFrame, orders: DataFrame, products: DataFrame, max_products: int | None = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Order lines joined to their order and their product (exact text match on the id).

    Every matching (line, order, product) combination is a row, so repeated rows multiply.
    The product catalogue is a small dimension: it is broadcast when its size check passes.
    """
    return join_lines_orders(lines, orders).join(product_catalogue(products, max_products), "productid", "inner")


def unmatched_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, max_products: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Order lines that the sales joins drop, with ``reason`` 'no_order' or 'no_product'.

    One pass over the lines: each is looked up in the distinct order ids and the distinct
    product ids, so repeated order or product rows never multiply a line. Lines whose order
    id is not an integer cannot match; rather than sending all of them to the one task that
    would receive a null key, they get a key from a hash of the line and the number of the
    input partition holding it, flagged so that it never equals a real order id, which
    spreads them over all tasks. Copies of one line share a key only within one input
    partition, so even a line repeated across a third of the table is spread out; a
    recomputed partition keeps its number and its rows, so every line gets the same key again.
    """
    order_ids = orders.select(
        F.lit(True).alias("_valid_key"), F.col("orderid").alias("_order_key"), F.lit(True).alias("_has_order")
    ).distinct()
    product_ids = bounded_broadcast(
        products.select(F.col("PRODUCTID").alias("_product_key")).distinct(), max_products
    )
    key = whole_number(F.col("orderid"))
    flagged = (
        lines.withColumn("_part", F.spark_partition_id())
        .withColumns(
            {
                "_valid_key": key.isNotNull(),
                "_order_key": F.coalesce(key, F.xxhash64(*lines.columns, F.col("_part"))),
            }
        )
        .join(order_ids, ["_valid_key", "_order_key"], "left")
        .join(
            product_ids.withColumn("_has_product", F.lit(True)),
            F.col("productid") == F.col("_product_key"),
            "left",
        )
    )
    reason = F.when(F.col("_has_order").isNull(), F.lit("no_order")).when(
        F.col("_has_product").isNull(), F.lit("no_product")
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *lines.columns, "reason"
    )
