"""Revenue aggregates over sales rows.

A row's amount is the line's ``numunits`` times the line's ``totalprice``, both parsed as exact
decimals, rounded half away from zero to cents. Aggregates group with partial (map-side)
aggregation, so a state holding a third of all lines still costs one small row per task
before the shuffle.

Two forms exist. The ``revenue_by_*(sales)`` functions aggregate rows already joined to
orders and products. The ``*_of(lines, orders, products)`` functions first sum line amounts
per order, next to the lines, and only then join the order headers: the same totals, with
one partial sum per order crossing the network instead of every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import line_amount, money_sum, whole_number
from .joins import BROADCAST_MAX_ROWS, product_catalogue


def sales_amount(df: DataFrame) -> DataFrame:
    """Add ``total_amount``: the line's units times its total price, rounded to cents (decimal)."""
    return df.withColumn("total_amount", line_amount(F.col("numunits"), F.col("totalprice")))


def revenue_by_state_city(sales: DataFrame) -> DataFrame:
    """``commandes_totales`` per (state, city): exact sum of the rounded line amounts."""
    return (
        sales.transform(sales_amount)
        .groupBy("state", "city")
        .agg(money_sum(F.col("total_amount")).alias("commandes_totales"))
    )


def revenue_by_state(sales: DataFrame) -> DataFrame:
    """``ventes_dep`` per state: exact sum of the rounded line amounts."""
    return (
        sales.transform(sales_amount)
        .groupBy("state")
        .agg(money_sum(F.col("total_amount")).alias("ventes_dep"))
    )


def revenue_by_product_group(sales: DataFrame) -> DataFrame:
    """Lines and revenue per (product group name, state)."""
    return (
        sales.transform(sales_amount)
        .groupBy("PRODUCTGROUPNAME", "state")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money_sum(F.col("total_amount")).alias("revenue"),
        )
    )


def order_amounts(
    lines: DataFrame, products: DataFrame, max_products: int | None = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Per order id: summed line amounts.

    Lines are matched to the (broadcast, size-checked) product catalogue first, so repeated
    products multiply as in the full join, and summed per order before any shuffle. Joining
    these per-order sums to the order headers then gives the same totals as joining every
    line, while the shuffle carries one partial sum per order instead of the line columns.
    Lines whose order id is not an integer can never match an order and are left out here.
    """
    catalogue = product_catalogue(products, max_products)
    keyed = lines.withColumn("orderid", whole_number(F.col("orderid"))).where(F.col("orderid").isNotNull())
    return (
        keyed.join(catalogue, "productid", "inner")
        .transform(sales_amount)
        .groupBy("orderid")
        .agg(F.sum("total_amount").alias("amount"))
    )


def _orders_by(orders: DataFrame, *columns: str) -> DataFrame:
    return orders.select("orderid", *columns)


def revenue_by_state_city_of(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`revenue_by_state_city` computed from per-order partial sums."""
    return (
        order_amounts(lines, products)
        .join(_orders_by(orders, "state", "city"), "orderid", "inner")
        .groupBy("state", "city")
        .agg(money_sum(F.col("amount")).alias("commandes_totales"))
    )


def revenue_by_state_of(
    lines: DataFrame, orders: DataFrame, products: DataFrame, max_products: int | None = BROADCAST_MAX_ROWS
) -> DataFrame:
    """:func:`revenue_by_state` computed from per-order partial sums."""
    return (
        order_amounts(lines, products, max_products=max_products)
        .join(_orders_by(orders, "state"), "orderid", "inner")
        .groupBy("state")
        .agg(money_sum(F.col("amount")).alias("ventes_dep"))
    )


def state_sales_window(
    sales: DataFrame,
    states: DataFrame | None = None,
    max_states: int = BROADCAST_MAX_ROWS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Each sales row with its whole state's revenue, ``ventes_dep`` (not a running total).

    Computed as a per-state aggregate joined back on the state (null states match each other),
    rather than as a window partitioned by state, which would send every row of a large state
    to a single task. ``states``, a table holding every state the rows can have (the order
    headers), bounds the number of totals: when its distinct states fit ``max_states`` the
    totals are broadcast; otherwise the join shuffles and adaptive execution splits skew.
    ``totals`` may give the per-state totals computed another way (such as from per-order
    partial sums).
    """
    totals = (revenue_by_state(sales) if totals is None else totals).withColumnRenamed("state", "_total_state")
    if states is not None:
        if states.select("state").distinct().count() <= max_states:
            totals = F.broadcast(totals)
    joined = sales.join(totals, sales["state"].eqNullSafe(totals["_total_state"]), "inner")
    return joined.select("orderlineid", "zipcode", "PRODUCTGROUPNAME", "state", "ventes_dep")


def order_revenue_by_state_city(orders: DataFrame) -> DataFrame:
    """Order value per (state, city) from order headers, each order rounded to whole units."""
    value = F.round(F.col("numunits") * F.col("totalprice").cast("decimal(18,2)"), 0)
    return orders.groupBy("state", "city").agg(money_sum(value).alias("commandes_totales"))
