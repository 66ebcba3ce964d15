"""Sales jobs when one order holds a third of all lines, checked against a plain computation.

The tables are small and made up for the test. One order carries a third of the lines, one
state most of the orders, a product row is repeated and some lines name no usable order. The
jobs run with broadcasts off and Spark's skew-join splitting forced on, so the hot order's
lines are split over several tasks; the results must stay exactly those of a row-by-row
computation in plain Python.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from comptoir.plans import sales
from comptoir.sources.schemas import TABLE_SCHEMAS

from .conftest import as_bag

HOT_ORDER = 7
LINES = 3000


@contextlib.contextmanager
def settings(spark, values: dict[str, str]):
    """Session settings changed for the duration of a block, then put back."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


SKEW_SPLITTING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def made_up_tables():
    """Orders, products and lines (made up for the test) with a hot order and odd rows."""
    orders = [
        (i, 100 + i, 1, dt.datetime(2024, 1, 1 + i % 28, 10, 0), f"city{i % 5}",
         "CA" if i % 4 else ("NY" if i % 8 else None), "94000", "VI", 10.5, 1, 2)
        for i in range(1, 200)
    ]
    orders.append(orders[HOT_ORDER - 1])  # the hot order's header appears twice
    products = [(f"P{p}", f"name{p}", "G", f"group{p % 3}", "Y", "1.00") for p in range(10)]
    products.append(products[3])  # a repeated product row
    lines = []
    for n in range(LINES):
        if n % 3 == 0:
            order = str(HOT_ORDER)
        elif n % 97 == 0:
            order = "x12"  # not a number: matches no order
        elif n % 101 == 0:
            order = None
        else:
            order = f" {1 + n % 250} "  # some ids past the last order
        product = f"P{n % 12}"  # P10 and P11 are not in the catalogue
        units = None if n % 89 == 0 else str(1 + n % 4)
        lines.append((f"L{n}", order, product, "2024-02-01", "1.0", units, f"{n % 50}.125"))
    return orders, products, lines


def write_tables(spark, folder: str) -> None:
    orders, products, lines = made_up_tables()
    for name, rows in (("shop_orders", orders), ("product_catalog", products), ("order_lines", lines)):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).repartition(4).write.parquet(f"{folder}/{name}.parquet")


def parsed_order_id(text):
    if text is None:
        return None
    text = text.strip()
    return int(text) if text.lstrip("+-").isdigit() else None


def cents(units, price):
    if units is None or price is None:
        return None
    return (Decimal(units) * Decimal(price)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def plain_join():
    """Every (line, order, product) match, computed row by row."""
    orders, products, lines = made_up_tables()
    rows = []
    for line_id, order_text, product, *_, units, price in lines:
        key = parsed_order_id(order_text)
        for order in orders:
            if order[0] != key:
                continue
            for item in products:
                if item[0] == product:
                    rows.append({"orderlineid": line_id, "city": order[4], "state": order[5],
                                 "amount": cents(units, price), "group": item[3]})
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("skewed-tables"))
    write_tables(spark, target)
    return target


def test_hot_order_join_keeps_every_match(spark, folder):
    want = Counter(r["orderlineid"] for r in plain_join())
    with settings(spark, SKEW_SPLITTING):
        joined = sales.sales_lines_joined(spark, folder)
        got = Counter(row.orderlineid for row in joined.collect())
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert got == want
    assert want[f"L{0}"] == 2  # the hot order's repeated header doubles its lines
    assert "SortMergeJoin(skew=true)" in plan  # the hot order's lines were split over several tasks


def test_hot_order_revenue_by_city(spark, folder):
    totals = {}
    for r in plain_join():
        key = (r["state"], r["city"])
        if r["amount"] is None:
            totals.setdefault(key, None)
        else:
            totals[key] = (totals.get(key) or 0) + r["amount"]
    want = as_bag(
        {"state": s, "city": c, "commandes_totales": None if t is None else float(t)}
        for (s, c), t in totals.items()
    )
    with settings(spark, SKEW_SPLITTING):
        got = as_bag(sales.revenue_by_city(spark, folder).collect())
        by_sql = as_bag(sales.revenue_by_city_sql(spark, folder).collect())
    assert got == want == by_sql


def test_hot_order_state_window(spark, folder):
    rows = plain_join()
    state_total = Counter()
    for r in rows:
        if r["amount"] is not None:
            state_total[r["state"]] += r["amount"]
    want = Counter((r["orderlineid"], r["state"], float(state_total[r["state"]])) for r in rows)
    with settings(spark, SKEW_SPLITTING):
        got = Counter(
            (row.orderlineid, row.state, row.ventes_dep)
            for row in sales.state_sales_window(spark, folder).collect()
        )
    assert got == want


def test_hot_order_unmatched_lines(spark, folder):
    orders, products, lines = made_up_tables()
    order_ids = {o[0] for o in orders}
    product_ids = {p[0] for p in products}
    want = Counter()
    for line in lines:
        if parsed_order_id(line[1]) not in order_ids:
            want[(line[0], "no_order")] += 1
        elif line[2] not in product_ids:
            want[(line[0], "no_product")] += 1
    with settings(spark, SKEW_SPLITTING):
        got = Counter((row.orderlineid, row.reason) for row in sales.unmatched_order_lines(spark, folder).collect())
    assert got == want


def test_copies_of_a_line_without_order_spread_over_tasks(spark, tmp_path):
    # Made-up lines: 1500 copies of one line whose order id is not a number.
    folder = str(tmp_path)
    orders, products, lines = made_up_tables()
    bad = ("L-bad", "n/a", "P1", "2024-02-01", "1.0", "1", "2.50")
    tables = {"shop_orders": orders, "product_catalog": products, "order_lines": lines[:1500] + [bad] * 1500}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    # Skew splitting off: the join key alone must spread the copies.
    with settings(spark, {**SKEW_SPLITTING, "spark.sql.adaptive.skewJoin.enabled": "false"}):
        unmatched = sales.unmatched_order_lines(spark, folder).withColumn("task", F.spark_partition_id())
        tasks = Counter(r.task for r in unmatched.where(F.col("orderlineid") == "L-bad").collect())
    assert sum(tasks.values()) == 1500
    assert len(tasks) > 1
