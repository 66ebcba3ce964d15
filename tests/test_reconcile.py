"""Headers against lines on small made-up rows."""

from __future__ import annotations

from comptoir.operators.reconcile import reconcile_orders


def test_both_sides_are_kept(spark):
    orders = spark.createDataFrame(
        [(1, 2, 5, 10.01), (1, 2, 5, 10.01), (2, 1, 1, 3.0), (3, 0, None, 0.0)], "orderid long, numorderlines int, numunits int, totalprice double"
    )
    lines = spark.createDataFrame(
        [("a", " 1 ", "3.0", "4.00"), ("a", " 1 ", "3.0", "4.00"), ("b", "1", "2", "6.01"), ("c", "2", "two", "3.1"), ("d", "9", "1e2", None), ("e", "x", "1", "1"), ("f", None, "1", "2")],
        "orderlineid string, orderid string, numunits string, totalprice string",
    )
    found = {r.orderid: tuple(r)[1:] for r in reconcile_orders(orders, lines).collect()}
    assert found == {
        1: (True, 2, 2, 5, 5.0, 10.01, 10.01, True, True, True),
        2: (True, 1, 1, 1, None, 3.0, 3.1, True, None, False),
        3: (True, 0, 0, None, None, 0.0, None, True, None, None),
        9: (False, None, 1, None, 100.0, None, None, None, None, None),
        None: (False, None, 2, None, 2.0, None, 3.0, None, None, None),
    }
