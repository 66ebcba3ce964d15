"""Loading sales lines twice, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from comptoir.plans import sales
from comptoir.sources.schemas import TABLE_SCHEMAS

ORDERED = dt.datetime(2011, 1, 5, 12)


def tables(spark, order_ids):
    lines = [
        ("a", " 1 ", "p", "2011-01-07", "2", "3.0", "1.005"), ("a", " 1 ", "p", "2011-01-07", "2", "3.0", "1.005"),
        ("b", "1", "gone", "2011-1-7", "2", "1", "1"), ("c", "x", "gone", None, "2", "1", "1"), ("d", "1", "p", "2011-02-30", "2", "two", "1"),
        ("e", "7", "p", None, None, "1e2", "-1"), ("f", None, "p", None, None, "1", "1"),
    ]
    orders = [(i, 5, None, ORDERED, "Lyon", "RA", None, None, 1.0, 1, 1) for i in order_ids]
    products = [("p", "Pen", "G", "Desk", "Y", "1")] * 2
    rows = {"order_lines": lines, "shop_orders": orders, "product_catalog": products}
    return [spark.createDataFrame(r, TABLE_SCHEMAS[name]) for name, r in rows.items()]


def test_every_line_is_loaded_or_set_aside_once(spark, scratch):
    paths = f"{scratch}/sales", f"{scratch}/quarantine"
    for _ in range(2):
        judged = sales.load_sales(*tables(spark, [1, 1]), *paths)
        assert {r.orderlineid: (r.orderid, r.amount, r.reject_reason) for r in judged.collect()} == {
            "a": (1, 3.02, None), "b": (1, 1.0, "no_product"), "c": (None, 1.0, "no_order"),
            "d": (1, None, "bad_number"), "e": (7, -100.0, "no_order"), "f": (None, 1.0, "no_order"),
        }
        loaded = spark.read.parquet(paths[0]).collect()
        assert [(r.orderlineid, r.shipdate, r.numunits, r.city, r.PRODUCTNAME) for r in loaded] == [("a", dt.date(2011, 1, 7), 3.0, "Lyon", "Pen")]
        aside = {r.orderlineid: (r.orderid, r.numunits, r.reject_reason) for r in spark.read.parquet(paths[1]).collect()}
        assert len(aside) == spark.read.parquet(paths[1]).count() == 5 and aside["d"] == ("1", "two", "bad_number")

    # the missing order arrives: its line is loaded, what was loaded stays
    sales.load_sales(*tables(spark, [1, 7]), *paths)
    assert sorted(r.orderlineid for r in spark.read.parquet(paths[0]).collect()) == ["a", "e"]
