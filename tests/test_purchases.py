"""Jobs over purchases against plain computations, on the tables and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from comptoir.functions.dates import parse_any_timestamp
from comptoir.functions.numbers import exact_decimal, line_amount
from comptoir.operators.baskets import together
from comptoir.operators.changes import change_drivers
from comptoir.operators.clusters import k_means, share_below
from comptoir.operators.forecast import forecast_weeks
from comptoir.operators.latest import join_latest_before
from comptoir.plans import purchases
from comptoir.sources.tables import read_table

from .conftest import assert_same_rows, duck, duck_rows, tables_dir

TABLES = pytest.mark.parametrize("tables", ["sf0.01", "odd"])
UTC = dt.timezone.utc


def test_both_written_times_are_read(spark):
    texts = ["2011-02-28 09:05:07", "2/28/2011 9:05", "12/1/2010 23:59", "2/30/2011 9:05", "2011-02-28", "1/1/2011", "1/1/2011 24:00", "1/1/2011 9:5", " 1/1/2011 9:05", "1/1/2011 9:05\n", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(parse_any_timestamp(F.col("t"))).alias("s")).collect()
    expected = [dt.datetime(2011, 2, 28, 9, 5, 7, tzinfo=UTC), dt.datetime(2011, 2, 28, 9, 5, tzinfo=UTC), dt.datetime(2010, 12, 1, 23, 59, tzinfo=UTC)]
    assert [r.s for r in found] == [int(t.timestamp()) for t in expected] + [None] * 8


@pytest.mark.parametrize("span", [1, 40, 10**9])
def test_latest_record_before_an_event(spark, span):
    """Made-up rows; one key holds most of them, times tie, keys and times are null."""
    rows = random.Random(span)
    made = [(i, rows.choice(["hot"] * 6 + ["b", "c", None]), rows.choice([None, *range(0, 400, 3)])) for i in range(700)]
    events, history = made[:300], made[300:]
    frames = (spark.createDataFrame(part, f"{name} long, k string, s long") for part, name in ((events, "event"), (history, "record")))
    events_df, history_df = (f.withColumn("t", F.timestamp_seconds("s")) for f in frames)
    found = join_latest_before(events_df, history_df.withColumn("copy", F.col("record")), ["k"], "t", ["record", "copy"], span).collect()
    assert sorted(r.event for r in found) == [e[0] for e in events]
    times = {record: (k, s) for record, k, s in history}
    for r in found:
        before = [s for _, k, s in history if None not in (r.k, r.s, k, s) and k == r.k and s <= r.s]
        assert r.record == r.copy and (times[r.record] == (r.k, max(before)) if before else r.record is None and r.found_at is None)


@TABLES
def test_cancellations_find_the_latest_sale(spark, tables):
    folder = tables_dir(tables)
    found = purchases.cancellation_matching(spark, folder)
    assert_same_rows(found, duck(folder), purchases.CANCELLATION_MATCHING_SQL, skip=("sale_row", "sale_invoice"))
    lines = read_table(spark, folder, "invoice_lines").select(F.col("_c0").alias("sale_row"), F.col("InvoiceNo").alias("invoice"), F.col("StockCode").alias("code"), parse_any_timestamp(F.col("InvoiceDate")).alias("time")).distinct()
    matched = found.where("sale_time is not null")
    assert matched.join(lines, "sale_row").where("invoice = sale_invoice and code = StockCode and time = sale_time").count() == matched.count() > 0


def test_only_sales_with_a_cancellation_are_searched(spark, monkeypatch):
    """Made-up lines in several input partitions, with repeated rows, ids on two rows, ties, and null customers and dates."""
    rows = random.Random(5)
    made = [
        (str(i % 390), f"{'C' if rows.random() < 0.1 else ''}{i % 97}", rows.choice(["1"] * 4 + ["2", "3", None]), rows.choice("abcdef"), rows.choice([None, "2011-02-30 00:00:00", *(f"2011-02-{d} 10:00:00" for d in range(10, 25))]))
        for i in range(400)
    ]
    lines = spark.createDataFrame(made * 2, "_c0 string, InvoiceNo string, CustomerID string, StockCode string, InvoiceDate string").repartition(11)
    searched = []
    monkeypatch.setattr(purchases, "join_latest_before", lambda events, history, *rest: searched.append(history) or join_latest_before(events, history, *rest))
    found = purchases.match_cancellations(lines).collect()

    def is_time(text):
        return text is not None and "-30 " not in text

    sales, cancelled = ([r for r in set(made) if r[1].startswith("C") == c] for c in (False, True))
    expected = []
    for row, invoice, customer, code, date in cancelled:
        before = [(s[4], s[0], s[1]) for s in sales if None not in (customer, s[2]) and s[2:4] == (customer, code) and is_time(date) and is_time(s[4]) and s[4] <= date]
        latest = max(before, default=(None,))[0]
        expected.append((row, invoice, customer, code, latest, *min((s[1:] for s in before if s[0] == latest), default=(None, None))))
    assert Counter((*r[:4], r.sale_time and f"{r.sale_time:%Y-%m-%d} 10:00:00", r.sale_row, r.sale_invoice) for r in found) == Counter(expected)
    pairs = {r[2:4] for r in cancelled}
    assert {(r.CustomerID, r.StockCode) for r in searched[0].collect()} == {s[2:4] for s in sales if s[2] is not None and s[2:4] in pairs} < {s[2:4] for s in sales}


def sold_lines(spark, tables):
    """Purchases with their parsed day and amount, as plain rows."""
    lines = purchases.purchases(read_table(spark, tables_dir(tables), "invoice_lines"))
    return lines.withColumns({"amount": line_amount(F.col("Quantity"), F.col("UnitPrice")), "units": exact_decimal(F.col("Quantity"))}).collect()


@TABLES
def test_pairs_of_products_match_sql(spark, tables):
    folder = tables_dir(tables)
    found = purchases.products_bought_together(spark, folder)
    columns = ["product_a", "product_b", "together", "baskets_a", "baskets_b"]
    expected = {tuple(r[c] for c in columns): r["lift"] for r in duck_rows(duck(folder), purchases.PRODUCTS_BOUGHT_TOGETHER_SQL)}
    rows = {tuple(r[:5]): r.lift for r in found.collect()}
    assert found.columns == [*columns, "lift"] and rows.keys() == expected.keys()
    assert all(rows[k] == pytest.approx(lift) for k, lift in expected.items())


@pytest.mark.parametrize("part_items", [1, 7, 64])
def test_large_baskets_lose_no_pair(spark, part_items):
    """Made-up baskets, one with most items, with repeated and null items."""
    baskets = {"big": range(60), "small": range(55, 66), "one": [3], "none": []}
    rows = [(b, f"i{i}") for b, held in baskets.items() for i in held for _ in range(1 + i % 2)] + [("big", None), (None, "i1"), (None, "i2")]
    found = together(spark.createDataFrame(rows, "b string, i string"), "b", "i", part_items).collect()
    expected = Counter(tuple(sorted((f"i{x}", f"i{y}"))) for held in baskets.values() for x in held for y in held if x < y)
    assert {(r.item_a, r.item_b): r.together for r in found} == expected
    assert next(r.lift for r in found if (r.item_a, r.item_b) == ("i55", "i56")) == pytest.approx(2 * 3 / (2 * 2))


@TABLES
def test_segments_are_tight(spark, tables):
    customers = defaultdict(list)
    for r in sold_lines(spark, tables):
        if r.CustomerID is not None:
            customers[r.CustomerID].append(r)
    last = max(r.day for rows in customers.values() for r in rows)
    expected = {c: ((last - max(r.day for r in rows)).days, len({r.InvoiceNo for r in rows}), float(sum(r.amount or 0 for r in rows))) for c, rows in customers.items()}
    found = purchases.customer_segments(spark, tables_dir(tables)).collect()
    assert {r.CustomerID: (r.recency_days, r.invoices, r.amount) for r in found} == expected and len(found) == len(expected)

    values = np.array([r[1:4] for r in found], float)
    shares = np.stack([np.searchsorted(np.sort(v), v) for v in values.T], axis=1) / len(values)
    own = np.array([r.segment for r in found]) - 1
    assert set(own) == {0, 1, 2, 3}
    squared = ((shares[:, None] - np.stack([shares[own == i].mean(axis=0) for i in range(4)])) ** 2).sum(axis=2)
    assert (squared.argmin(axis=1) != own).mean() <= 0.01
    lowest = min(plain_k_means(shares, 4, seed) for seed in range(40))
    assert squared[np.arange(len(own)), own].sum() <= 1.02 * lowest


def plain_k_means(points, k, seed):
    """Sum of squared distances that k-means reaches from one random start."""
    centres = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:k]
    for _ in range(60):
        own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.stack([points[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
    return ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()


def test_few_or_like_rows_still_form_groups(spark):
    near = [(i, 0.5 + i / 1e6) for i in range(4)] + [(9, 0.5)] * 30
    for rows, groups in ((near, 4), ([(1, 0.2), (2, 0.2)], 1), ([], 0)):
        found = k_means(spark.createDataFrame(rows, "i int, x double"), ["x"], 4).collect()
        assert len(found) == len(rows) and len({r.segment for r in found}) == groups


def test_shares_below_are_exact_ranks(spark):
    values = [3, 1, 1, None, 7, 3, 3, -2]
    found = share_below(spark.createDataFrame([(v,) for v in values], "v int").repartition(4), "v", "s").collect()
    known = [v for v in values if v is not None]
    assert sorted(map(str, found)) == sorted(f"Row(v={v}, s={None if v is None else sum(x < v for x in known) / len(known)})" for v in values)


@TABLES
def test_forecast_is_no_worse_than_the_plain_mean(spark, tables):
    sales = [(r.StockCode, r.day, float(r.units)) for r in sold_lines(spark, tables) if r.units is not None and r.units > 0]
    first, last = min(d for _, d, _ in sales), max(d for _, d, _ in sales)
    until = last - dt.timedelta(days=28)
    full = ((until - first).days + 1) // 7
    weekly, codes = Counter(), {c for c, d, _ in sales if d <= until}
    for code, day, units in sales:
        weekly[code, (until - day).days // 7] += units
    found = purchases.product_demand_forecast(spark, tables_dir(tables)).collect()
    assert {(r.StockCode, r.week) for r in found} == {(c, w) for c in codes for w in range(1, 5)} and len(found) == 4 * len(codes)
    errors = [], []
    for r in found:
        assert r.units == pytest.approx(weekly[r.StockCode, -r.week]) and r.week_start == until + dt.timedelta(days=7 * r.week - 6) and r.forecast >= 0
        mean = sum(math.log1p(weekly[r.StockCode, age]) for age in range(full)) / full
        for part, guess in zip(errors, (math.log1p(r.forecast), mean), strict=True):
            part.append((guess - math.log1p(r.units)) ** 2)
    assert np.mean(errors[0]) ** 0.5 <= 1.02 * np.mean(errors[1]) ** 0.5


def test_forecast_follows_a_change(spark):
    """Made-up sales: one product rose for good ten weeks ago, the other sells evenly."""
    until = dt.date(2020, 12, 31)
    sales = [(c, until - dt.timedelta(days=7 * age), 100.0 if c == "even" or age < 10 else 2.0) for c in ("even", "risen") for age in range(40)]
    sales.append(("later", until + dt.timedelta(days=1), 5.0))
    found = forecast_weeks(spark.createDataFrame(sales, "c string, day date, units double"), "c", until, min(d for _, d, _ in sales)).collect()
    assert {r.c for r in found} == {"even", "risen"}
    assert all(r.forecast == pytest.approx(100) if r.c == "even" else r.forecast > 60 for r in found)


@TABLES
def test_cohorts_have_every_month(spark, tables):
    months = defaultdict(set)
    for r in sold_lines(spark, tables):
        if r.CustomerID is not None:
            months[r.CustomerID].add(r.day.year * 12 + r.day.month - 1)
    last, cohorts = max(map(max, months.values())), Counter(min(m) for m in months.values())
    expected = {
        (dt.date(c // 12, c % 12 + 1, 1), later): (size, sum(min(m) == c and c + later in m for m in months.values()))
        for c, size in cohorts.items() for later in range(last - c + 1)
    }
    found = purchases.customer_retention(spark, tables_dir(tables)).collect()
    assert {(r.cohort_month, r.months_later): (r.cohort_size, r.customers) for r in found} == expected and len(found) == len(expected)
    assert all(r.retention == r.customers / r.cohort_size for r in found)


def test_no_purchases_have_no_cohorts(spark):
    lines = spark.createDataFrame([], "_c0 string, InvoiceNo string, StockCode string, CustomerID string, Quantity string, UnitPrice string, InvoiceDate string")
    assert purchases.retention(lines).collect() == []


def half_away(value):
    """An exact fraction rounded to cents, ties away from zero."""
    cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Fraction(cents if value >= 0 else -cents, 100)


@TABLES
def test_change_drivers_match_a_plain_computation(spark, tables):
    sold = defaultdict(lambda: [Fraction(0), Fraction(0)])
    for r in sold_lines(spark, tables):
        if r.units is not None and r.units > 0 and r.amount is not None:
            month = r.day.year * 12 + r.day.month - 1
            sold[r.StockCode, month] = [a + Fraction(b) for a, b in zip(sold[r.StockCode, month], (r.units, r.amount), strict=True)]
    months = [month for _, month in sold]
    expected = {}
    for code, month in {(code, m) for code, month in sold for m in (month, month + 1) if min(months) < m <= max(months)}:
        (before, paid), (now, amount) = (sold.get((code, m), (Fraction(0), Fraction(0))) for m in (month - 1, month))
        volume = half_away(paid * (now - before) / before) if before else amount
        expected[code, dt.date(month // 12, month % 12 + 1, 1)] = tuple(float(v) for v in (before, now, paid, amount, volume, amount - paid - volume))
    found = purchases.sales_change_drivers(spark, tables_dir(tables)).collect()
    assert len(found) == len(expected) > 0
    assert {(r.StockCode, r.month): tuple(r)[2:] for r in found} == expected


def test_change_drivers_round_ties_away_from_zero(spark):
    """Made-up sales: a third less at the same price, a tie of half a cent both ways, and a month without sales."""
    jan, feb, apr = (dt.date(2011, m, 1) for m in (1, 2, 4))
    rows = [("a", jan, "2", "0.01"), ("a", feb, "1", "0.01"), ("b", jan, "2", "0.01"), ("b", feb, "3", "0.03"), ("c", apr, "1", "5")]
    sales = spark.createDataFrame(rows, "code string, month date, units string, amount string")
    sales = sales.withColumns({"units": F.col("units").cast("decimal(18,6)"), "amount": F.col("amount").cast("decimal(18,2)")})
    found = {(r.code, r.month.month): (r.volume_effect, r.price_effect) for r in change_drivers(sales, "code").collect()}
    assert found == {("a", 2): (-0.01, 0.01), ("b", 2): (0.01, 0.01), ("a", 3): (-0.01, 0.0), ("b", 3): (-0.03, 0.0), ("c", 4): (5.0, 0.0)}


def test_change_drivers_exchange_the_sales_once(spark):
    """Made-up sales, each row twice; the work of counting them once is not to be done for each of the two months they bear on."""
    rows = [(i, "a", dt.date(2011, 1 + i % 3, 1), "2", "3") for i in range(99)] * 2
    sales = spark.createDataFrame(rows, "i int, code string, month date, units string, amount string").distinct()
    sales = sales.withColumns({"units": F.col("units").cast("decimal(18,6)"), "amount": F.col("amount").cast("decimal(18,2)")})
    found = change_drivers(sales, "code")
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan") == 1 and "Union" not in plan
    assert {r.month.month: (r.previous_units, r.units) for r in found.collect()} == {2: (66.0, 66.0), 3: (66.0, 66.0)}


def test_change_drivers_keep_products_without_a_code(spark):
    """Made-up sales: a null code is a product of its own, a null month counts nowhere, and no sales give no rows."""
    jan, feb = dt.date(2011, 1, 1), dt.date(2011, 2, 1)
    rows = [(None, jan, "2", "4"), (None, feb, "3", "6"), ("a", None, "1", "1"), ("a", jan, "1", "1")]
    sales = spark.createDataFrame(rows, "code string, month date, units string, amount string")
    sales = sales.withColumns({"units": F.col("units").cast("decimal(18,6)"), "amount": F.col("amount").cast("decimal(18,2)")})
    found = {r.code: (r.previous_units, r.units, r.volume_effect, r.price_effect) for r in change_drivers(sales, "code").collect()}
    assert found == {None: (2.0, 3.0, 2.0, 0.0), "a": (1.0, 0.0, -1.0, 0.0)}
    assert change_drivers(sales.limit(0), "code").collect() == []
