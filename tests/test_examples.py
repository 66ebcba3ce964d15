"""Small worked examples: three sentences, three names, short lists and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from comptoir.functions import dates
from comptoir.operators import relational, text
from comptoir.plans import invoices

SENTENCES = ["le marché vend des fruits", "une tarte à la banane cuit", "des fruits et une banane"]


def lines_of(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id long, value string")


def test_word_count_of_three_sentences(spark):
    lines = lines_of(spark, SENTENCES)
    counts = {r.texte: r.valeur for r in text.word_count(lines).collect()}
    assert sum(counts.values()) == 16 and len(counts) == 12
    assert counts["banane"] == counts["une"] == counts["des"] == 2 and counts["la"] == 1
    assert text.explode_words(lines).count() == 16


def test_profile_of_three_sentences(spark):
    rows = text.line_profile(lines_of(spark, SENTENCES)).orderBy("line_id").collect()
    assert [r.length for r in rows] == [25, 26, 24]
    assert [r.has_keyword for r in rows] == [False, True, True]
    upper = text.line_profile_upper(lines_of(spark, ["Straße banane"])).first()
    assert upper.value_upper == "STRASSE BANANE" and upper.length == 13 and upper.has_keyword


def test_token_filters_are_case_sensitive(spark):
    lines = lines_of(spark, SENTENCES)
    assert text.tokens_containing(lines, "Banane").count() == 0
    assert text.tokens_containing(lines, "banane").count() == 2
    names = lines_of(spark, ["Lune", "Soleil", "lampe", "route Lac"])
    assert sorted(r.token for r in text.tokens_starting_with(names, "L").collect()) == ["Lac", "Lune"]


def test_count_and_emptiness_of_three_rows(spark):
    marks = spark.createDataFrame([("lamp", "desk", 4), ("rope", "shed", 9), ("bowl", "desk", 2)], "n string, s string, m int")
    assert relational.row_count(marks).first().n == 3
    assert relational.is_empty(marks).first().empty is False


def test_union_keeps_repeats_and_matches_by_position(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("y", 2)], "w string, id2 int").selectExpr("id2 as v2", "w")
    union = relational.union_all(a, a, b.selectExpr("v2", "w"))
    assert union.count() == 3 and union.columns == ["id", "v"]


def test_months_keep_the_day_when_it_exists(spark):
    df = spark.createDataFrame([(dt.date(2010, 12, 31),), (dt.date(2011, 2, 28),)], "d date")
    got = [r[0] for r in df.select(dates.shift_months(F.col("d"), 2)).collect()]
    assert got == [dt.date(2011, 2, 28), dt.date(2011, 4, 28)]


def test_timestamp_text_must_be_a_real_time(spark):
    df = spark.createDataFrame(
        [("2011-01-05 23:59:59",), ("2011-01-05 24:00:00",), ("2011-02-30 10:00:00",), (" 2011-01-05 10:00:00",),
         ("2011-01-05 10:00",), ("2011-01-05T10:00:00",), (None,)], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(dates.parse_utc_timestamp(F.col("t")))).collect()]
    assert got == [1294271999, None, None, None, None, None, None]


def test_lines_without_integer_order_id_are_reported(spark):
    from comptoir.operators.joins import unmatched_lines

    # Made-up lines: a third carry an order id that is not a number.
    lines = spark.createDataFrame(
        [(str(i), "x" if i % 3 == 0 else str(i % 5), "p1" if i % 4 else "p9", None, "1.00", "1", "1.00") for i in range(60)],
        "orderlineid string, orderid string, productid string, shipdate string, unitprice string, numunits string, totalprice string",
    )
    orders = spark.createDataFrame([(1,), (2,), (3,), (2,)], "orderid long")
    products = spark.createDataFrame([("p1",), ("p1",)], "PRODUCTID string")
    got = {r.orderlineid: r.reason for r in unmatched_lines(lines, orders, products).collect()}
    want = {}
    for i in range(60):
        key = None if i % 3 == 0 else i % 5
        if key not in (1, 2, 3):
            want[str(i)] = "no_order"
        elif i % 4 == 0:
            want[str(i)] = "no_product"
    assert got == want


def test_projection_with_spaced_names_and_a_repeated_column(spark):
    lines = spark.createDataFrame([("536365", "0", "85123A")], "InvoiceNo string, _c0 string, StockCode string")
    out = relational.project_alias(
        lines, [("InvoiceNo", "InvoiceNo"), ("_c0", "Line number"), ("StockCode", "Item code"),
                ("InvoiceNo", "Order  number")])
    assert out.columns == ["InvoiceNo", "Line number", "Item code", "Order  number"]
    assert tuple(out.first()) == ("536365", "0", "85123A", "536365")
    renamed = relational.rename_columns(lines, {"_c0": "line_number"})
    assert renamed.columns == ["InvoiceNo", "line_number", "StockCode"]
    assert relational.constant_column(lines, "flag").first().flag == 50


def test_country_spellings_merge_under_their_most_frequent_one(spark):
    # Made-up enriched lines: three spellings of one country, a tie between two spellings of
    # another, and a line without an amount.
    rows = [
        ("France", 10.0, 7.0), ("France", 5.0, 5.0), ("france", 1.0, 1.0), ("F.rance ", None, None),
        ("U.S.A.", 2.0, 2.0), ("USA", 3.0, 3.0),
    ]
    enriched = spark.createDataFrame(rows, "Country string, total_amount double, net_income double")
    got = {r.country_key: r.asDict() for r in invoices.canonical_country_totals(enriched).collect()}
    assert got["france"] == {
        "country_key": "france", "Country": "France", "variants": 3, "lines": 4,
        "total_amount": 16.0, "net_income": 13.0,
    }
    assert got["usa"]["Country"] == "U.S.A." and got["usa"]["variants"] == 2 and got["usa"]["total_amount"] == 5.0


def test_totals_of_large_amounts_are_exact(spark):
    schema = "_c0 string, InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string, file_name string"
    rows = [("1", "1", "1", "x", q, None, p, "1", "France", "a.csv") for q, p in (("1", "1234567890123456.78"), ("-1", "1234567890123456.00"))]
    priced = invoices.price_invoices(spark.createDataFrame(rows, schema))
    assert invoices.totals_by(priced, "Country", with_reduction=False).first().total_amount == 0.78
