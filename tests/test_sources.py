"""Readers on small files written by the tests themselves (all content made up for the tests)."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql.types import StructType

from comptoir.plans import invoices
from comptoir.sources import files, jdbc
from comptoir.sources.schemas import ORDER_SCHEMA


HEADER = ",InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_daily_files_are_appended_by_position(spark, scratch):
    write(f"{scratch}/days/2010-12-06.csv", HEADER + '0,536365,85123A,"WHITE, HANGING",6,2010-12-06 08:26:00,2.55,17850,France\n'
          '1,536366,22633,HAND WARMER,,2010-12-06 08:28:00,1.85,,USA \n')
    # A second day whose header names differ: columns are still taken by position.
    write(f"{scratch}/days/2011-01-20.csv", "a,b,c,d,e,f,g,h,i\n"
          '0,C536379,D,Discount,-1,1/20/2011 9:41,27.50,14527,U.S.A.\n0,C536379,D,Discount,-1,1/20/2011 9:41,27.50,14527,U.S.A.\n')
    rows = invoices.read_invoice_files(spark, f"{scratch}/days").orderBy("file_name", "InvoiceNo").collect()
    assert [r.file_name for r in rows] == ["2010-12-06.csv"] * 2 + ["2011-01-20.csv"] * 2
    assert rows[0].Description == "WHITE, HANGING" and rows[0]._c0 == "0"
    assert rows[1].Quantity is None and rows[1].Country == "USA "
    enriched = invoices.enrich_invoice_files(spark, [f"{scratch}/days/2010-12-06.csv"]).orderBy("InvoiceNo").collect()
    assert [r.total_amount for r in enriched] == [15.3, None]
    assert [r.reduction for r in enriched] == [3, None]
    assert enriched[0].ID_commande == "536365|0"


def test_typed_read_keeps_rows_with_bad_fields(spark, scratch):
    write(f"{scratch}/orders.tsv", "\t".join(ORDER_SCHEMA.fieldNames()) + "\n"
          "1\t7\t\t2011-01-02 03:04:05\t Lyon \tNY\t01234\tVI\t12.5\t1\t2\n"
          "x\t8\t3\tnot a time\tParis\t\t\t\ttwelve\t1\t\n")
    rows = files.csv_scan_typed(spark, f"{scratch}/orders.tsv", ORDER_SCHEMA, sep="\t",
                                timestampFormat="yyyy-MM-dd HH:mm:ss").collect()
    assert len(rows) == 2
    assert rows[0].city == " Lyon " and rows[0].zipcode == "01234" and rows[0].campaignid is None
    assert rows[1].orderid is None and rows[1].orderdate is None and rows[1].totalprice is None
    assert rows[1].customerid == 8


def test_inferred_read_of_a_folder_and_of_a_list(spark, scratch):
    write(f"{scratch}/in/a.csv", "id,price\n1,2.5\n2,3\n")
    write(f"{scratch}/in/b.csv", "id,price\n3,4.0\n")
    folder = files.csv_scan_inferred(spark, f"{scratch}/in")
    assert dict(folder.dtypes) == {"id": "int", "price": "double"}
    assert folder.count() == 3
    assert files.csv_scan_inferred(spark, [f"{scratch}/in/a.csv", f"{scratch}/in/b.csv"]).count() == 3


def test_text_reads_keep_empty_lines_and_blanks(spark, scratch):
    write(f"{scratch}/t/p1.txt", "le bus part tard\n\n  la\tbanane \n")
    write(f"{scratch}/t/p2.log", "ignored\n")
    assert [r.value for r in files.text_scan(spark, f"{scratch}/t/p1.txt").collect()] == [
        "le bus part tard", "", "  la\tbanane "]
    got = files.text_glob_scan(spark, f"{scratch}/t", "*.txt")
    assert sorted(tuple(r) for r in got.collect()) == [("p1.txt", ""), ("p1.txt", "  la\tbanane "), ("p1.txt", "le bus part tard")]


def test_database_query_text():
    sql = jdbc.revenue_by_city_query("shop.orders")
    assert sql.startswith("SELECT state, city, SUM(ROUND(") and sql.endswith("FROM shop.orders GROUP BY state, city")


def test_tsv_reads_all_text(spark, scratch):
    write(f"{scratch}/p.tsv", "PRODUCTID\tPRODUCTNAME\tFULLPRICE\n12170 \tÉté Noël\t19.25\n00123\t\t\n")
    rows = files.tsv_scan(spark, f"{scratch}/p.tsv").collect()
    assert [tuple(r) for r in rows] == [("12170 ", "Été Noël", "19.25"), ("00123", None, None)]
    assert all(t == "string" for _, t in files.tsv_scan(spark, f"{scratch}/p.tsv").dtypes)


def test_sales_reports_from_delivered_files(spark, scratch):
    from comptoir.operators import sales as sales_ops
    from comptoir.plans import sales

    # Made-up delivered files: two orders, three lines, two products.
    write(f"{scratch}/orders.txt", "\t".join(ORDER_SCHEMA.fieldNames()) + "\n"
          "1\t10\t\t2011-01-02 03:04:05\tAlbany\tNY\t12207\tVI\t20.0\t2\t3\n"
          "2\t11\t4\t2011-01-03 10:00:00\tMiami\tFL\t33101\tMC\t5.5\t1\t1\n")
    write(f"{scratch}/product.txt", "PRODUCTID\tPRODUCTNAME\tPRODUCTGROUPCODE\tPRODUCTGROUPNAME\tINSTOCKFLAG\tFULLPRICE\n"
          "12170\tMug\tAR\tARTWORK\tY\t5.00\n13433\tLamp\tTX\tTEXTILE\tN\t9.99\n")
    write(f"{scratch}/orderline.txt", "orderlineid\torderid\tproductid\tshipdate\tunitprice\tnumunits\ttotalprice\n"
          "100\t1\t12170\t2011-01-05\t5.00\t2\t10.00\n101\t1\t13433\t\t9.99\t1\t9.99\n102\t2\t12170\t2011-01-04\t5.50\t1\t5.50\n"
          "103\t9\t12170\t2011-01-04\t5.50\t1\t5.50\n")
    lines, orders, products = sales.sales_inputs_from_files(
        spark, f"{scratch}/orders.txt", f"{scratch}/product.txt", f"{scratch}/orderline.txt")
    got = {(r.state, r.city): r.commandes_totales for r in sales_ops.revenue_by_state_city_of(lines, orders, products).collect()}
    assert got == {("NY", "Albany"): 29.99, ("FL", "Miami"): 5.5}


def test_only_a_newline_ends_a_line(spark, scratch):
    write(f"{scratch}/r/p.txt", "a\rb c\n")
    assert files.text_scan(spark, f"{scratch}/r/p.txt").count() == files.text_glob_scan(spark, f"{scratch}/r").count() == 1


def test_a_quoted_line_break_stays_in_its_invoice_row(spark, scratch):
    write(f"{scratch}/q/2010-12-06.csv", HEADER + '0,536365,85123A,"WHITE\nHANGING",6,2010-12-06 08:26:00,2.55,17850,France\n')
    assert [r.Description for r in invoices.read_invoice_files(spark, f"{scratch}/q").collect()] == ["WHITE\nHANGING"]


def test_order_times_of_files_do_not_depend_on_the_session_zone(spark, scratch):
    from comptoir.plans import sales

    write(f"{scratch}/o.tsv", "\t".join(ORDER_SCHEMA.fieldNames()) + "\n1\t7\t\t2011-01-02 03:04:05\tLyon\tNY\t01234\tVI\t12.5\t1\t2\n")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            orders = sales.sales_inputs_from_files(spark, *[f"{scratch}/o.tsv"] * 3)[1]
            assert orders.selectExpr("unix_seconds(orderdate)").first()[0] == 1293937445
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_quoted_line_break_stays_in_its_value(spark, scratch):
    path = f"{scratch}/products.tsv"
    with open(path, "w") as out:
        out.write('PRODUCTID\tPRODUCTNAME\n1\t"two\nlines"\n2\tone\n')
    assert [tuple(r) for r in files.tsv_scan(spark, path, multiLine="true").collect()] == [("1", "two\nlines"), ("2", "one")]


def test_quoted_line_breaks_in_a_file_read_by_many_tasks(spark, scratch):
    texts = ["plain", 'a "word"', "two\nlines", "\n", "", None, "many\n" * 40, '"\n"', " x ", "é\n\n;", "a\r\nb"]
    wanted = [(i, texts[i * 7 % len(texts)], f"t{i}") for i in range(400)] + [(None, None, None)]
    quoted = ["" if t is None else '"' + t.replace('"', '""') + '"' for _, t, _ in wanted]
    path = f"{scratch}/long.tsv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("n\ttext\tlast\n" + "".join(f"{'' if n is None else n}\t{q}\t{e or ''}\n" for (n, _, e), q in zip(wanted, quoted)))
    schema = StructType.fromDDL("n int, text string, last string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in (97, 1000):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", 1)
            rows = files.csv_scan_typed(spark, path, schema, sep="\t", multiLine="true")
            assert rows.rdd.getNumPartitions() > 8
            assert Counter(map(tuple, rows.collect())) == Counter(wanted)
            assert files.tsv_scan(spark, path, multiLine="true").count() == len(wanted)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
