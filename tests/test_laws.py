"""Relations between jobs that must hold on any data, checked on the regular and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comptoir.operators import relational, text as text_ops
from comptoir.plans import addresses, invoices, orders, phones, sales, text
from comptoir.sources.schemas import TABLE_SCHEMAS

from .conftest import as_bag, tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


def test_sql_form_equals_dataframe_form(spark, folder):
    a = sales.revenue_by_city(spark, folder).collect()
    b = sales.revenue_by_city_sql(spark, folder).collect()
    assert as_bag(a) == as_bag(b)


def test_both_revenue_forms_keep_very_large_and_very_fine_numbers(spark, scratch):
    tables = {  # made up for the test
        "shop_orders": [(n, 1, 1, dt.datetime(2024, 1, 1), city, "CA", "94000", "VI", 1.0, 1, 1) for n, city in ((1, "large"), (2, "fine"))],
        "product_catalog": [("P", "name", "G", "group", "Y", "1.00")],
        "order_lines": [("a", "1", "P", None, None, "1", "1234567890123"), ("b", "2", "P", None, None, "1000000", "0.0000004")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    for job in (sales.revenue_by_city, sales.revenue_by_city_sql):
        assert {r.city: r.commandes_totales for r in job(spark, scratch).collect()} == {"large": 1234567890123.0, "fine": 0.4}


def test_window_total_equals_state_totals(spark, folder):
    window = sales.state_sales_window(spark, folder).select("state", "ventes_dep").distinct()
    totals = sales.state_revenue_totals(spark, folder)
    by_city = sales.revenue_by_city(spark, folder).groupBy("state").agg(
        F.sum(F.col("commandes_totales").cast("decimal(38,2)")).cast("double").alias("ventes_dep")
    )
    assert as_bag(window.collect()) == as_bag(totals.collect()) == as_bag(by_city.collect())


def test_dropped_plus_joined_lines_are_all_lines(spark, folder):
    lines, _, _ = sales.sales_inputs(spark, folder)
    dropped = sales.unmatched_order_lines(spark, folder)
    joined_ids = sales.sales_rows(spark, folder).select("orderlineid").distinct()
    survivors = lines.join(joined_ids, "orderlineid", "left_semi").count()
    assert survivors + dropped.count() == lines.count()


def test_word_counts_sum_to_token_occurrences(spark, folder):
    total = text.word_count(spark, folder).agg(F.sum("valeur")).first()[0]
    assert total == text.explode_words(spark, folder).count()


def test_phone_counts_add_up(spark, folder):
    per_customer = phones.phone_validity_by_customer(spark, folder)
    assert per_customer.where(F.col("valid") + F.col("invalid") + F.col("missing") != F.col("contacts")).count() == 0
    checked = phones.phone_number_check(spark, folder).select("contact_id", F.col("test_phone").alias("a"))
    custom = phones.custom_validator(spark, folder).select("contact_id", F.col("is_valid").alias("b"))
    assert checked.join(custom, "contact_id").where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_union_count_is_sum_of_days(spark, folder):
    lines = invoices.invoice_lines(spark, folder)
    days = ["2010-12-06.csv", "2011-01-20.csv", "2011-12-08.csv", "1999-01-01.csv"]
    union = invoices.daily_files_union(spark, folder, days)
    assert union.count() == sum(lines.where(F.col("file_name") == d).count() for d in days)


def test_export_counts_sum_to_department_rows(spark, folder):
    counts = addresses.department_export_counts(spark, folder).groupBy("code_department").agg(F.sum("n").alias("n"))
    rows = addresses.address_labelling(spark, folder).where(F.col("code_department").isNotNull())
    assert as_bag(counts.collect()) == as_bag(rows.groupBy("code_department").count().collect())


def test_one_processing_stamp_per_run(spark, folder):
    stamps = invoices.invoice_enrichment(spark, folder).select("Created_dt").distinct().count()
    assert stamps == 1


def test_is_empty_and_first_rows(spark, folder):
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    assert relational.is_empty(orders).first().empty is False
    assert relational.is_empty(orders.where(F.lit(False))).first().empty is True
    assert relational.is_empty(orders.select(F.lit(None).alias("x")).limit(1)).first().empty is False
    preview = relational.first_rows(orders, 15, "orderid").collect()
    smallest = sorted(r.orderid for r in orders.select("orderid").collect())[:15]
    assert [r.orderid for r in preview] == smallest


def test_frequent_words_against_brute_force(spark, folder):
    support, error = 0.001, 0.0001
    counts = {r.texte: r.valeur for r in text.word_count(spark, folder).collect()}
    n = sum(counts.values())
    got = {r.texte: r.estimate for r in text.frequent_words_approx(spark, folder, support, error).collect()}
    for token, count in counts.items():
        if count >= support * n:
            assert token in got
        if count < (support - error) * n:
            assert token not in got
    assert all(abs(got[t] - counts[t]) <= error * n for t in got)


def test_frequent_words_finds_a_dominant_word(spark):
    # Made-up lines for the test: one word is a third of all occurrences.
    rows = [(i, "hot " + " ".join(f"w{i}_{j}" for j in range(2))) for i in range(3000)]
    lines = spark.createDataFrame(rows, "line_id long, value string")
    got = {r.texte: r.estimate for r in text_ops.frequent_words(lines, 0.01, 0.001).collect()}
    assert got == {"hot": 3000}


def test_top_words_ties_break_by_text(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "texte string, valeur long")
    got = [tuple(r) for r in text_ops.top_words(counts, 3).collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_analytics_run_writes_every_step_and_resumes(spark, scratch, monkeypatch):
    from comptoir.plans import analytics

    folder = tables_dir("sf0.001")
    first = {r.step: r.rows for r in analytics.sales_analytics_run(spark, folder, scratch).collect()}
    assert set(first) == set(analytics.STEPS)
    assert first["revenue_by_city"] == sales.revenue_by_city(spark, folder).count()
    again = {r.step: r.rows for r in analytics.sales_analytics_run(spark, folder, scratch, resume=True).collect()}
    assert again == first

    # a new run over other tables that stops after its first step must not take up the earlier run's results
    other, steps = tables_dir("odd"), analytics.STEPS
    monkeypatch.setattr(analytics, "STEPS", steps[:1])
    analytics.sales_analytics_run(spark, other, scratch)
    monkeypatch.setattr(analytics, "STEPS", steps)
    resumed = {r.step: r.rows for r in analytics.sales_analytics_run(spark, other, scratch, resume=True).collect()}
    assert resumed["order_time_buckets"] == orders.order_time_buckets(spark, other).count() != first["order_time_buckets"]
    with pytest.raises(ValueError, match="cannot resume"):
        analytics.sales_analytics_run(spark, folder, scratch, resume=True)
    with pytest.raises(ValueError, match="cannot resume"):
        analytics.sales_analytics_run(spark, other, scratch, today=dt.date(2020, 1, 1), resume=True)


def test_frequent_words_of_no_text(spark):
    lines = spark.createDataFrame([(1, ""), (2, "   ")], "line_id long, value string")
    assert text_ops.frequent_words(lines).count() == 0


def test_analytics_steps_equal_the_separate_jobs(spark, scratch):
    from comptoir.plans import analytics

    folder = tables_dir("sf0.01")
    analytics.sales_analytics_run(spark, folder, scratch).collect()
    for step, job in [("revenue_by_city", sales.revenue_by_city), ("state_sales_window", sales.state_sales_window),
                      ("revenue_by_city_sql", sales.revenue_by_city_sql)]:
        written = spark.read.parquet(f"{scratch}/{step}")
        assert as_bag(written.collect()) == as_bag(job(spark, folder).collect())


def test_sql_form_registers_its_own_view(spark):
    sales.revenue_by_city_sql(spark, tables_dir("sf0.001")).collect()
    assert sales.SALES_VIEW != "orders"
    assert spark.catalog.tableExists(sales.SALES_VIEW)
    assert "GROUP BY state, city" in sales.REVENUE_BY_CITY_VIEW_SQL


def test_monthly_totals_add_up_to_daily_file_totals(spark, folder):
    def overall(df):
        row = df.agg(
            F.sum("lines").alias("lines"),
            F.sum(F.col("total_amount").cast("decimal(38,2)")).alias("total_amount"),
            F.sum("reduction").alias("reduction"),
            F.sum(F.col("net_income").cast("decimal(38,2)")).alias("net_income"),
        ).first()
        return row.asDict()

    monthly = invoices.invoice_monthly_net_income(spark, folder)
    assert overall(monthly) == overall(invoices.invoice_daily_net_income(spark, folder))
    assert monthly.select("month").distinct().count() == monthly.count()


def test_customer_summaries_cover_every_order(spark, folder):
    summary = orders.customer_order_summary(spark, folder)
    by_quarter = orders.order_revenue_by_quarter(spark, folder)
    total = orders.orders_table(spark, folder).count()
    assert summary.agg(F.sum("orders")).first()[0] == total == by_quarter.agg(F.sum("orders")).first()[0]
    assert summary.select("customerid").distinct().count() == summary.count()
    assert summary.where(F.col("first_order") > F.col("last_order")).count() == 0
