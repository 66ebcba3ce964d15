"""Physical plans: the work stays in the JVM, scans read only what is needed, no pairs blow up."""

from __future__ import annotations

import contextlib
import io

import pytest

from comptoir.plans import addresses, invoices, lists, orders, phones, products, sales, text

from .conftest import tables_dir

JOBS = [
    invoices.invoice_enrichment, invoices.invoice_calendar_features, invoices.invoice_daily_net_income,
    orders.order_time_buckets, orders.order_calendar_features, orders.order_revenue_by_quarter,
    sales.revenue_by_city, sales.revenue_by_city_sql, sales.state_sales_window, sales.unmatched_order_lines,
    sales.revenue_by_product_group, products.product_code_checks, products.product_nine_digit_ids,
    phones.phone_number_check, phones.phone_validity_by_customer, addresses.address_labelling,
    addresses.department_export_counts, lists.names_ending_with, lists.stepped_range_above,
    lists.capitalized_names, text.word_count, text.top_words, text.line_profile_upper, text.trimmed_length,
]


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairs(spark, job):
    plan = plan_text(job(spark, tables_dir("sf0.01")))
    for operator in ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan


def test_custom_rule_is_the_only_python(spark):
    plan = plan_text(phones.custom_validator(spark, tables_dir("sf0.01")))
    assert "ArrowEvalPython" in plan


def test_state_totals_are_not_a_state_window(spark):
    plan = plan_text(sales.state_sales_window(spark, tables_dir("sf0.01")))
    assert "Window" not in plan.replace("WindowGroupLimit", "")
    assert "BroadcastExchange" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(sales.revenue_by_city(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<orderid:string,productid:string,numunits:string,totalprice:string>" in plan
    assert "ReadSchema: struct<orderid:bigint,city:string,state:string>" in plan
    assert "ReadSchema: struct<PRODUCTID:string>" in plan


def test_file_filter_reaches_the_scan(spark):
    plan = plan_text(invoices.daily_files_union(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [In(file_name, [" in plan


def test_aggregates_combine_before_the_shuffle(spark):
    plan = plan_text(sales.revenue_by_city(spark, tables_dir("sf0.01")), "simple")
    assert plan.count("HashAggregate") >= 2
    assert "partial_sum" in plan
