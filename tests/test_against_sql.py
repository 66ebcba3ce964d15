"""Every job with a SQL statement of its result agrees with DuckDB on the same tables.

Runs on the regular tables and on the odd copy, which holds nulls, repeated rows and repeated
keys. Columns stamped with the processing time are left out of the comparison.
"""

from __future__ import annotations

import pytest

from comptoir.plans import addresses, invoices, lists, orders, phones, products, sales, text

from .conftest import assert_same_rows, duck, tables_dir

STAMPS = ("Created_dt", "date_lecture_complete")

CASES = [
    (invoices.invoice_enrichment, invoices.INVOICE_ENRICHMENT_SQL),
    (invoices.invoice_not_reduced, invoices.INVOICE_NOT_REDUCED_SQL),
    (invoices.invoice_calendar_features, invoices.INVOICE_CALENDAR_FEATURES_SQL),
    (invoices.daily_files_union, invoices.DAILY_FILES_UNION_SQL),
    (invoices.invoice_daily_net_income, invoices.INVOICE_DAILY_NET_INCOME_SQL),
    (invoices.invoice_country_net_income, invoices.INVOICE_COUNTRY_NET_INCOME_SQL),
    (invoices.invoice_monthly_net_income, invoices.INVOICE_MONTHLY_NET_INCOME_SQL),
    (invoices.country_canonical_totals, invoices.COUNTRY_CANONICAL_TOTALS_SQL),
    (invoices.invoice_row_count, invoices.ROW_COUNT_SQL),
    (invoices.invoice_file_lateness, invoices.INVOICE_FILE_LATENESS_SQL),
    (invoices.invoice_country_variants, invoices.INVOICE_COUNTRY_VARIANTS_SQL),
    (sales.order_ship_delays, sales.ORDER_SHIP_DELAYS_SQL),
    (orders.order_time_buckets, orders.ORDER_TIME_BUCKETS_SQL),
    (orders.order_calendar_features, orders.ORDER_CALENDAR_FEATURES_SQL),
    (orders.order_revenue_by_quarter, orders.ORDER_REVENUE_BY_QUARTER_SQL),
    (orders.order_bucket_totals, orders.ORDER_BUCKET_TOTALS_SQL),
    (orders.customer_order_summary, orders.CUSTOMER_ORDER_SUMMARY_SQL),
    (orders.order_revenue_by_city, orders.ORDER_REVENUE_BY_CITY_SQL),
    (orders.order_reconciliation, orders.ORDER_RECONCILIATION_SQL),
    (orders.first_orders, orders.FIRST_ROWS_SQL),
    (orders.orders_empty, orders.IS_EMPTY_SQL),
    (sales.sales_table_load, sales.SALES_TABLE_LOAD_SQL),
    (orders.campaign_results, orders.CAMPAIGN_RESULTS_SQL),
    (sales.sales_lines_joined, sales.SALES_LINES_JOINED_SQL),
    (sales.lines_join_orders, sales.LINES_JOIN_ORDERS_SQL),
    (sales.unmatched_order_lines, sales.UNMATCHED_ORDER_LINES_SQL),
    (sales.revenue_by_city, sales.REVENUE_BY_CITY_SQL),
    (sales.revenue_by_city_sql, sales.REVENUE_BY_CITY_SQL),
    (sales.state_revenue_totals, sales.STATE_REVENUE_TOTALS_SQL),
    (sales.revenue_by_product_group, sales.REVENUE_BY_PRODUCT_GROUP_SQL),
    (sales.state_sales_window, sales.STATE_SALES_WINDOW_SQL),
    (products.product_code_checks, products.PRODUCT_CODE_CHECKS_SQL),
    (products.product_nine_digit_ids, products.PRODUCT_NINE_DIGIT_IDS_SQL),
    (phones.phone_number_check, phones.PHONE_NUMBER_CHECK_SQL),
    (phones.custom_validator, phones.CUSTOM_VALIDATOR_SQL),
    (phones.phone_validity_by_customer, phones.PHONE_VALIDITY_BY_CUSTOMER_SQL),
    (addresses.address_labelling, addresses.ADDRESS_LABELLING_SQL),
    (addresses.address_department_codes, addresses.ADDRESS_DEPARTMENT_CODES_SQL),
    (addresses.department_addresses, addresses.DEPARTMENT_ADDRESSES_SQL),
    (addresses.department_export_counts, addresses.DEPARTMENT_EXPORT_COUNTS_SQL),
    (lists.names_ending_with, lists.NAMES_ENDING_WITH_SQL),
    (lists.scaled_numbers, lists.SCALED_NUMBERS_SQL),
    (lists.stepped_range_above, lists.STEPPED_RANGE_ABOVE_SQL),
    (lists.capitalized_names, lists.CAPITALIZED_NAMES_SQL),
    (text.split_words, text.SPLIT_WORDS_SQL),
    (text.explode_words, text.EXPLODE_WORDS_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.frequent_words_approx, text.FREQUENT_WORDS_APPROX_SQL),
    (text.token_contains_filter, text.TOKEN_CONTAINS_FILTER_SQL),
    (text.prefix_filter, text.PREFIX_FILTER_SQL),
    (text.line_profile, text.LINE_PROFILE_SQL),
    (text.line_profile_upper, text.LINE_PROFILE_UPPER_SQL),
    (text.trimmed_length, text.TRIMMED_LENGTH_SQL),
    (addresses.address_department_export, addresses.ADDRESS_DEPARTMENT_EXPORT_SQL),
    (text.comma_space_tokens_export, text.COMMA_SPACE_TOKENS_EXPORT_SQL),
    (text.word_count_text_export, text.WORD_COUNT_TEXT_EXPORT_SQL),
    (sales.state_sales_folder_export, sales.STATE_SALES_WINDOW_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = tables_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same_rows(job(spark, folder), con, sql, skip=STAMPS)
