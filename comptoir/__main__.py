"""Command line: run one named job over a folder of tables and write or show its result.

    python -m comptoir list
    python -m comptoir run revenue_by_city /data/tables --output /data/reports/revenue
    python -m comptoir run word_count /data/tables --show 20
    python -m comptoir run department_addresses /data/tables --param department=13 --show 5

Under ``spark-submit`` the session takes the cluster's settings; the job's result is written
as Parquet (or CSV with ``--format csv``) by a distributed write.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import addresses, analytics, invoices, lists, orders, phones, products, purchases, sales, text

JOBS = {
    job.__name__: job
    for job in (
        invoices.invoice_enrichment, invoices.invoice_not_reduced, invoices.invoice_calendar_features,
        invoices.daily_files_union, invoices.invoice_daily_net_income, invoices.invoice_country_net_income,
        invoices.invoice_file_lateness, invoices.invoice_country_variants, invoices.invoice_row_count,
        invoices.invoice_monthly_net_income, invoices.country_canonical_totals,
        orders.order_time_buckets, orders.order_calendar_features, orders.order_revenue_by_quarter,
        orders.order_bucket_totals, orders.customer_order_summary, orders.order_revenue_by_city, orders.first_orders, orders.orders_empty,
        orders.order_reconciliation, orders.campaign_results,
        purchases.cancellation_matching, purchases.customer_segments, purchases.customer_retention,
        purchases.product_demand_forecast, purchases.products_bought_together, purchases.sales_change_drivers,
        sales.sales_lines_joined, sales.lines_join_orders, sales.unmatched_order_lines, sales.revenue_by_city,
        sales.revenue_by_city_sql, sales.state_revenue_totals, sales.revenue_by_product_group,
        sales.state_sales_window, sales.state_sales_folder_export, sales.order_ship_delays, sales.sales_table_load,
        analytics.sales_analytics_run,
        products.product_code_checks, products.product_nine_digit_ids,
        phones.phone_number_check, phones.custom_validator, phones.phone_validity_by_customer, phones.customer_phone_groups,
        addresses.address_labelling, addresses.address_department_codes, addresses.department_addresses,
        addresses.department_export_counts, addresses.address_department_export, addresses.cadastre_nearest_osm,
        lists.names_ending_with, lists.scaled_numbers, lists.stepped_range_above, lists.capitalized_names,
        text.split_words, text.explode_words, text.word_count, text.top_words, text.frequent_words_approx,
        text.token_contains_filter, text.prefix_filter, text.line_profile, text.line_profile_upper,
        text.trimmed_length, text.comma_space_tokens_export, text.word_count_text_export, text.file_word_weights,
    )
}


def job_parameters(job, pairs: list[str]) -> dict:
    """``name=value`` pairs as keyword arguments, each converted to its default's type."""
    defaults = {
        name: p.default
        for name, p in list(inspect.signature(job).parameters.items())[2:]
        if p.default is not inspect.Parameter.empty
    }
    params = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in defaults:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}; it takes {sorted(defaults)}")
        default = defaults[name]
        params[name] = type(default)(value) if isinstance(default, (int, float, str)) else value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m comptoir", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the job names")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding one <table>.parquet per input table")
    target = run.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="folder to write the result to (replaced)")
    target.add_argument("--show", type=int, metavar="N", help="print N rows instead of writing")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="a job parameter, such as department=13 or k=20 (repeatable)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"comptoir {args.job}").getOrCreate()
    job = JOBS[args.job]
    result = job(spark, args.tables_dir, **job_parameters(job, args.param))
    if args.show is not None:
        result.show(args.show, truncate=False)
    else:
        writer = result.write.mode("overwrite")
        (writer.option("header", "true").csv if args.format == "csv" else writer.parquet)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
