"""The sales analytics program: every sales-side job in one run, each result written as a table.

Steps: enrich the invoices and keep the undiscounted lines, join the sales rows, total revenue
per city (as DataFrame code and as SQL), put state totals on each line, bucket orders in time,
derive invoice calendar features, check product codes and phone numbers. Each result is
written as a Parquet table under one run folder; the returned table lists the steps with
their row counts, read back from what was written.

The joined sales rows are written once and the revenue steps read that table, so the joins
(the expensive shuffles) run once per program, and each later step starts from committed
files rather than from the whole lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sales as sales_ops
from ..operators.relational import union_all
from ..session import run_folder
from . import invoices, orders, phones, products, sales

STEPS = [
    "invoice_enrichment",
    "invoice_not_reduced",
    "sales_lines_joined",
    "revenue_by_city",
    "revenue_by_city_sql",
    "state_sales_window",
    "order_time_buckets",
    "invoice_calendar_features",
    "product_code_checks",
    "phone_number_check",
]


def _committed_at(spark: SparkSession, path: str) -> int:
    """When the table at ``path`` was committed, in epoch milliseconds; 0 if it was not."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    files = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(marker).getModificationTime() if files.exists(marker) else 0


def _jobs(spark: SparkSession, tables_dir: str, out_dir: str, today) -> dict[str, Callable[[], DataFrame]]:
    joined = f"{out_dir}/sales_lines_joined"

    def from_joined() -> DataFrame:
        return spark.read.parquet(joined)

    def state_window() -> DataFrame:
        rows = from_joined()
        return sales_ops.state_sales_window(rows, states=rows)

    return {
        "invoice_enrichment": lambda: invoices.invoice_enrichment(spark, tables_dir),
        "invoice_not_reduced": lambda: invoices.invoice_not_reduced(spark, tables_dir),
        "sales_lines_joined": lambda: sales.sales_lines_joined(spark, tables_dir),
        "revenue_by_city": lambda: sales_ops.revenue_by_state_city(from_joined()),
        "revenue_by_city_sql": lambda: sales.revenue_by_city_sql_of(from_joined()),
        "state_sales_window": state_window,
        "order_time_buckets": lambda: orders.order_time_buckets(spark, tables_dir),
        "invoice_calendar_features": lambda: invoices.invoice_calendar_features(spark, tables_dir, today),
        "product_code_checks": lambda: products.product_code_checks(spark, tables_dir),
        "phone_number_check": lambda: phones.phone_number_check(spark, tables_dir),
    }


def sales_analytics_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    today: dt.date | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run every step, write each result under ``out_dir``; return ``step``, ``path``, ``rows``.

    ``out_dir`` defaults to a new folder under the session's shared folder. ``today`` fixes
    the processing date of the calendar steps. After a failure, a rerun over the same tables with
    the same ``out_dir`` and ``resume`` keeps the steps already committed and computes the rest.
    Resuming a run of other tables or of another ``today`` is refused.
    """
    out_dir = out_dir or run_folder(spark, "sales_analytics")
    inputs, noted = f"tables {tables_dir}, today {today}", f"{out_dir}/run_inputs"
    if resume and _committed_at(spark, noted):
        if (earlier := spark.read.text(noted).first()[0]) != inputs:
            raise ValueError(f"cannot resume: {out_dir} holds a run of {earlier}, not of {inputs}")
    else:
        resume = False
        spark.range(1).select(F.lit(inputs).alias("value")).write.mode("overwrite").text(noted)
    started = _committed_at(spark, noted)  # steps committed before belong to an earlier run
    jobs = _jobs(spark, tables_dir, out_dir, today)
    summaries = []
    for step in STEPS:
        path = f"{out_dir}/{step}"
        if not (resume and _committed_at(spark, path) >= started):
            jobs[step]().write.mode("overwrite").parquet(path)
        summaries.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(step).alias("step"), F.lit(path).alias("path"), "rows"
            )
        )
    return union_all(*summaries)
