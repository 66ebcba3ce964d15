"""What invoice lines tell about buying: cancelled sales, customers and baskets.

A purchase is an invoice line whose ``InvoiceNo`` does not start with 'C' (these are cancellations).
Repeated rows count once in every job here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_any_timestamp, utc_day
from ..functions.numbers import exact_decimal, line_amount
from ..operators.baskets import together
from ..operators.changes import change_drivers
from ..operators.clusters import k_means, share_below
from ..operators.forecast import forecast_weeks
from ..operators.latest import join_latest_before
from ..sources.tables import read_table, stored

# Parts in which the sales of one customer and product are looked up.
PARTS = 8


def is_cancellation(invoice: Column) -> Column:
    """Whether an invoice number marks a cancellation."""
    return F.startswith(invoice, F.lit("C"))


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Every cancelled line with the latest earlier sale of the same product to the same customer."""
    pair = ["CustomerID", "StockCode"]
    kept = ["_c0", "InvoiceNo", *pair]
    rows = lines.select(*kept, parse_any_timestamp(F.col("InvoiceDate")).alias("time"), "InvoiceDate")
    cancelled = rows.where(is_cancellation(F.col("InvoiceNo"))).distinct().drop("InvoiceDate")
    sales = rows.where(~is_cancellation(F.col("InvoiceNo")) & F.col("CustomerID").isNotNull()).select(*pair, "time", F.col("_c0").alias("sale_row"), F.col("InvoiceNo").alias("sale_invoice"))
    # Sales of what a customer never took back are left out before times are compared. Each customer and product
    # is looked up in several parts, as a single one may hold a large share of all sales.
    asked = lines.where(is_cancellation(F.col("InvoiceNo"))).select(*pair, F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    sales = sales.withColumn("part", F.spark_partition_id() % PARTS).join(asked, [*pair, "part"], "left_semi").drop("part")
    found = join_latest_before(cancelled, sales, pair, "time", ["sale_row", "sale_invoice"])
    return found.select(*kept, F.col("time").alias("cancel_time"), F.col("found_at").alias("sale_time"), "sale_row", "sale_invoice")


def purchases(lines: DataFrame) -> DataFrame:
    """Dated lines that are no cancellations, each once, with their UTC ``day``."""
    rows = lines.where(~is_cancellation(F.col("InvoiceNo")))
    rows = rows.select("_c0", "InvoiceNo", "StockCode", "CustomerID", "Quantity", "UnitPrice", utc_day(parse_any_timestamp(F.col("InvoiceDate"))).alias("day"))
    return rows.where("day is not null").distinct()


def customer_measures(lines: DataFrame) -> DataFrame:
    """Per customer: days since the last purchase (counted to the last of all), number of invoices, exact amount."""
    bought = purchases(lines).where("CustomerID is not null")
    invoices = bought.groupBy("CustomerID", "InvoiceNo").agg(F.max("day").alias("day"), F.sum(line_amount(F.col("Quantity"), F.col("UnitPrice"))).alias("amount"))
    customers = invoices.groupBy("CustomerID").agg(F.max("day").alias("day"), F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount"))
    last = customers.agg(F.max("day")).first()[0]
    recency = F.datediff(F.lit(last).cast("date"), F.col("day")).alias("recency_days")
    return customers.select("CustomerID", recency, "invoices", F.coalesce(F.col("amount"), F.lit(0)).cast("double").alias("amount"))


def retention(lines: DataFrame) -> DataFrame:
    """How many customers of each cohort, those who first bought in the same month, buy in every month from then on.

    Every cohort has a row for each month up to the last one with a purchase, also where nobody bought.
    """
    bought = purchases(lines).where("CustomerID is not null")
    active = bought.select("CustomerID", F.trunc("day", "month").alias("month")).distinct()
    last = active.agg(F.max("month")).first()[0]

    def later(month: Column) -> Column:
        return ((F.year(month) - F.year("cohort_month")) * 12 + F.month(month) - F.month("cohort_month")).cast("int")

    first = active.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    counted = active.join(first, "CustomerID").groupBy("cohort_month", later(F.col("month")).alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    cohorts = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = cohorts.withColumn("months_later", F.explode(F.sequence(F.lit(0), later(F.lit(last).cast("date")))))
    customers = F.coalesce("customers", F.lit(0))
    return months.join(counted, ["cohort_month", "months_later"], "left").select(
        "cohort_month", "months_later", "cohort_size", customers.alias("customers"), (customers / F.col("cohort_size")).alias("retention")
    )


# ---- named jobs -------------------------------------------------------------------------


def cancellation_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale that each cancelled invoice line most likely takes back."""
    return match_cancellations(read_table(spark, tables_dir, "invoice_lines"))


def customer_segments(spark: SparkSession, tables_dir: str, segments: int = 4) -> DataFrame:
    """Customers divided by how recently, how often and for how much they bought.

    Each measure is replaced by the share of customers with a smaller value, so that neither a few
    large customers nor the unit of a measure decides.
    """
    measures = ["recency_days", "invoices", "amount"]
    ranked = stored(customer_measures(read_table(spark, tables_dir, "invoice_lines")), "customers")
    for measure in measures:
        ranked = share_below(ranked, measure, f"{measure}_share")
    return k_means(ranked, [f"{m}_share" for m in measures], segments).select("CustomerID", *measures, "segment")


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the customers who started in a month buy again in each later month."""
    return retention(read_table(spark, tables_dir, "invoice_lines"))


def product_demand_forecast(spark: SparkSession, tables_dir: str, until: dt.date | None = None) -> DataFrame:
    """Units of each product expected in the four weeks after ``until``, beside what was then sold.

    ``until`` is 28 days before the last sale unless given; only sales up to it shape the forecast.
    """
    sales = purchases(read_table(spark, tables_dir, "invoice_lines")).select("StockCode", "day", exact_decimal(F.col("Quantity")).alias("units")).where("units > 0")
    first, last = sales.agg(F.min("day"), F.max("day")).first()
    first = first or dt.date(1970, 1, 1)
    return forecast_weeks(sales, "StockCode", until or (last or first) - dt.timedelta(days=28), first)


def sales_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each product's sales changed from month to month, by units sold and by price."""
    bought = purchases(read_table(spark, tables_dir, "invoice_lines"))
    sales = bought.select(
        "StockCode", F.trunc("day", "month").alias("month"),
        exact_decimal(F.col("Quantity")).alias("units"), line_amount(F.col("Quantity"), F.col("UnitPrice")).alias("amount"),
    )
    return change_drivers(sales.where("units > 0 and amount is not null"), "StockCode")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products on the same invoices, and how much more often than chance would have it."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    pairs = together(lines.where(~is_cancellation(F.col("InvoiceNo"))), "InvoiceNo", "StockCode")
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


# ---- the same jobs stated in DuckDB SQL over the raw table -------------------------------

_TIME_SQL = """
COALESCE(
  CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_STRPTIME(InvoiceDate, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
       THEN TRY_STRPTIME(InvoiceDate, '%m/%d/%Y %H:%M') END)
"""

#: Sales that tie for a cancellation may each be named, so this leaves out which of them was taken.
CANCELLATION_MATCHING_SQL = f"""
WITH lines AS (SELECT DISTINCT *, {_TIME_SQL} AS time FROM invoice_lines)
SELECT c._c0, c.InvoiceNo, c.CustomerID, c.StockCode, c.time AS cancel_time, MAX(s.time) AS sale_time
FROM lines c LEFT JOIN lines s
  ON NOT starts_with(s.InvoiceNo, 'C') AND s.CustomerID = c.CustomerID AND s.StockCode = c.StockCode AND s.time <= c.time
WHERE starts_with(c.InvoiceNo, 'C')
GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE NOT starts_with(InvoiceNo, 'C')),
     sizes AS (SELECT StockCode, COUNT(*) AS baskets FROM held GROUP BY StockCode),
     pairs AS (SELECT a.StockCode AS product_a, b.StockCode AS product_b, COUNT(*) AS together
               FROM held a JOIN held b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY ALL)
SELECT product_a, product_b, together, a.baskets AS baskets_a, b.baskets AS baskets_b,
       together * CAST((SELECT COUNT(DISTINCT InvoiceNo) FROM held) AS DOUBLE) / (CAST(a.baskets AS DOUBLE) * b.baskets) AS lift
FROM pairs JOIN sizes a ON a.StockCode = product_a JOIN sizes b ON b.StockCode = product_b
"""
