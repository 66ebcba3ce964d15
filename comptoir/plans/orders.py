"""Order-header jobs: previews, time buckets, calendar features and quarterly revenue.

Order times are instants; calendar days are taken in UTC whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.numbers import cents, money_sum
from ..operators.relational import first_rows, is_empty
from ..operators.reconcile import reconcile_orders
from ..operators.sales import order_revenue_by_state_city
from ..sources.tables import read_table


def orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def with_time_bucket(
    orders: DataFrame,
    today: dt.date | str | None = None,
    now: dt.datetime | None = None,
    size: str = "10 minutes",
) -> DataFrame:
    """Each dated order with its epoch-aligned bucket ``[start, end)`` and the processing stamps."""
    bucket = dates.time_bucket(F.col("orderdate"), size)
    return orders.where(F.col("orderdate").isNotNull()).select(
        "orderid",
        "orderdate",
        bucket.start.alias("start"),
        bucket.end.alias("end"),
        dates.format_day(dates.as_day(today), "dd/MM/yyyy").alias("date_lecture"),
        dates.as_instant(now).alias("date_lecture_complete"),
    )


def with_calendar(orders: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """Each order's UTC day with shifted dates, age in days, quarter, epoch and a label."""
    day = dates.utc_day(F.col("orderdate"))
    return orders.select(
        "orderid",
        "orderdate",
        day.alias("order_day"),
        dates.shift_months(day, 2).alias("add_month"),
        dates.shift_days(day, 30).alias("add_date"),
        dates.shift_days(day, -30).alias("sub_date"),
        dates.age_in_days(day, today).alias("datediff"),
        dates.calendar_quarter(day).alias("quarter"),
        dates.epoch_seconds(day).alias("epoch"),
        dates.format_day(day, "dd-MM-yyyy").alias("day_format"),
    )


def revenue_by_quarter(orders: DataFrame) -> DataFrame:
    """Orders and their exact total price per UTC calendar year and quarter."""
    day = dates.utc_day(F.col("orderdate"))
    return orders.groupBy(F.year(day).alias("year"), F.quarter(day).alias("quarter")).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum(cents(F.col("totalprice"))).alias("totalprice"),
    )


def customer_summary(orders: DataFrame) -> DataFrame:
    """Per customer: order rows, units, exact order value and the first and last order time.

    Repeated order rows count each time, as in the other order reports. Grouping is partially
    aggregated before the shuffle, so a customer with a large share of the orders costs one
    row per task.
    """
    return orders.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("numunits").alias("units"),
        money_sum(cents(F.col("totalprice"))).alias("totalprice"),
        F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"),
    )


def bucket_totals(orders: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Orders and exact order value per epoch-aligned time bucket (undated orders left out)."""
    bucket = dates.time_bucket(F.col("orderdate"), size)
    return (
        orders.where(F.col("orderdate").isNotNull())
        .groupBy(bucket.start.alias("start"), bucket.end.alias("end"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum(cents(F.col("totalprice"))).alias("totalprice"),
        )
    )


def campaign_effects(orders: DataFrame) -> DataFrame:
    """Per campaign: its orders and their value, the customers it won, how many came back and what they then spent.

    A customer belongs to the campaign of the earliest order (the smaller id on a tie), under whatever
    campaign the later ones come. Repeated rows count once, orders without a date not at all; orders without
    a campaign share a row. Customers are summed up before they meet, so one with very many orders is no burden.
    """
    dated = orders.where("orderdate is not null").dropDuplicates(["orderid"])
    dated = dated.select("orderid", "customerid", "campaignid", "orderdate", F.coalesce(cents(F.col("totalprice")), F.lit(0)).alias("value"))
    customers = dated.groupBy("customerid").agg(
        F.min(F.struct("orderdate", "orderid", "campaignid", "value")).alias("first"), F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value")
    )
    won = customers.groupBy("first.campaignid").agg(
        F.count(F.lit(1)).alias("new_customers"), F.count_if(F.col("orders") > 1).alias("returned_customers"), F.sum(F.col("value") - F.col("first.value")).alias("later_value")
    )
    sold = dated.groupBy("campaignid").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("order_value"))
    both = sold.unionByName(won, allowMissingColumns=True).groupBy("campaignid")
    counts = ("orders", "new_customers", "returned_customers")
    rows = both.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), *(F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("order_value", "later_value")))
    return rows.select("campaignid", "orders", "order_value", "new_customers", "returned_customers", "later_value")


# ---- named jobs -------------------------------------------------------------------------


def order_time_buckets(
    spark: SparkSession, tables_dir: str, today: dt.date | str | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Every dated order with its ten-minute bucket and the processing date and time."""
    return with_time_bucket(orders_table(spark, tables_dir), today, now)


def order_calendar_features(spark: SparkSession, tables_dir: str, today: dt.date | str | None = None) -> DataFrame:
    """Calendar features of every order date."""
    return with_calendar(orders_table(spark, tables_dir), today)


def order_revenue_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per calendar year and quarter."""
    return revenue_by_quarter(orders_table(spark, tables_dir))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units, value and first and last order time of every customer."""
    return customer_summary(orders_table(spark, tables_dir))


def order_bucket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and value per ten-minute bucket over the whole order table."""
    return bucket_totals(orders_table(spark, tables_dir))


def order_revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value per state and city from the order headers, each order rounded to units."""
    return order_revenue_by_state_city(orders_table(spark, tables_dir))


def first_orders(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` orders with the smallest order ids, as a preview."""
    return first_rows(orders_table(spark, tables_dir), n, order_by="orderid")


def orders_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the order table has no rows."""
    return is_empty(orders_table(spark, tables_dir))


def order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where order headers and their lines disagree on line count, units or total price."""
    return reconcile_orders(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_lines"))


def campaign_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each marketing campaign sold, whom it won and what they spent later."""
    return campaign_effects(read_table(spark, tables_dir, "shop_orders"))


# ---- the same jobs stated in DuckDB SQL over the raw table -------------------------------

_ORDER_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(epoch(orderdate) / 86400) AS INTEGER))"

ORDER_CALENDAR_FEATURES_SQL = f"""
SELECT orderid, orderdate, d AS order_day,
       CAST(d + INTERVAL 2 MONTH AS DATE) AS add_month,
       CAST(d + INTERVAL 30 DAY AS DATE) AS add_date,
       CAST(d - INTERVAL 30 DAY AS DATE) AS sub_date,
       CAST(date_diff('day', d, current_date) AS INTEGER) AS datediff,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(date_diff('day', DATE '1970-01-01', d) AS BIGINT) * 86400 AS epoch,
       strftime(d, '%d-%m-%Y') AS day_format
FROM (SELECT *, {_ORDER_DAY_SQL} AS d FROM shop_orders)
"""

ORDER_TIME_BUCKETS_SQL = """
SELECT orderid, orderdate,
       to_timestamp(floor(epoch(orderdate) / 600) * 600) AS start,
       to_timestamp(floor(epoch(orderdate) / 600) * 600 + 600) AS "end",
       strftime(current_date, '%d/%m/%Y') AS date_lecture,
       current_timestamp AS date_lecture_complete
FROM shop_orders
WHERE orderdate IS NOT NULL
"""

ORDER_REVENUE_BY_QUARTER_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       COUNT(*) AS orders,
       CAST(SUM(CAST(totalprice AS DECIMAL(18, 2))) AS DOUBLE) AS totalprice
FROM (SELECT *, {_ORDER_DAY_SQL} AS d FROM shop_orders)
GROUP BY 1, 2
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customerid, COUNT(*) AS orders, CAST(SUM(numunits) AS BIGINT) AS units,
       CAST(SUM(CAST(totalprice AS DECIMAL(18, 2))) AS DOUBLE) AS totalprice,
       MIN(orderdate) AS first_order, MAX(orderdate) AS last_order
FROM shop_orders
GROUP BY customerid
"""

ORDER_BUCKET_TOTALS_SQL = """
SELECT to_timestamp(floor(epoch(orderdate) / 600) * 600) AS start,
       to_timestamp(floor(epoch(orderdate) / 600) * 600 + 600) AS "end",
       COUNT(*) AS orders,
       CAST(SUM(CAST(totalprice AS DECIMAL(18, 2))) AS DOUBLE) AS totalprice
FROM shop_orders
WHERE orderdate IS NOT NULL
GROUP BY 1, 2
"""

FIRST_ROWS_SQL = "SELECT * FROM shop_orders ORDER BY orderid LIMIT 15"

IS_EMPTY_SQL = "SELECT COUNT(*) = 0 AS empty FROM shop_orders"

ORDER_REVENUE_BY_CITY_SQL = """
SELECT state, city,
       CAST(SUM(ROUND(numunits * CAST(totalprice AS DECIMAL(18, 2)), 0)) AS DOUBLE) AS commandes_totales
FROM shop_orders
GROUP BY state, city
"""

ORDER_RECONCILIATION_SQL = """
WITH headers AS (SELECT DISTINCT orderid, numorderlines, numunits, totalprice FROM shop_orders),
     lines AS (SELECT CASE WHEN regexp_full_match(trim(orderid), '[+-]?[0-9]+') THEN TRY_CAST(trim(orderid) AS BIGINT) END AS line_order,
                      COUNT(*) AS lines, SUM(TRY_CAST(trim(numunits) AS DECIMAL(18, 6))) AS units, SUM(TRY_CAST(trim(totalprice) AS DECIMAL(18, 6))) AS total
               FROM (SELECT DISTINCT orderlineid, orderid, numunits, totalprice FROM order_lines) GROUP BY 1)
SELECT COALESCE(orderid, line_order) AS orderid, orderid IS NOT NULL AS has_header, numorderlines AS header_lines,
       COALESCE(lines, 0) AS lines, numunits AS header_units, CAST(units AS DOUBLE) AS line_units,
       totalprice AS header_total, CAST(total AS DOUBLE) AS line_total,
       numorderlines = COALESCE(lines, 0) AS lines_agree, numunits = units AS units_agree,
       CAST(totalprice AS DECIMAL(18, 2)) = ROUND(total, 2) AS total_agree
FROM headers FULL JOIN lines ON orderid = line_order
"""

CAMPAIGN_RESULTS_SQL = """
WITH dated AS (SELECT DISTINCT * FROM shop_orders WHERE orderdate IS NOT NULL),
     numbered AS (SELECT *, COALESCE(CAST(totalprice AS DECIMAL(18, 2)), 0) AS value,
                         first_value(campaignid) OVER w AS won_by, row_number() OVER w AS number
                  FROM dated WINDOW w AS (PARTITION BY customerid ORDER BY orderdate, orderid)),
     sold AS (SELECT campaignid, COUNT(*) AS orders, SUM(value) AS order_value FROM numbered GROUP BY campaignid),
     won AS (SELECT won_by, COUNT(DISTINCT customerid) AS new_customers,
                    COUNT(DISTINCT customerid) FILTER (number > 1) AS returned_customers, SUM(value) FILTER (number > 1) AS later_value
             FROM numbered GROUP BY won_by)
SELECT campaignid, orders, CAST(order_value AS DOUBLE) AS order_value, COALESCE(new_customers, 0) AS new_customers,
       COALESCE(returned_customers, 0) AS returned_customers, CAST(COALESCE(later_value, 0) AS DOUBLE) AS later_value
FROM sold LEFT JOIN won ON won_by IS NOT DISTINCT FROM campaignid
"""
