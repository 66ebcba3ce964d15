"""Sales jobs: order lines joined to order headers and products, and revenue reports.

Lines reference orders by an order id written as text and products by exact product-id text.
Joins are inner, so lines with a missing order or product drop out (``unmatched_order_lines``
lists them). The product catalogue is a small dimension and is broadcast after a size check;
the line-to-order join shuffles both sides on the order id. Reports that only need totals sum
the line amounts per order before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..operators import sales as ops
from ..operators.load import append_new, judged_lines
from ..operators.joins import bounded_broadcast, join_lines_orders, join_sales, unmatched_lines
from ..sources.files import csv_scan_typed, tsv_scan
from ..sources.schemas import ORDER_SCHEMA
from ..sources.sinks import csv_sink
from ..sources.tables import read_table, stored
from ..session import run_folder

SALES_COLUMNS = [
    "orderid", "productid", "orderlineid", "shipdate", "unitprice", "numunits", "totalprice",
    "customerid", "campaignid", "orderdate", "city", "state", "zipcode", "paymenttype",
    "totalprice_orders", "numorderlines", "numunits_orders", "PRODUCTNAME", "PRODUCTGROUPCODE",
    "PRODUCTGROUPNAME", "INSTOCKFLAG", "FULLPRICE",
]

# Name of the view the SQL form of the revenue report reads (not "orders", a common table name).
SALES_VIEW = "sales_lines"

# Revenue per state and city over the joined sales rows with their amounts, as SQL over the sales view.
REVENUE_BY_CITY_VIEW_SQL = f"""
SELECT state, city, CAST(SUM(total_amount) AS DOUBLE) AS commandes_totales
FROM {SALES_VIEW}
GROUP BY state, city
"""


def sales_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order lines, order headers and the product catalogue from the stored tables."""
    return (
        read_table(spark, tables_dir, "order_lines"),
        read_table(spark, tables_dir, "shop_orders"),
        read_table(spark, tables_dir, "product_catalog"),
    )


def sales_inputs_from_files(
    spark: SparkSession, orders_path: str, products_path: str, lines_path: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order lines, order headers and products read from delivered tab-separated files.

    Order headers take the declared order schema (timestamps as 'yyyy-MM-dd HH:mm:ss', UTC);
    products and lines keep every column as text, as their jobs expect.
    """
    orders = csv_scan_typed(spark, orders_path, ORDER_SCHEMA, sep="\t", timestampFormat="yyyy-MM-dd HH:mm:ss", timeZone="UTC")
    return tsv_scan(spark, lines_path), orders, tsv_scan(spark, products_path)


def sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matching (line, order, product) combination."""
    return join_sales(*sales_inputs(spark, tables_dir))


def sales_lines_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined sales rows with one order id and one product id column."""
    return sales_rows(spark, tables_dir).select(*SALES_COLUMNS)


def lines_join_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines joined to their order headers; clashing order columns renamed."""
    lines, orders, _ = sales_inputs(spark, tables_dir)
    return join_lines_orders(lines, orders)


def unmatched_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines without an order ('no_order') or, failing that, a product ('no_product')."""
    return unmatched_lines(*sales_inputs(spark, tables_dir))


def ship_delays(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order state: lines, lines without a ship date, lines shipped before their order day,
    and the longest wait in days between the order's UTC day and the ship date."""
    ship = F.col("shipdate")
    ship_day = F.when(ship.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), ship.try_cast("date"))
    wait = F.datediff(ship_day, utc_day(F.col("orderdate")))
    return (
        join_lines_orders(lines, orders)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(ship_day.isNull(), 1)).alias("missing_shipdate"),
            F.count(F.when(wait < 0, 1)).alias("shipped_before_order"),
            F.max(wait).alias("max_ship_days"),
        )
    )


def order_ship_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ship-date quality per state: missing dates and lines shipped before they were ordered."""
    lines, orders, _ = sales_inputs(spark, tables_dir)
    return ship_delays(lines, orders)


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per state and city of the joined sales rows (summed per order first)."""
    return ops.revenue_by_state_city_of(*sales_inputs(spark, tables_dir))


def revenue_by_city_sql_of(sales: DataFrame) -> DataFrame:
    """Register joined sales rows and their amounts as the sales view, and total it per state and city in SQL."""
    ops.sales_amount(sales).createOrReplaceTempView(SALES_VIEW)
    return sales.sparkSession.sql(REVENUE_BY_CITY_VIEW_SQL)


def revenue_by_city_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue per state and city, stated in SQL over the joined rows registered as a view."""
    return revenue_by_city_sql_of(sales_rows(spark, tables_dir))


def state_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per state (summed per order first)."""
    return ops.revenue_by_state_of(*sales_inputs(spark, tables_dir))


def revenue_by_product_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and revenue per product group and state."""
    return ops.revenue_by_product_group(sales_rows(spark, tables_dir))


def state_sales_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each joined line with its whole state's revenue."""
    lines, orders, products = sales_inputs(spark, tables_dir)
    products = bounded_broadcast(products)  # checked once, shared by both joins below
    totals = ops.revenue_by_state_of(lines, orders, products, max_products=None)
    rows = join_sales(lines, orders, products, max_products=None)
    return ops.state_sales_window(rows, states=orders, totals=totals)


def state_sales_folder_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the per-line state sales as a folder of headed CSV files, replacing any earlier export.

    ``path`` defaults to a new folder under the session's shared folder. Returns the exported
    rows.
    """
    rows = state_sales_window(spark, tables_dir)
    csv_sink(rows, path or run_folder(spark, "state_sales"))
    return rows


def load_sales(lines: DataFrame, orders: DataFrame, products: DataFrame, sales_path: str, quarantine_path: str) -> DataFrame:
    """Add usable lines to the sales table, and the others, as delivered and with their reason, to the quarantine.

    Lines that a table already holds stay as they are, so the same load can be repeated. A line whose
    order arrives later is loaded then; its quarantine row remains as a record. Returns all lines of
    this load with ``reject_reason`` (null: loaded).
    """
    judged = stored(judged_lines(lines, orders, products), "judged-lines")
    append_new(judged.where("reject_reason is null").drop("reject_reason", "delivered"), sales_path, "orderlineid")
    append_new(judged.where("reject_reason is not null").select("delivered.*", "reject_reason"), quarantine_path, "orderlineid")
    return judged.drop("delivered")


def sales_table_load(
    spark: SparkSession, tables_dir: str, sales_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Load the order lines into a sales table and a quarantine table, by default new ones in the session's shared folder."""
    base = run_folder(spark, "sales_load")
    return load_sales(*sales_inputs(spark, tables_dir), sales_path or f"{base}/sales", quarantine_path or f"{base}/quarantine")


# ---- the same reports stated in DuckDB SQL over the raw tables -------------------------

# Order id text read as an integer: optional sign and digits, surrounding spaces allowed.
_LINE_ORDER_ID_SQL = (
    "CASE WHEN regexp_full_match(trim(l.orderid), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(l.orderid) AS BIGINT) END"
)
# A line's amount: units times total price as exact decimals, rounded half away from zero.
_LINE_AMOUNT_SQL = (
    "ROUND(CAST(TRY_CAST(trim(l.numunits) AS DECIMAL(18, 6)) AS DECIMAL(38, 6))"
    " * CAST(TRY_CAST(trim(l.totalprice) AS DECIMAL(18, 6)) AS DECIMAL(38, 6)), 2)"
)
_SALES_FROM_SQL = f"""
FROM order_lines l
JOIN shop_orders o ON o.orderid = {_LINE_ORDER_ID_SQL}
JOIN product_catalog p ON p.PRODUCTID = l.productid
"""

SALES_LINES_JOINED_SQL = f"""
SELECT o.orderid, l.productid, l.orderlineid, l.shipdate, l.unitprice, l.numunits, l.totalprice,
       o.customerid, o.campaignid, o.orderdate, o.city, o.state, o.zipcode, o.paymenttype,
       o.totalprice AS totalprice_orders, o.numorderlines, o.numunits AS numunits_orders,
       p.PRODUCTNAME, p.PRODUCTGROUPCODE, p.PRODUCTGROUPNAME, p.INSTOCKFLAG, p.FULLPRICE
{_SALES_FROM_SQL}
"""

LINES_JOIN_ORDERS_SQL = f"""
SELECT o.orderid, l.orderlineid, l.productid, l.shipdate, l.unitprice, l.numunits, l.totalprice,
       o.customerid, o.campaignid, o.orderdate, o.city, o.state, o.zipcode, o.paymenttype,
       o.totalprice AS totalprice_orders, o.numorderlines, o.numunits AS numunits_orders
FROM order_lines l
JOIN shop_orders o ON o.orderid = {_LINE_ORDER_ID_SQL}
"""

UNMATCHED_ORDER_LINES_SQL = f"""
SELECT * FROM (
  SELECT l.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.orderid = {_LINE_ORDER_ID_SQL})
              THEN 'no_order'
              WHEN NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.PRODUCTID = l.productid)
              THEN 'no_product' END AS reason
  FROM order_lines l
) WHERE reason IS NOT NULL
"""

REVENUE_BY_CITY_SQL = f"""
SELECT o.state, o.city, CAST(SUM({_LINE_AMOUNT_SQL}) AS DOUBLE) AS commandes_totales
{_SALES_FROM_SQL}
GROUP BY o.state, o.city
"""

STATE_REVENUE_TOTALS_SQL = f"""
SELECT o.state, CAST(SUM({_LINE_AMOUNT_SQL}) AS DOUBLE) AS ventes_dep
{_SALES_FROM_SQL}
GROUP BY o.state
"""

REVENUE_BY_PRODUCT_GROUP_SQL = f"""
SELECT p.PRODUCTGROUPNAME, o.state, COUNT(*) AS lines,
       CAST(SUM({_LINE_AMOUNT_SQL}) AS DOUBLE) AS revenue
{_SALES_FROM_SQL}
GROUP BY p.PRODUCTGROUPNAME, o.state
"""

ORDER_SHIP_DELAYS_SQL = f"""
SELECT state, COUNT(*) AS lines, COUNT(*) FILTER (WHERE ship_day IS NULL) AS missing_shipdate,
       COUNT(*) FILTER (WHERE date_diff('day', order_day, ship_day) < 0) AS shipped_before_order,
       CAST(MAX(date_diff('day', order_day, ship_day)) AS INTEGER) AS max_ship_days
FROM (
  SELECT o.state,
         CASE WHEN regexp_full_match(l.shipdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(l.shipdate AS DATE) END AS ship_day,
         DATE '1970-01-01' + CAST(floor(epoch(o.orderdate) / 86400) AS INTEGER) AS order_day
  FROM order_lines l
  JOIN shop_orders o ON o.orderid = {_LINE_ORDER_ID_SQL}
)
GROUP BY state
"""

SALES_TABLE_LOAD_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT * FROM shop_orders), p AS (SELECT DISTINCT * FROM product_catalog),
judged AS (
  SELECT l.orderlineid, {_LINE_ORDER_ID_SQL} AS orderid, l.productid, o.customerid, o.orderdate, o.city, o.state,
         p.PRODUCTNAME, p.PRODUCTGROUPNAME,
         CASE WHEN regexp_full_match(l.shipdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(l.shipdate AS DATE) END AS shipdate,
         CAST(TRY_CAST(trim(l.numunits) AS DECIMAL(18, 6)) AS DOUBLE) AS numunits,
         CAST(TRY_CAST(trim(l.unitprice) AS DECIMAL(18, 6)) AS DOUBLE) AS unitprice,
         CAST(TRY_CAST(trim(l.totalprice) AS DECIMAL(18, 6)) AS DOUBLE) AS totalprice,
         CAST({_LINE_AMOUNT_SQL} AS DOUBLE) AS amount, o.orderid IS NULL AS no_order, p.PRODUCTID IS NULL AS no_product
  FROM l LEFT JOIN o ON o.orderid = {_LINE_ORDER_ID_SQL} LEFT JOIN p ON p.PRODUCTID = l.productid
)
SELECT * EXCLUDE (no_order, no_product),
       CASE WHEN no_order THEN 'no_order' WHEN no_product THEN 'no_product' WHEN amount IS NULL THEN 'bad_number' END AS reject_reason
FROM judged
"""

STATE_SALES_WINDOW_SQL = f"""
SELECT l.orderlineid, o.zipcode, p.PRODUCTGROUPNAME, o.state,
       CAST(SUM({_LINE_AMOUNT_SQL}) OVER (PARTITION BY o.state) AS DOUBLE) AS ventes_dep
{_SALES_FROM_SQL}
"""
