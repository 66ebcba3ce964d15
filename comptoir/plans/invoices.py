"""Invoice jobs: enrichment of daily invoice lines, discounts, calendar features and totals.

Daily invoice files arrive as headed CSVs with every column as text. The enrichment adds the
line amount (quantity times unit price, exact, rounded to cents), two discount rules, the net
income, a composite order id and one processing stamp for the whole run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.numbers import (
    banded_discount,
    line_amount,
    money_sum,
    net_income,
    threshold_discount,
    whole_number,
)
from ..functions.strings import composite_key
from ..operators.relational import row_count
from ..sources.files import csv_scan
from ..sources.schemas import INVOICE_FILE_SCHEMA
from ..sources.tables import read_table


def read_invoice_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Daily invoice CSVs (a folder, a wildcard or a list of files) as one text table.

    Each file's header line is skipped and its columns are taken by position; ``file_name`` is
    the name of the file each row came from. Quoted values may span lines, so one task reads a
    whole daily file.
    """
    rows = csv_scan(spark, paths, sep=",", header=True, schema=INVOICE_FILE_SCHEMA, multiLine="true")
    return rows.withColumn("file_name", F.col("_metadata.file_name"))


def price_invoices(lines: DataFrame, created: Column | None = None) -> DataFrame:
    """The lines as :func:`enrich_invoices` returns them, with amounts still exact decimals, fit to be summed."""
    amount = line_amount(F.col("Quantity"), F.col("UnitPrice"))
    reduction = banded_discount(amount)
    return lines.select(
        F.col("_c0").alias("ID_client"),
        "InvoiceNo",
        whole_number(F.col("StockCode"), "int").alias("StockCode"),
        "Description",
        "Quantity",
        "InvoiceDate",
        "UnitPrice",
        "CustomerID",
        "Country",
        "file_name",
        F.lit(50).alias("valeur_constante"),
        composite_key(F.col("InvoiceNo"), F.col("_c0")).alias("ID_commande"),
        amount.alias("total_amount"),
        (F.current_timestamp() if created is None else created).alias("Created_dt"),
        threshold_discount(amount).alias("reduction_test"),
        reduction.alias("reduction"),
        net_income(amount, reduction).alias("net_income"),
    )


def enrich_invoices(lines: DataFrame, created: Column | None = None) -> DataFrame:
    """Add amounts, discounts, net income, a composite id and a processing stamp.

    ``_c0`` becomes ``ID_client``; ``StockCode`` becomes an integer when its whole text is one,
    else null; ``valeur_constante`` is 50; ``ID_commande`` is ``InvoiceNo|ID_client``.
    ``total_amount`` is null when quantity or price does not parse. ``reduction_test`` gives 3
    above 15; ``reduction`` gives 3 from 15 to 20 inclusive and 0 outside, null for a null
    amount. ``Created_dt`` is one timestamp for all rows of the run unless ``created`` is given.
    """
    priced = price_invoices(lines, created)
    return priced.withColumns({c: F.col(c).cast("double") for c in ("total_amount", "net_income")})


def not_reduced(enriched: DataFrame, countries: Sequence[str] = ("France", "USA")) -> DataFrame:
    """Enriched lines that got no discount, or whose country is exactly one of ``countries``."""
    return enriched.where((F.col("reduction") == 0) | F.col("Country").isin(*countries))


def calendar_features(lines: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """Invoice day and timestamp with shifted dates, age in days, quarter, epoch and a label."""
    day = dates.parse_iso_date(F.col("InvoiceDate"))
    return lines.select(
        "_c0",
        "InvoiceNo",
        "StockCode",
        day.alias("InvoiceDate"),
        dates.parse_utc_timestamp(F.col("InvoiceDate")).alias("InvoiceTimeStamp"),
        dates.shift_months(day, 2).alias("Invoice_add_month"),
        dates.shift_days(day, 30).alias("Invoice_add_date"),
        dates.shift_days(day, -30).alias("Invoice_sub_date"),
        dates.age_in_days(day, today).alias("Invoice_datediff"),
        dates.calendar_quarter(day).alias("InvoiceDateQuarter"),
        dates.epoch_seconds(day).alias("Invoice_id"),
        dates.format_day(day, "dd-MM-yyyy").alias("Invoice_format"),
    )


def totals_by(enriched: DataFrame, key: str, with_reduction: bool) -> DataFrame:
    """Lines, amounts (and discounts) and net income per ``key``, as exact sums."""
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        money_sum(F.col("total_amount").try_cast("decimal(30,2)")).alias("total_amount"),
    ]
    if with_reduction:
        aggs.append(F.sum(F.col("reduction").cast("bigint")).alias("reduction"))
    aggs.append(money_sum(F.col("net_income").try_cast("decimal(30,2)")).alias("net_income"))
    return enriched.groupBy(key).agg(*aggs)


def file_lateness(lines: DataFrame) -> DataFrame:
    """Per daily file: its day, lines, dated lines, lines delivered late or early, largest lag.

    A line's lag is the file's day minus the line's invoice day (either delivered date form);
    a late line arrived in a file dated after its invoice.
    """
    name = F.col("file_name")
    file_day = F.when(name.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv\z"), F.substring(name, 1, 10).try_cast("date"))
    lag = F.datediff(F.col("file_day"), F.col("invoice_day"))
    return (
        lines.select("file_name", file_day.alias("file_day"), dates.parse_any_day(F.col("InvoiceDate")).alias("invoice_day"))
        .groupBy("file_name", "file_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("invoice_day").alias("dated_lines"),
            F.count(F.when(lag >= 1, 1)).alias("late_lines"),
            F.count(F.when(lag < 0, 1)).alias("early_lines"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def country_variants(lines: DataFrame) -> DataFrame:
    """Lines per written country, grouped under a key that ignores case, dots and blanks.

    'France', 'france' and 'France ' share the key 'france'; 'USA', 'USA ' and 'U.S.A.' share
    'usa'. The report shows which spellings reach the files and how often, before any of them
    is merged.
    """
    return lines.groupBy(country_key(F.col("Country")).alias("country_key"), "Country").agg(
        F.count(F.lit(1)).alias("lines")
    )


def country_key(country: Column) -> Column:
    """A written country with case, dots and blanks ignored: the key its spellings share."""
    return F.lower(F.regexp_replace(country, r"[. \t\n\r\f]", ""))


def canonical_country_totals(enriched: DataFrame) -> DataFrame:
    """Lines, amounts and net income per country, its written spellings merged.

    Spellings sharing a :func:`country_key` count as one country, named by its most frequent
    spelling (the smallest one on a tie); ``variants`` tells how many spellings were merged.
    Lines are first summed per (key, spelling), with partial aggregation before the shuffle,
    so a country holding a large share of the lines costs one row per task; the second step
    works on those few rows.
    """
    per_spelling = enriched.groupBy(country_key(F.col("Country")).alias("country_key"), "Country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("total_amount").try_cast("decimal(30,2)")).alias("amount"),
        F.sum(F.col("net_income").try_cast("decimal(30,2)")).alias("net"),
    )
    most_frequent_first = F.struct((-F.col("lines")).alias("fewer"), F.col("Country").alias("spelling"))
    return per_spelling.groupBy("country_key").agg(
        F.min_by("Country", most_frequent_first).alias("Country"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("lines").alias("lines"),
        money_sum(F.col("amount")).alias("total_amount"),
        money_sum(F.col("net")).alias("net_income"),
    )


# ---- named jobs -------------------------------------------------------------------------


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered invoice lines: the daily files appended, with their file names."""
    return read_table(spark, tables_dir, "invoice_lines")


def enrich_invoice_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Daily invoice CSV files (a folder, wildcard or list) read as text and enriched."""
    return enrich_invoices(read_invoice_files(spark, paths))


def invoice_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice line enriched with amount, discounts, net income and processing stamp."""
    return enrich_invoices(invoice_lines(spark, tables_dir))


def invoice_not_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched lines without discount, or sold in France or the USA (exact country text)."""
    return not_reduced(invoice_enrichment(spark, tables_dir))


def invoice_calendar_features(spark: SparkSession, tables_dir: str, today: dt.date | str | None = None) -> DataFrame:
    """Calendar features of every invoice line's date."""
    return calendar_features(invoice_lines(spark, tables_dir), today)


def daily_files_union(
    spark: SparkSession,
    tables_dir: str,
    files: Sequence[str] = ("2010-12-06.csv", "2011-01-20.csv", "2011-12-08.csv"),
) -> DataFrame:
    """The lines of the chosen daily files appended by position, repeated rows kept.

    One scan reads all of them; the file-name filter reaches the Parquet reader and skips the row
    groups of other days. A file named twice counts once.
    """
    return invoice_lines(spark, tables_dir).where(F.col("file_name").isin(*files))


def invoice_daily_net_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, amounts, discounts and net income per daily file."""
    return totals_by(price_invoices(invoice_lines(spark, tables_dir)), "file_name", with_reduction=True)


def invoice_country_net_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, amounts and net income per country, as the country is written."""
    return totals_by(price_invoices(invoice_lines(spark, tables_dir)), "Country", with_reduction=False)


def invoice_monthly_net_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, amounts, discounts and net income per calendar month of the invoice date.

    The month is the first day of the month of the invoice day, in either delivered date
    form; lines whose date cannot be read are totalled under a null month, so every line is
    counted once.
    """
    enriched = price_invoices(invoice_lines(spark, tables_dir))
    month = F.trunc(dates.parse_any_day(F.col("InvoiceDate")), "month")
    return totals_by(enriched.withColumn("month", month), "month", with_reduction=True)


def invoice_file_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late invoice lines arrive: per daily file, lines dated before the file's day."""
    return file_lateness(invoice_lines(spark, tables_dir))


def invoice_country_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written variants of each country in the invoice files, with their line counts."""
    return country_variants(invoice_lines(spark, tables_dir))


def country_canonical_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, amounts and net income per country, spelling variants merged under one name."""
    return canonical_country_totals(price_invoices(invoice_lines(spark, tables_dir)))


def invoice_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of appended invoice lines."""
    return row_count(invoice_lines(spark, tables_dir))


# ---- the same jobs stated in DuckDB SQL over the raw table -------------------------------

_AMOUNT_SQL = (
    "ROUND(CAST(TRY_CAST(trim(Quantity) AS DECIMAL(18, 6)) AS DECIMAL(38, 6))"
    " * CAST(TRY_CAST(trim(UnitPrice) AS DECIMAL(18, 6)) AS DECIMAL(38, 6)), 2)"
)
_ENRICHED_SQL = f"""
SELECT _c0 AS ID_client, InvoiceNo,
       CASE WHEN regexp_full_match(trim(StockCode), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(StockCode) AS INTEGER) END AS StockCode,
       Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, file_name,
       50 AS valeur_constante, concat_ws('|', InvoiceNo, _c0) AS ID_commande,
       CAST(amount AS DOUBLE) AS total_amount, current_timestamp AS Created_dt,
       CASE WHEN amount > 15 THEN 3 ELSE 0 END AS reduction_test,
       CASE WHEN amount BETWEEN 15 AND 20 THEN 3 WHEN amount IS NOT NULL THEN 0 END AS reduction,
       CAST(amount - CASE WHEN amount BETWEEN 15 AND 20 THEN 3 ELSE 0 END AS DOUBLE) AS net_income
FROM (SELECT *, {_AMOUNT_SQL} AS amount FROM invoice_lines)
"""

INVOICE_ENRICHMENT_SQL = _ENRICHED_SQL

INVOICE_NOT_REDUCED_SQL = f"""
SELECT * FROM ({_ENRICHED_SQL}) WHERE reduction = 0 OR Country IN ('France', 'USA')
"""

_INVOICE_DAY_SQL = (
    "CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ \\t\\n\\r\\f]|$)') "
    "THEN TRY_CAST(substr(InvoiceDate, 1, 10) AS DATE) END"
)
INVOICE_CALENDAR_FEATURES_SQL = f"""
SELECT _c0, InvoiceNo, StockCode, d AS InvoiceDate,
       CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN CAST(TRY_STRPTIME(InvoiceDate || '+00:00', '%Y-%m-%d %H:%M:%S%z') AS TIMESTAMPTZ) END
         AS InvoiceTimeStamp,
       CAST(d + INTERVAL 2 MONTH AS DATE) AS Invoice_add_month,
       CAST(d + INTERVAL 30 DAY AS DATE) AS Invoice_add_date,
       CAST(d - INTERVAL 30 DAY AS DATE) AS Invoice_sub_date,
       CAST(date_diff('day', d, current_date) AS INTEGER) AS Invoice_datediff,
       CAST(quarter(d) AS INTEGER) AS InvoiceDateQuarter,
       CAST(date_diff('day', DATE '1970-01-01', d) AS BIGINT) * 86400 AS Invoice_id,
       strftime(d, '%d-%m-%Y') AS Invoice_format
FROM (SELECT *, {_INVOICE_DAY_SQL} AS d FROM invoice_lines)
"""

DAILY_FILES_UNION_SQL = """
SELECT * FROM invoice_lines WHERE file_name IN ('2010-12-06.csv', '2011-01-20.csv', '2011-12-08.csv')
"""

INVOICE_DAILY_NET_INCOME_SQL = f"""
SELECT file_name, COUNT(*) AS lines,
       CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       CAST(SUM(reduction) AS BIGINT) AS reduction,
       CAST(SUM(CAST(net_income AS DECIMAL(18, 2))) AS DOUBLE) AS net_income
FROM ({_ENRICHED_SQL})
GROUP BY file_name
"""

INVOICE_COUNTRY_NET_INCOME_SQL = f"""
SELECT Country, COUNT(*) AS lines,
       CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       CAST(SUM(CAST(net_income AS DECIMAL(18, 2))) AS DOUBLE) AS net_income
FROM ({_ENRICHED_SQL})
GROUP BY Country
"""

ROW_COUNT_SQL = "SELECT COUNT(*) AS n FROM invoice_lines"

INVOICE_COUNTRY_VARIANTS_SQL = """
SELECT lower(regexp_replace(Country, '[. \t\n\r\f]', '', 'g')) AS country_key, Country, COUNT(*) AS lines
FROM invoice_lines
GROUP BY 1, 2
"""

COUNTRY_CANONICAL_TOTALS_SQL = f"""
SELECT country_key,
       first(Country ORDER BY lines DESC, Country) AS Country,
       COUNT(*) AS variants,
       CAST(SUM(lines) AS BIGINT) AS lines,
       CAST(SUM(amount) AS DOUBLE) AS total_amount,
       CAST(SUM(net) AS DOUBLE) AS net_income
FROM (
  SELECT lower(regexp_replace(Country, '[. \t\n\r\f]', '', 'g')) AS country_key, Country, COUNT(*) AS lines,
         SUM(CAST(total_amount AS DECIMAL(18, 2))) AS amount, SUM(CAST(net_income AS DECIMAL(18, 2))) AS net
  FROM ({_ENRICHED_SQL})
  GROUP BY 1, 2
)
GROUP BY country_key
"""

# Invoice day in either delivered form: ISO 'yyyy-MM-dd' or US 'M/d/yyyy', each optionally with a time.
_ANY_INVOICE_DAY_SQL = (
    f"COALESCE({_INVOICE_DAY_SQL}, "
    "CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}([ \\t\\n\\r\\f]|$)') "
    "THEN CAST(TRY_STRPTIME(split_part(InvoiceDate, ' ', 1), '%m/%d/%Y') AS DATE) END)"
)

INVOICE_MONTHLY_NET_INCOME_SQL = f"""
SELECT month, COUNT(*) AS lines,
       CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       CAST(SUM(reduction) AS BIGINT) AS reduction,
       CAST(SUM(CAST(net_income AS DECIMAL(18, 2))) AS DOUBLE) AS net_income
FROM (SELECT *, CAST(date_trunc('month', {_ANY_INVOICE_DAY_SQL}) AS DATE) AS month FROM ({_ENRICHED_SQL}))
GROUP BY month
"""

INVOICE_FILE_LATENESS_SQL = f"""
SELECT file_name, file_day, COUNT(*) AS lines, COUNT(invoice_day) AS dated_lines,
       COUNT(*) FILTER (WHERE date_diff('day', invoice_day, file_day) >= 1) AS late_lines,
       COUNT(*) FILTER (WHERE date_diff('day', invoice_day, file_day) < 0) AS early_lines,
       CAST(MAX(date_diff('day', invoice_day, file_day)) AS INTEGER) AS max_lag_days
FROM (
  SELECT file_name,
         CASE WHEN regexp_full_match(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.csv')
              THEN TRY_CAST(substr(file_name, 1, 10) AS DATE) END AS file_day,
         {_ANY_INVOICE_DAY_SQL} AS invoice_day
  FROM invoice_lines
)
GROUP BY file_name, file_day
"""
