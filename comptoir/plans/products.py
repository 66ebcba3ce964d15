"""Product catalogue checks: code slices and lengths, and product-id format rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.strings import composite_key, string_slice
from ..functions.validation import exact_digits_or_empty, has_digit_run
from ..sources.tables import read_table


def product_code_columns(products: DataFrame) -> DataFrame:
    """Group-name slice and length, an id|stock key and the lower-case group code.

    Only products whose id holds no run of five digits are kept (null ids are dropped).
    """
    return products.where(~has_digit_run(F.col("PRODUCTID"), 5)).withColumns(
        {
            "productGp": string_slice(F.col("PRODUCTGROUPNAME"), 2, 2),
            "productLength": F.length("PRODUCTGROUPNAME"),
            "concat_prod": composite_key(F.col("PRODUCTID"), F.col("INSTOCKFLAG")),
            "PRODUCTGROUPCODEMIN": F.lower("PRODUCTGROUPCODE"),
        }
    )


def product_code_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code columns of the products whose id has no run of five digits."""
    return product_code_columns(read_table(spark, tables_dir, "product_catalog"))


def product_nine_digit_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose space-trimmed id is exactly nine digits, or empty."""
    products = read_table(spark, tables_dir, "product_catalog")
    return products.where(exact_digits_or_empty(F.col("PRODUCTID"), 9))


# ---- the same checks stated in DuckDB SQL over the raw table -----------------------------

PRODUCT_CODE_CHECKS_SQL = """
SELECT *, substr(PRODUCTGROUPNAME, 2, 2) AS productGp,
       CAST(length(PRODUCTGROUPNAME) AS INTEGER) AS productLength,
       concat_ws('|', PRODUCTID, INSTOCKFLAG) AS concat_prod,
       lower(PRODUCTGROUPCODE) AS PRODUCTGROUPCODEMIN
FROM product_catalog
WHERE NOT regexp_matches(PRODUCTID, '[0-9]{5}')
"""

PRODUCT_NINE_DIGIT_IDS_SQL = """
SELECT * FROM product_catalog
WHERE regexp_full_match(trim(PRODUCTID, ' '), '[0-9]{9}') OR trim(PRODUCTID, ' ') = ''
"""
