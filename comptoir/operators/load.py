"""Loading order lines into a clean sales table, with unusable lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.numbers import WIDE_TYPE, exact_decimal, line_amount, whole_number
from .joins import bounded_broadcast

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def judged_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line once, typed, with its order, its product and ``reject_reason``; ``delivered`` holds the raw line.

    The reason is the first that applies of 'no_order', 'no_product' and 'bad_number' (the amount cannot
    be told), and null for a usable line. Rows of equal id are copies and count once.

    Lines are joined to orders on the order id and a hash. Those without a readable id take the hash of
    their own id, so they spread over all tasks instead of meeting in the one for null keys.
    """
    order = whole_number(F.col("orderid"))
    units, price, total = (exact_decimal(F.col(c), WIDE_TYPE).cast("double").alias(c) for c in ("numunits", "unitprice", "totalprice"))
    typed = lines.dropDuplicates(["orderlineid"]).select(
        "orderlineid", order.alias("orderid"), F.xxhash64(F.coalesce(order.cast("string"), F.concat(F.lit("line "), "orderlineid"))).alias("_spread"), "productid",
        F.when(F.col("shipdate").rlike(ISO_DAY), F.col("shipdate").try_cast("date")).alias("shipdate"),
        units, price, total, line_amount(F.col("numunits"), F.col("totalprice")).cast("double").alias("amount"),
        F.struct(*lines.columns).alias("delivered"),
    )
    headers = orders.dropDuplicates(["orderid"]).select(
        "orderid", F.xxhash64(F.col("orderid").cast("string")).alias("_spread"), "customerid", "orderdate", "city", "state", F.lit(True).alias("_order")
    )
    catalogue = products.dropDuplicates(["PRODUCTID"]).select(F.col("PRODUCTID").alias("productid"), "PRODUCTNAME", "PRODUCTGROUPNAME", F.lit(True).alias("_product"))
    joined = typed.join(headers, ["orderid", "_spread"], "left").join(bounded_broadcast(catalogue), "productid", "left")
    reason = F.when(F.col("_order").isNull(), "no_order").when(F.col("_product").isNull(), "no_product").when(F.col("amount").isNull(), "bad_number")
    return joined.select(
        "orderlineid", "orderid", "productid", "customerid", "orderdate", "city", "state", "PRODUCTNAME", "PRODUCTGROUPNAME",
        "shipdate", "numunits", "unitprice", "totalprice", "amount", reason.alias("reject_reason"), "delivered",
    )


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append to the Parquet table at ``path`` the ``rows`` whose ``key`` it does not hold yet.

    A rerun adds nothing, and a rerun after a failure adds what was missing. Nothing is ever replaced.
    """
    held = rows.sparkSession.read.schema(StructType([rows.schema[key]]))
    # an empty append makes the folder, so that the first load can be compared with it too
    rows.limit(0).write.mode("append").parquet(path)
    rows.join(held.parquet(path), key, "left_anti").write.mode("append").parquet(path)
