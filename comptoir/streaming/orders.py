"""Orders and order value per ten-minute bucket, while order files keep arriving.

Rows may arrive in any order and long after their bucket closed; none is dropped as late,
because the running totals carry no watermark (one small state entry per bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.numbers import cents
from ..sources.schemas import ORDER_SCHEMA
from . import batches


def bucket_totals(orders: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Per bucket: order count and exact (decimal) order value; rows without a time left out."""
    bucket = dates.time_bucket(F.col("orderdate"), size)
    return (
        orders.where(F.col("orderdate").isNotNull())
        .groupBy(bucket.start.alias("start"), bucket.end.alias("end"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(cents(F.col("totalprice"))).alias("totalprice"))
    )


def start_bucket_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    file_format: str = "parquet",
):
    """Keep per-bucket totals of every new order file; store updated totals once per batch."""
    orders = spark.readStream.schema(ORDER_SCHEMA).format(file_format).load(landing_dir)
    return batches.start(bucket_totals(orders), table_dir, checkpoint_dir, available_now, "order_buckets")


def read_bucket_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current totals per bucket: orders and order value (double, null when no price)."""
    latest = batches.latest(spark, table_dir, ["start", "end"], ["orders", "totalprice"])
    return latest.withColumn("totalprice", F.col("totalprice").cast("double"))
