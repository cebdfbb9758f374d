"""Synthetic tables of any size for testing a migration. They contain no personal data.

Generated values are derived deterministically from the row ID, so they are reproducible across clusters and retries.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value ranges for the status, age and amount of generated orders.
ORDER_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED")
MAX_ORDER_AGE_DAYS = 90
AMOUNT_RANGE_CENTS = (1_000_000, 11_000_000)

_ROWS_PER_TASK = 2_000_000


def sample_customers(
    spark: SparkSession, row_count: int, run_time: datetime
) -> DataFrame:
    """Generate customers with IDs 1 to ``row_count``."""
    return _ids(spark, row_count).select(
        F.col("id").alias("customer_id"),
        _format_with_id("고객").alias("customer_name"),
        _random_phone_number("phone").alias("phone"),
        _format_with_id("customer", "@example.com").alias("email"),
        _format_with_id("주소 ", "번지").alias("address"),
        *_audit_timestamp_columns(run_time),
    )


def sample_orders(
    spark: SparkSession, row_count: int, customer_count: int, run_time: datetime
) -> DataFrame:
    """Generate orders with IDs 1 to ``row_count``, distributed uniformly across the sample customers.

    If ``customer_count`` is 0, all orders are guest orders with a null ``customer_id``.
    """
    customer_id = (
        _uniform_int("customer", 1, customer_count)
        if customer_count
        else F.lit(None).cast("bigint")
    )
    return _ids(spark, row_count).select(
        F.col("id").alias("order_id"),
        customer_id.alias("customer_id"),
        F.date_sub(
            F.lit(run_time.date()),
            _uniform_int("age", 0, MAX_ORDER_AGE_DAYS).cast("int"),
        ).alias("order_date"),
        _format_with_id("수령인").alias("recipient_name"),
        _random_phone_number("recipient").alias("recipient_phone"),
        _format_with_id("배송주소 ", "번지").alias("delivery_address"),
        (_uniform_int("amount", *AMOUNT_RANGE_CENTS) * F.lit(Decimal("0.01")))
        .cast("decimal(10,2)")
        .alias("total_amount"),
        F.lit(list(ORDER_STATUSES))[
            _uniform_int("status", 0, len(ORDER_STATUSES) - 1)
        ].alias("status"),
        *_audit_timestamp_columns(run_time),
    )


def _ids(spark: SparkSession, row_count: int) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )
    return spark.range(1, row_count + 1, numPartitions=num_partitions)


def _uniform_int(salt: str, min_value: int, max_value: int) -> Column:
    """Hash the row ID to an integer in the inclusive range. Different salts give independent values."""
    return (
        F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(max_value - min_value + 1))
        + min_value
    )


def _format_with_id(prefix: str, suffix: str = "") -> Column:
    return F.concat(F.lit(prefix), F.col("id").cast("string"), F.lit(suffix))


def _random_phone_number(salt: str) -> Column:
    segments = [
        F.lpad(_uniform_int(f"{salt} {segment}", 0, 9999).cast("string"), 4, "0")
        for segment in ("middle", "last")
    ]
    return F.concat_ws("-", F.lit("010"), *segments)


def _audit_timestamp_columns(run_time: datetime) -> list[Column]:
    timestamp = F.lit(run_time.isoformat()).cast("timestamp_ntz")
    return [timestamp.alias("created_at"), timestamp.alias("updated_at")]
