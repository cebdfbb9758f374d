"""Jobs that generate production-sized synthetic tables for test migrations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from colshield.jobs.shop import CUSTOMERS, ORDERS
from colshield.sources.samples import sample_customers, sample_orders
from colshield.sources.warehouse import Warehouse

# A fixed default keeps the generated data reproducible.
DEFAULT_RUN_TIME = datetime(2025, 1, 1)


def generate_customers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Publish ``sample_customer``: synthetic customers, with the same row count as the real table."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    customers_df = sample_customers(
        spark, warehouse.read(CUSTOMERS.name).count(), run_time
    )
    return warehouse.table("sample_customer").publish(customers_df).rows


def generate_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Publish ``sample_order``: synthetic orders for the sample customers, with the real table's row count."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    order_count, customer_count = (
        warehouse.read(spec.name).count() for spec in (ORDERS, CUSTOMERS)
    )
    return (
        warehouse.table("sample_order")
        .publish(sample_orders(spark, order_count, customer_count, run_time))
        .rows
    )
