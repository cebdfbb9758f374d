"""Jobs that validate primary and foreign keys and partition work by key range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.jobs import sql
from colshield.jobs.shop import (
    FOREIGN_KEYS,
    ORDER_FEED,
    ORDER_ITEMS,
    ORDERS,
    PATCHES,
    TABLES,
)
from colshield.operators import keys
from colshield.operators.layout import union_per_table, union_all
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec

_ITEM_PATCHES = TableSpec(PATCHES, ORDER_ITEMS.keys, ())
_KEYED_INPUTS = (*TABLES, ORDER_FEED, _ITEM_PATCHES)


def validate_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find null and duplicate keys in the tables, order feed and item patches before a write relies on them."""
    inputs = Warehouse(spark, data_dir, work_dir).read_each(_KEYED_INPUTS)
    inputs[_ITEM_PATCHES] = inputs[_ITEM_PATCHES].filter(
        F.col("table_name") == ORDER_ITEMS.name
    )
    return union_per_table(inputs, keys.key_violations)


VALIDATE_KEYS_SQL = sql.union_all(
    f"""
    SELECT '{spec.name}' AS table_name, {sql.row_key(spec.keys)} AS row_key,
           if({" OR ".join(f"{key} IS NULL" for key in spec.keys)}, 'NULL_KEY', 'REPEATED_KEY') AS problem,
           count(*) AS row_count
    FROM {spec.name} t {"WHERE t.table_name = 'tb_order_item'" if spec is _ITEM_PATCHES else ""}
    GROUP BY {", ".join(spec.keys)} HAVING problem = 'NULL_KEY' OR row_count > 1"""
    for spec in _KEYED_INPUTS
)


def validate_foreign_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count orphaned rows per foreign key, since files and feeds do not enforce referential integrity."""
    tables = Warehouse(spark, data_dir, work_dir).read_each([*TABLES, ORDER_FEED])
    return union_all(
        keys.count_orphans(tables[child], tables[parent], parent.keys).select(
            F.lit(child.name).alias("table_name"),
            F.lit(parent.name).alias("parent_table"),
            "*",
        )
        for child, parent in FOREIGN_KEYS
    )


VALIDATE_FOREIGN_KEYS_SQL = sql.union_all(
    f"""
    SELECT '{child.name}' AS table_name, '{parent.name}' AS parent_table, count(p.{key}) AS matched_rows,
           count(*) - count(c.{key}) AS null_key_rows, count(c.{key}) - count(p.{key}) AS orphaned_rows,
           count(DISTINCT c.{key}) - count(DISTINCT p.{key}) AS missing_parents
    FROM {child.name} c LEFT JOIN {parent.name} p ON p.{key} = c.{key}"""
    for child, parent in FOREIGN_KEYS
    for key in parent.keys
)


def scan_keyed_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Select the key and price columns of the order items, with row numbers assigned in key order."""
    return keys.scan_in_key_order(
        Warehouse(spark, data_dir, work_dir).read(ORDER_ITEMS.name), ORDER_ITEMS
    )


SCAN_KEYED_COLUMNS_SQL = """
SELECT order_id AS pk_order_id, product_id AS pk_product_id, price,
       row_number() OVER (ORDER BY order_id, product_id) AS scan_position
FROM tb_order_item"""


def plan_key_ranges(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    range_size: int = 1000,
) -> DataFrame:
    """Split the order items into exact, equal-sized key ranges that can be migrated and retried independently."""
    return keys.split_into_equal_ranges(
        Warehouse(spark, data_dir, work_dir).read(ORDER_ITEMS.name),
        ORDER_ITEMS.keys,
        range_size,
    )


PLAN_KEY_RANGES_SQL = """
SELECT (place - 1) // 1000 + 1 AS range_no,
       arg_min(order_id, place) AS first_order_id, arg_min(product_id, place) AS first_product_id,
       arg_max(order_id, place) AS last_order_id, arg_max(product_id, place) AS last_product_id, count(*) AS row_count
FROM (SELECT *, row_number() OVER (ORDER BY order_id, product_id) AS place FROM tb_order_item) GROUP BY range_no"""


def pending_key_ranges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the order ID ranges left unencrypted by interrupted runs, so that a restart can target them."""
    return keys.find_pending_ranges(
        Warehouse(spark, data_dir, work_dir).read(ORDERS.name), ORDERS
    )


PENDING_KEY_RANGES_SQL = f"""
WITH filled AS (
    SELECT order_id, {sql.count_matching(sql.pending, ORDERS.targets)} > 0 AS is_open
    FROM tb_order WHERE {sql.count_matching(sql.blank, ORDERS.targets)} < 2),
stretches AS (
    SELECT *, row_number() OVER (ORDER BY order_id)
              - row_number() OVER (PARTITION BY is_open ORDER BY order_id) AS stretch
    FROM filled)
SELECT min(order_id) AS first_order_id, max(order_id) AS last_order_id, count(*) AS row_count
FROM stretches WHERE is_open GROUP BY stretch"""


def approx_key_boundaries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, ranges: int = 32
) -> DataFrame:
    """Compute order ID boundaries that split the orders into roughly equal ranges for parallel database reads."""
    return keys.approximate_boundaries(
        Warehouse(spark, data_dir, work_dir).read(ORDERS.name), "order_id", ranges
    )
