"""Structured Streaming jobs that read a table's files as a file stream.

Each job processes the available files and stops. When rerun with the same ``work_dir``, it resumes from
its checkpoint and reads only the files added since.
"""

from pyspark.sql import DataFrame, SparkSession

from colshield.functions.ciphers import PLACEHOLDER_CIPHER, AesEcb, Cipher
from colshield.jobs import sql
from colshield.jobs.shop import (
    ORDER_FEED,
    ORDER_FEED_SCHEMA,
    PATCH_SCHEMA,
    PATCHES,
    SAMPLE_KEY,
    TABLES,
)
from colshield.operators.layout import union_per_table
from colshield.operators.patches import patched_cells
from colshield.sources.ledger import SCHEMAS, STEPS_TABLE
from colshield.sources.table import Table
from colshield.sources.warehouse import Warehouse
from colshield.streaming import feeds
from colshield.streaming.arrivals import read_file_stream
from colshield.streaming.monitor import count_exposed_changes
from colshield.streaming.step_board import run_board_stream


def migrate_incremental(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Encrypt incoming order changes and append them to ``order_feed_protected`` exactly once."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    name = "order_feed_protected"
    return feeds.append_encrypted(
        _read_order_changes(warehouse),
        ORDER_FEED.targets,
        cipher,
        warehouse.work / name,
        warehouse.checkpoint(name),
    )


MIGRATE_INCREMENTAL_SQL = (
    f"SELECT * REPLACE ({sql.with_markers(ORDER_FEED.targets)}) FROM order_feed"
)


def stream_upsert_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
    settle: bool = True,
) -> DataFrame:
    """Upsert the change feed into ``current_orders``, which holds the encrypted latest state of each order."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    name = "current_orders"
    order_by = ["updated_at", "change_id"]
    table = warehouse.table(name)
    checkpoint = warehouse.checkpoint(name)
    return feeds.upsert_encrypted(
        _read_order_changes(warehouse),
        ORDER_FEED,
        order_by,
        AesEcb(key),
        table,
        checkpoint,
        settle,
    )


def stream_apply_patches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    settle: bool = True,
) -> DataFrame:
    """Apply incoming patches to ``<table>_patched`` copies of the three tables and return the updated cells."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    patched_tables = {
        spec: Table(
            warehouse.work / f"{spec.name}_patched", warehouse.origin(spec.name)
        )
        for spec in TABLES
    }
    patches = read_file_stream(warehouse.origin(PATCHES), PATCH_SCHEMA)
    return union_per_table(
        feeds.apply_patches(
            patches, patched_tables, warehouse.checkpoint(PATCHES), settle
        ),
        patched_cells,
    )


STREAM_APPLY_PATCHES_SQL = sql.union_all(
    f"""
    SELECT '{spec.name}' AS table_name, {sql.row_key(spec.keys)} AS row_key, '{target}' AS column_name,
           new_value AS final_value, patch_id
    FROM {sql.latest_patch_entries(spec, target)} SEMI JOIN {spec.name} USING ({", ".join(spec.keys)})"""
    for spec in TABLES
    for target in spec.targets
)


def stream_plaintext_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write hourly counts of incoming changes that still contain plaintext values to ``exposed_changes``."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    name = "exposed_changes"
    return count_exposed_changes(
        _read_order_changes(warehouse),
        ORDER_FEED.targets,
        change_id="change_id",
        times=["updated_at", "captured_at"],
        table=warehouse.table(name),
        checkpoint=warehouse.checkpoint(name),
    )


STREAM_PLAINTEXT_MONITOR_SQL = f"""
SELECT date_trunc('hour', coalesce(updated_at, captured_at)) AS window_start, count(*) AS change_count,
       count(*) FILTER (pending > 0) AS exposed_changes, CAST(sum(pending) AS BIGINT) AS pending_cells
FROM (SELECT DISTINCT *, {sql.count_matching(sql.pending, ORDER_FEED.targets)} AS pending FROM order_feed)
GROUP BY window_start"""


def stream_step_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update ``step_board`` with each table's latest step and its failure count since the last success."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    step_records = read_file_stream(warehouse.origin(STEPS_TABLE), SCHEMAS[STEPS_TABLE])
    board = warehouse.table("step_board")
    open_failures = warehouse.table("step_board_open_failures")
    return run_board_stream(
        step_records, board, open_failures, warehouse.checkpoint("step_board")
    )


STREAM_STEP_STATUS_SQL = """
WITH steps AS (
    SELECT *, substr(step_name, 16) AS table_name, row_number() OVER newest_first AS age,
           count(*) FILTER (status = 'COMPLETED') OVER newest_first AS successes_since
    FROM batch_step_execution WHERE starts_with(step_name, 'encryptionStep_')
    WINDOW newest_first AS (PARTITION BY step_name ORDER BY start_time DESC, step_execution_id DESC))
SELECT table_name, count(*) AS step_count, CAST(coalesce(sum(write_count), 0) AS BIGINT) AS rows_written,
       max(step_execution_id) FILTER (age = 1) AS last_step_id, max(status) FILTER (age = 1) AS last_status,
       arg_min(step_execution_id, age) FILTER (status = 'COMPLETED') AS last_success_id,
       count(*) FILTER (status = 'FAILED' AND successes_since = 0) AS open_failures
FROM steps GROUP BY table_name"""


def _read_order_changes(warehouse: Warehouse) -> DataFrame:
    return read_file_stream(warehouse.origin(ORDER_FEED.name), ORDER_FEED_SCHEMA)
