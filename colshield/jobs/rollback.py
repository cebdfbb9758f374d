"""Jobs that roll back migrations by decrypting, restoring from backup columns, or restoring a snapshot.

Each rollback is recorded in the ledger and resets any complete tables it processes to active.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.functions.ciphers import PLACEHOLDER_CIPHER, Cipher, aes_ciphers
from colshield.jobs import sql
from colshield.jobs.shop import ORDERS, SAMPLE_KEYS, TABLE_NAMES
from colshield.operators.keys import get_fractional_range
from colshield.operators.undo import Undo, undone_by_name
from colshield.plans.partial import lay_out
from colshield.plans.rollback import (
    roll_back_files,
    roll_back_table,
    roll_back_to_snapshot,
    undo_ranges,
    undone_targets,
)
from colshield.plans.table import ProtectionConfig, migrate
from colshield.sources.table import PreCommitHook, Table, Version
from colshield.sources.warehouse import Warehouse


def decrypt_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    keys: Sequence[bytes] = SAMPLE_KEYS,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Decrypt the configured columns of every stored table, or of ``tables``, and report each table's counts.

    Each cell is tried with the placeholder and with both AES modes under each of ``keys``. Running the job again,
    with the same keys or others, leaves alone the cells that it has opened.
    """
    report = roll_back_files(
        Warehouse(spark, data_dir, work_dir),
        Undo([PLACEHOLDER_CIPHER, *aes_ciphers(keys)]),
        tables,
    )
    counts_df = report.raise_for_failure(allow_idle=True).to_frame(
        spark, "cells_undone"
    )
    cells_decrypted = F.col("cells_undone").alias("cells_decrypted")
    return counts_df.select(
        "table_name", "read_count", "write_count", "filter_count", cells_decrypted
    )


def restore_all_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    tables: Sequence[str] | None = TABLE_NAMES,
) -> DataFrame:
    """Restore the configured tables from their backup columns, and report what could not be restored."""
    report = roll_back_files(
        Warehouse(spark, data_dir, work_dir), Undo(from_backups=True), tables
    )
    return undone_targets(spark, report.raise_for_failure(allow_idle=True))


def rollback_key_ranges(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
    parts: int = 20,
    shares: Sequence[tuple[float, float]] = ((0.4, 0.5), (0, 1)),
) -> DataFrame:
    """Roll back the orders in one run per key range, rewriting only the files that change.

    ``shares`` defaults to a 10% trial followed by a full run. A table without a manifest of key bounds is first
    range-partitioned into ``parts`` parts. Returns each order's recipient columns and the method that decrypted
    each value. Only one encryption layer is removed, even if several runs cover the same row.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    orders_table = warehouse.table(ORDERS.name)
    keys_df = orders_table.read().select(*ORDERS.keys)
    if not orders_table.has_manifest():
        lay_out(orders_table, ORDERS.keys, parts)
    for start, end in shares:
        ranges_df = get_fractional_range(keys_df, ORDERS.keys, start, end)
        roll_back_table(
            warehouse, ORDERS.name, partial(_rollback_orders, cipher, ranges_df)
        )
    return orders_table.read(notes=True).select(
        *ORDERS.keys, *ORDERS.targets, *map(undone_by_name, ORDERS.targets)
    )


ROLLBACK_KEY_RANGES_SQL = rf"""
SELECT order_id,
       regexp_replace(recipient_name, '^\[ENCRYPTED\]', '') AS recipient_name,
       regexp_replace(recipient_phone, '^\[ENCRYPTED\]', '') AS recipient_phone,
       CASE WHEN {sql.marked("o.recipient_name")} THEN 'MARKER' END AS recipient_name_undone_by,
       CASE WHEN {sql.marked("o.recipient_phone")} THEN 'MARKER' END AS recipient_phone_undone_by
FROM tb_order o"""


def _rollback_orders(
    cipher: Cipher, ranges: DataFrame, orders: Table, before_commit: PreCommitHook
) -> Version:
    return undo_ranges(
        orders, ORDERS, Undo([cipher]), ranges, before_commit=before_commit
    )


def restore_snapshot(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table: str,
    version: int | None = None,
) -> DataFrame:
    """Restore a table to the given snapshot ``version`` (default: the latest snapshot)."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    roll_back_to_snapshot(warehouse, table, version)
    return warehouse.read(table)


def restore_table_snapshot(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Run a rollback drill on the orders, which have no backup columns: snapshot, migrate, then restore.

    Returns the restored table joined with the recipient values written by the rolled-back migration.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    orders_table = warehouse.table(ORDERS.name)
    snapshot = orders_table.publish(orders_table.read(), snapshot=True)
    migrated_version = migrate(
        warehouse, ORDERS, ProtectionConfig(cipher), check_key=False
    )
    roll_back_to_snapshot(warehouse, ORDERS.name, snapshot.number)

    migrated_columns = [
        F.col(target).alias(target.replace("recipient", "undone"))
        for target in ORDERS.targets
    ]
    return orders_table.read().join(
        orders_table.read_version(migrated_version.number).select(
            *ORDERS.keys, *migrated_columns
        ),
        list(ORDERS.keys),
    )


RESTORE_TABLE_SNAPSHOT_SQL = f"""
SELECT o.*, m.recipient_name AS undone_name, m.recipient_phone AS undone_phone
FROM tb_order o JOIN (SELECT order_id, {sql.with_markers(ORDERS.targets)} FROM tb_order) m USING (order_id)"""
