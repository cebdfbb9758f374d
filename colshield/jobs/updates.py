"""Jobs that build and apply patches and merge the order change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.functions.ciphers import PLACEHOLDER_CIPHER, AesEcb, Cipher
from colshield.functions.columns import any_null
from colshield.jobs import sql
from colshield.jobs.shop import (
    CUSTOMERS,
    ORDER_FEED,
    ORDER_ITEMS,
    ORDERS,
    PATCH_KEYS,
    PATCHES,
    SAMPLE_KEY,
    TABLES,
)
from colshield.operators import changes, patches, protect
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec


def filter_changed_rows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Build the migration patch for the orders, containing only rows that need encryption and their new values."""
    return protect.build_patch(
        Warehouse(spark, data_dir, work_dir).read(ORDERS.name), ORDERS, cipher
    )


FILTER_CHANGED_ROWS_SQL = f"""
SELECT order_id, {", ".join(f"if({sql.pending(t)}, '[ENCRYPTED]' || {t}, NULL) AS {t}" for t in ORDERS.targets)}
FROM tb_order WHERE {sql.count_matching(sql.pending, ORDERS.targets)} > 0"""


def list_cell_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explode the pending patches into one row per cell write."""
    return patches.explode_cell_writes(
        Warehouse(spark, data_dir, work_dir).read(PATCHES), PATCH_KEYS
    )


LIST_CELL_UPDATES_SQL = f"""
SELECT patch_id, entry_no, table_name, customer_id, order_id, product_id, column_name, new_value
FROM {sql.PATCH_ENTRIES} WHERE new_value <> 'NULL_MARKED'"""


def apply_sparse_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply cell-level patches to the customers and publish the result. A patch never sets a cell to null."""
    patched = _publish_patched(Warehouse(spark, data_dir, work_dir), CUSTOMERS)
    return patched.drop(*map(patches.source_name, CUSTOMERS.targets))


APPLY_SPARSE_UPDATE_SQL = f"""
SELECT c.* REPLACE ({", ".join(f"coalesce(new_{t}.new_value, c.{t}) AS {t}" for t in CUSTOMERS.targets)})
FROM tb_customer c
{" ".join(f"LEFT JOIN {sql.latest_patch_entries(CUSTOMERS, t)} new_{t} USING (customer_id)" for t in CUSTOMERS.targets)}"""


def apply_composite_key_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Patch order item prices by composite key, publish the result and return it with the applied ``patch_id``."""
    patched = _publish_patched(Warehouse(spark, data_dir, work_dir), ORDER_ITEMS)
    return patched.withColumnRenamed(patches.source_name("price"), "patch_id")


APPLY_COMPOSITE_KEY_UPDATE_SQL = f"""
SELECT order_id, product_id, coalesce(new_value, price) AS price, price_bak, patch_id
FROM tb_order_item LEFT JOIN {sql.latest_patch_entries(ORDER_ITEMS, "price")} USING (order_id, product_id)"""


def apply_bulk_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the orders with both recipient columns overwritten by each order's latest patch, including nulls."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    table = warehouse.table(ORDERS.name)
    updated = patches.overwrite_targets(table.read(), warehouse.read(PATCHES), ORDERS)
    return table.publish(
        updated,
        counts={"rows_hit": F.count_if("matched")},
        notes=["matched"],
        shuffled=True,
    ).rows


APPLY_BULK_UPDATE_SQL = """
WITH latest AS (
    SELECT order_id, patch_id,
           list_filter(column_updates, lambda e: e.column_name = 'recipient_name')[-1].new_value AS name,
           list_filter(column_updates, lambda e: e.column_name = 'recipient_phone')[-1].new_value AS phone
    FROM row_patch WHERE table_name = 'tb_order'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY patch_id DESC) = 1)
SELECT o.* REPLACE (if(patch_id IS NULL, recipient_name, name) AS recipient_name,
                    if(patch_id IS NULL, recipient_phone, phone) AS recipient_phone),
       patch_id IS NOT NULL AS matched
FROM tb_order o LEFT JOIN latest USING (order_id)"""


def audit_patch_conflicts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report which patches would match no row or overwrite a newer edit, without applying them."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return patches.detect_conflicts(
        warehouse.read(PATCHES), warehouse.read_each(TABLES)
    )


AUDIT_PATCH_CONFLICTS_SQL = """
SELECT DISTINCT patch_id, table_name,
       CASE WHEN table_name NOT IN ('tb_customer', 'tb_order', 'tb_order_item') THEN 'UNKNOWN_TABLE'
            WHEN if(table_name = 'tb_customer', p.customer_id, p.order_id) IS NULL
              OR (table_name = 'tb_order_item' AND p.product_id IS NULL) THEN 'NULL_KEY'
            WHEN coalesce(c.customer_id, o.order_id, i.order_id) IS NULL THEN 'NO_ROW'
            WHEN coalesce(c.updated_at, o.updated_at) > issued_at THEN 'STALE'
            ELSE 'OK' END AS verdict
FROM row_patch p
LEFT JOIN tb_customer c ON c.customer_id = if(table_name = 'tb_customer', p.customer_id, NULL)
LEFT JOIN tb_order o ON o.order_id = if(table_name = 'tb_order', p.order_id, NULL)
LEFT JOIN tb_order_item i
       ON i.order_id = if(table_name = 'tb_order_item', p.order_id, NULL) AND i.product_id = p.product_id"""


def merge_order_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Upsert the feed into the orders, then encrypt and publish. Late-arriving changes never overwrite newer ones."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    table = warehouse.table(ORDERS.name)
    feed = warehouse.read(ORDER_FEED.name)
    merged = changes.merge(
        table.read(), feed, ORDERS.keys, edited_at="updated_at", sequence="change_id"
    )
    counts = {
        "rows_inserted": F.count_if(F.col("action") == "INSERTED"),
        "rows_updated": F.count_if(F.col("action") == "UPDATED"),
        "rows_keyless": F.lit(feed.filter(any_null(ORDERS.keys)).count()),
    }
    encrypted = protect.encrypt(merged, ORDERS.targets, cipher)
    return table.publish(
        encrypted,
        counts=counts,
        notes=["action"],
        omit=["cells_encrypted"],
        shuffled=True,
    ).rows


MERGE_ORDER_CHANGES_SQL = f"""
WITH versions AS (FROM tb_order UNION ALL BY NAME FROM order_feed),
winners AS (
    SELECT *, CASE WHEN change_id IS NULL THEN 'KEPT'
                   WHEN order_id IN (SELECT order_id FROM tb_order) THEN 'UPDATED' ELSE 'INSERTED' END AS action
    FROM versions WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1)
SELECT * EXCLUDE (change_id, captured_at) REPLACE ({sql.with_markers(ORDERS.targets)}) FROM winners"""


def reconcile_protected_copies(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Compare each order with its latest feed record by decrypted content, without exposing any values."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    latest_changes = changes.latest_per_key(
        warehouse.read(ORDER_FEED.name), ORDERS.keys, "change_id"
    )
    compare_cols = [*ORDERS.targets, "delivery_address", "total_amount", "status"]
    return changes.reconcile(
        warehouse.read(ORDERS.name),
        latest_changes,
        ORDERS,
        compare_cols,
        PLACEHOLDER_CIPHER,
        AesEcb(key),
    )


def _publish_patched(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    table = warehouse.table(spec.name)
    patched = patches.apply_cell_updates(
        table.read(), patches.extract_cell_updates(warehouse.read(PATCHES), spec), spec
    )
    source_cols = [patches.source_name(target) for target in spec.targets]
    counts = {"rows_hit": F.count_if(patches.was_patched(spec))}
    return table.publish(patched, counts=counts, notes=source_cols, shuffled=True).rows
