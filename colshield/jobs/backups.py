"""Jobs that create, verify, restore and clear backups of original values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.functions.ciphers import PLACEHOLDER_CIPHER, AesEcb, Cipher
from colshield.jobs import sql
from colshield.jobs.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, SAMPLE_KEY
from colshield.operators import backups, protect
from colshield.operators.layout import repartition_for_parallelism
from colshield.plans.rollback import roll_back_table
from colshield.sources.table import PreCommitHook, Table, Version
from colshield.sources.warehouse import Warehouse


def add_backup_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the customer table with a null backup column for each target column that lacks one."""
    table = Warehouse(spark, data_dir, work_dir).table(CUSTOMERS.name)
    return table.publish(
        protect.add_backup_columns(table.read(), CUSTOMERS.targets)
    ).rows


ADD_BACKUP_COLUMNS_SQL = (
    "SELECT *, CAST(NULL AS VARCHAR) AS address_bak FROM tb_customer"
)


def encrypt_with_backup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Preview encrypting the order recipient columns, with the originals in backup columns. Nothing is written."""
    orders_df = (
        Warehouse(spark, data_dir, work_dir)
        .read(ORDERS.name)
        .select(*ORDERS.keys, *ORDERS.targets)
    )
    return protect.encrypt(orders_df, ORDERS.targets, cipher, backup=True)


ENCRYPT_WITH_BACKUP_SQL = f"""
SELECT order_id, {sql.with_markers(ORDERS.targets)},
       {", ".join(f"if({sql.pending(t)}, {t}, NULL) AS {t}_bak" for t in ORDERS.targets)},
       {sql.count_matching(sql.pending, ORDERS.targets)} AS cells_encrypted
FROM tb_order"""


def verification_sample(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    limit: int = 10,
    backed_up: bool = True,
) -> DataFrame:
    """Return the first backed-up phone numbers with their stored values and lengths for a manual spot check."""
    customers_df = Warehouse(spark, data_dir, work_dir).read(CUSTOMERS.name)
    return backups.first_rows(customers_df, CUSTOMERS.keys, "phone", limit, backed_up)


VERIFICATION_SAMPLE_SQL = """
SELECT customer_id, phone_bak, phone, CAST(length(phone) AS INTEGER) AS encrypted_length
FROM tb_customer WHERE phone_bak IS NOT NULL ORDER BY customer_id LIMIT 10"""


def verify_backups(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Verify that each encrypted customer cell decrypts to its backup value, so that a rollback would be safe."""
    customers_df = Warehouse(spark, data_dir, work_dir).read(CUSTOMERS.name)
    return backups.verify(customers_df, CUSTOMERS, PLACEHOLDER_CIPHER, AesEcb(key))


def restore_from_backup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll back the customer table: restore the original values from backup columns, publish and reactivate it."""

    def publish_restored(table: Table, before_commit: PreCommitHook) -> Version:
        restored_df = backups.restore(table.read(), CUSTOMERS.targets)
        counts = protect.step_counts("cells_restored")
        return table.publish(
            restored_df,
            counts=counts,
            notes=["cells_restored"],
            before_commit=before_commit,
        )

    warehouse = Warehouse(spark, data_dir, work_dir)
    roll_back_table(warehouse, CUSTOMERS.name, publish_restored)
    return warehouse.table(CUSTOMERS.name).read(notes=True)


RESTORE_FROM_BACKUP_SQL = """
SELECT * REPLACE (coalesce(phone_bak, phone) AS phone, coalesce(email_bak, email) AS email),
       CAST(phone_bak IS NOT NULL AND phone_bak IS DISTINCT FROM phone AS INTEGER)
       + CAST(email_bak IS NOT NULL AND email_bak IS DISTINCT FROM email AS INTEGER) AS cells_restored
FROM tb_customer"""


def clear_verified_backups(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Publish the order items, clearing each plaintext backup that matches its decrypted AES ciphertext."""
    table = Warehouse(spark, data_dir, work_dir).table(ORDER_ITEMS.name)
    cleared_df = backups.clear_verified(
        repartition_for_parallelism(table.read()), ORDER_ITEMS.targets, AesEcb(key)
    )
    counts = {
        "backups_cleared": F.count_if("cleared"),
        "backups_remaining": F.count("price_bak"),
    }
    return table.publish(cleared_df, counts=counts, notes=["cleared"]).rows
