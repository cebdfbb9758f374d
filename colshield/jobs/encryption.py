"""Jobs that encrypt, decrypt and re-encrypt columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.functions.cells import is_shaped, never
from colshield.functions.ciphers import PLACEHOLDER_CIPHER, AesEcb, AesGcm, Cipher
from colshield.functions.columns import column, count_true
from colshield.functions.plugin import CallPolicy, PluginCipher, XorClient
from colshield.jobs import sql
from colshield.jobs.shop import (
    CONTACTS,
    CUSTOMERS,
    NEXT_SAMPLE_KEY,
    ORDER_ITEMS,
    ORDERS,
    SAMPLE_KEY,
)
from colshield.operators import protect, recipher
from colshield.operators.layout import unpivot_columns, repartition_for_parallelism
from colshield.plans.table import ProtectionConfig, migrate
from colshield.sources.storage import create_small_dataframe
from colshield.sources.table import Table
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec

EXAMPLE_PLUGIN = PluginCipher(
    XorClient, {"pad": "demo"}, policy=CallPolicy(deterministic=True)
)


def encrypt_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Encrypt the customer target columns in one pass, detecting existing ciphertext by format only.

    The format check does not recognise the placeholder prefix, so already prefixed values are prefixed again.
    """
    customers = _read_keys_and_targets(Warehouse(spark, data_dir, work_dir), CUSTOMERS)
    with_skip_counts = customers.withColumn(
        "cells_skipped", count_true(is_shaped(F.col(t)) for t in CUSTOMERS.targets)
    )
    encrypted = protect.encrypt(
        with_skip_counts, CUSTOMERS.targets, PLACEHOLDER_CIPHER, protected=is_shaped
    )
    return encrypted.select(*customers.columns, "cells_encrypted", "cells_skipped")


ENCRYPT_COLUMNS_SQL = f"""
SELECT customer_id,
       {sql.with_markers(CUSTOMERS.targets, lambda cell: f"NOT ({sql.blank(cell)} OR {sql.shaped(cell)})")},
       3 - blanks - cells_skipped AS cells_encrypted, cells_skipped
FROM (SELECT *, {sql.count_matching(sql.blank, CUSTOMERS.targets)} AS blanks,
             {sql.count_matching(sql.shaped, CUSTOMERS.targets)} AS cells_skipped
      FROM tb_customer)"""


def encrypt_columns_aes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Encrypt the customer target columns with deterministic AES, skipping only values that ``key`` decrypts."""
    customers = _read_keys_and_targets(Warehouse(spark, data_dir, work_dir), CUSTOMERS)
    return protect.encrypt(
        repartition_for_parallelism(customers), CUSTOMERS.targets, AesEcb(key)
    )


def encrypt_columns_gcm(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
    verify: bool = False,
) -> DataFrame:
    """Publish the orders with delivery addresses encrypted with AES-GCM, then decrypt the stored values.

    Free text can be mistaken for ciphertext, so every non-blank address is encrypted. With ``verify``,
    a round-trip check must also pass before publishing.
    """
    cipher = AesGcm(key)
    address_spec = TableSpec(ORDERS.name, ORDERS.keys, ("delivery_address",))
    protection = ProtectionConfig(cipher, protected=never, verify=verify)
    published_df = migrate(
        Warehouse(spark, data_dir, work_dir), address_spec, protection, check_key=False
    ).rows
    ciphertext = F.col("delivery_address")
    return published_df.select(
        "order_id",
        ciphertext.alias("ciphertext"),
        F.length(ciphertext).alias("cipher_length"),
        cipher.decrypt(ciphertext).alias("round_trip"),
    )


def encrypt_columns_custom(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = EXAMPLE_PLUGIN,
) -> DataFrame:
    """Encrypt the orders' pending recipient values with a plugin cipher. Any cipher error fails the job."""
    orders = _read_keys_and_targets(Warehouse(spark, data_dir, work_dir), ORDERS)
    return protect.encrypt(
        repartition_for_parallelism(orders), ORDERS.targets, cipher
    ).drop("cells_encrypted")


def encrypt_through_service(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, cipher: Cipher
) -> DataFrame:
    """Publish customers and orders encrypted by an external service, using the plugin ``cipher`` as its client.

    A table is published only after the service has decrypted the written files back to the input, which
    ensures that applications using the service can read them. Returns the counts for each table.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    counts = [
        {
            "table_name": spec.name,
            **migrate(
                warehouse, spec, ProtectionConfig(cipher, verify=True), check_key=False
            ).counts,
        }
        for spec in (CUSTOMERS, ORDERS)
    ]
    schema = "table_name string, read_count bigint, write_count bigint, filter_count bigint, cells_encrypted bigint"
    return create_small_dataframe(spark, counts, schema)


def decrypt_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Strip one placeholder prefix from the orders' recipient columns."""
    orders = _read_keys_and_targets(Warehouse(spark, data_dir, work_dir), ORDERS)
    return protect.decrypt(orders, ORDERS.targets, PLACEHOLDER_CIPHER)


DECRYPT_COLUMNS_SQL = f"""
SELECT order_id, {", ".join(f"if({sql.marked(t)}, substr({t}, 12), {t}) AS {t}" for t in ORDERS.targets)},
       {sql.count_matching(sql.marked, ORDERS.targets)} AS cells_decrypted
FROM tb_order"""


def decrypt_columns_aes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Decrypt the orders' recipient columns with AES and count values that look encrypted but fail to decrypt."""
    orders = _read_keys_and_targets(Warehouse(spark, data_dir, work_dir), ORDERS)
    return protect.decrypt_and_audit(
        repartition_for_parallelism(orders), ORDERS.targets, AesEcb(key)
    )


def rotate_encryption_key(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
    new_key: bytes = NEXT_SAMPLE_KEY,
) -> DataFrame:
    """Rotate the customer ciphertext from ``key`` to ``new_key`` and publish the table."""
    table = Warehouse(spark, data_dir, work_dir).table(CUSTOMERS.name)
    return _publish_rotated(table, CUSTOMERS.targets, AesEcb(key), AesEcb(new_key))


def rotate_gcm_key(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
    new_key: bytes = NEXT_SAMPLE_KEY,
    table: str = CONTACTS.name,
    key_columns: Sequence[str] = CONTACTS.keys,
    targets: Sequence[str] = CONTACTS.targets,
) -> DataFrame:
    """Rotate a table's AES-GCM values to ``new_key`` and publish it. Also completes an interrupted rotation.

    Returns one row per target cell with its ``outcome``, its stored value and its decryption under the new key.
    """
    target_table = Warehouse(spark, data_dir, work_dir).table(table)
    new_cipher = AesGcm(new_key)
    df = target_table.read()
    outcome_columns = {
        target: recipher.rotation_name(target)
        for target in protect.resolve_targets(df, targets)
    }
    counts = {
        f"cells_{outcome.lower()}": sum(
            F.count_if(column(name) == outcome) for name in outcome_columns.values()
        )
        for outcome in ("ROTATED", "CURRENT", "UNREADABLE")
    }
    rotated = recipher.rotate_and_audit(
        repartition_for_parallelism(df), targets, AesGcm(key), new_cipher
    )
    version = target_table.publish(
        rotated, counts=counts, notes=list(outcome_columns.values())
    )

    def build_report_columns(target: str) -> dict[str, Column]:
        cell = column(target)
        return {
            "outcome": column(outcome_columns[target]),
            "stored_value": cell,
            "round_trip": new_cipher.open(cell),
        }

    return unpivot_columns(
        version.rows, list(outcome_columns), build_report_columns, key_columns
    )


def upgrade_aes_to_gcm(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
    new_key: bytes = NEXT_SAMPLE_KEY,
) -> DataFrame:
    """Re-encrypt the customer columns not used for lookups from deterministic AES to AES-GCM and publish the table.

    Equal addresses no longer produce equal ciphertext. Phone numbers stay deterministic to support lookups.
    """
    table = Warehouse(spark, data_dir, work_dir).table(CUSTOMERS.name)
    return _publish_rotated(table, ["email", "address"], AesEcb(key), AesGcm(new_key))


def upgrade_marker_to_aes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Replace placeholder-prefixed order item prices with AES ciphertext and publish the table."""
    table = Warehouse(spark, data_dir, work_dir).table(ORDER_ITEMS.name)
    upgraded = recipher.upgrade_markers(table.read(), ORDER_ITEMS.targets, AesEcb(key))
    counts = {"rows_upgraded": F.count_if(F.col("markers_removed") > 0)}
    version = table.publish(upgraded, counts=counts, notes=["markers_removed"])
    return version.rows.select(
        *ORDER_ITEMS.keys, *ORDER_ITEMS.targets, "markers_removed"
    )


def repair_double_encryption(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Remove extra encryption layers from recipient values, publish the orders and return the repaired cells."""
    table = Warehouse(spark, data_dir, work_dir).table(ORDERS.name)
    repaired = recipher.repair_layers(
        repartition_for_parallelism(table.read()), ORDERS.targets, AesEcb(key)
    )
    layer_columns = [recipher.layers_name(target) for target in ORDERS.targets]
    version = table.publish(
        repaired,
        counts={"cells_repaired": sum(map(F.count, layer_columns))},
        notes=layer_columns,
    )
    return recipher.list_repaired_cells(version.rows, ORDERS.keys, ORDERS.targets)


def stringify_targets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    targets: Sequence[str] = ("customer_id", "order_date", "total_amount", "status"),
) -> DataFrame:
    """Cast the orders' target columns to strings so they can be encrypted. The primary key keeps its type."""
    orders = Warehouse(spark, data_dir, work_dir).read(ORDERS.name)
    return protect.cast_targets_to_string(orders, targets).select(
        *ORDERS.keys, *targets
    )


STRINGIFY_TARGETS_SQL = """
SELECT order_id, CAST(customer_id AS VARCHAR) AS customer_id, strftime(order_date, '%Y-%m-%d') AS order_date,
       CAST(total_amount AS VARCHAR) AS total_amount, status
FROM tb_order"""


def _publish_rotated(
    customers: Table, targets: Sequence[str], old_cipher: Cipher, new_cipher: Cipher
) -> DataFrame:
    rotated = recipher.rotate(
        repartition_for_parallelism(customers.read()), targets, old_cipher, new_cipher
    )
    version = customers.publish(
        rotated,
        counts={"cells_rotated": F.sum("cells_rotated")},
        notes=["cells_rotated"],
    )
    return version.rows.select(*CUSTOMERS.keys, *targets, "cells_rotated")


def _read_keys_and_targets(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    return warehouse.read(spec.name).select(*spec.keys, *spec.targets)
