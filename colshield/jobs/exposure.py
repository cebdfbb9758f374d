"""Jobs that detect PII left unencrypted or still leaked after encryption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.functions.ciphers import AesEcb
from colshield.jobs import sql
from colshield.jobs.shop import CUSTOMERS, ORDERS, SAMPLE_KEY, TABLE_NAMES, TABLES
from colshield.operators import exposure
from colshield.operators.control import CONTROL_TABLE, with_configured_flag
from colshield.operators.layout import union_per_table
from colshield.sources.storage import materialize_on_driver
from colshield.sources.warehouse import Warehouse


def discover_sensitive_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Scan string columns for plaintext phone numbers and emails, flagging PII columns not in the control table."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    pii_counts = union_per_table(
        warehouse.read_each(TABLES), lambda df, _: exposure.count_plaintext_pii(df)
    )
    pii_counts = with_configured_flag(pii_counts, warehouse.read(CONTROL_TABLE)).fillna(
        {"configured": False}
    )
    return pii_counts.withColumn(
        "overlooked",
        ~F.col("configured") & (F.col("phone_cells") + F.col("email_cells") > 0),
    )


DISCOVER_SENSITIVE_COLUMNS_SQL = f"""
WITH cells AS ({
    sql.union_all(
        f"SELECT '{name}' AS table_name, * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {name}) "
        "ON COLUMNS(*) INTO NAME column_name VALUE cell)"
        for name in TABLE_NAMES
    )
}),
found AS (
    SELECT table_name, column_name, count(cell) AS filled_cells,
           count(*) FILTER (regexp_matches(cell, '01[0-9]-[0-9]{{4}}-[0-9]{{4}}')) AS phone_cells,
           count(*) FILTER (regexp_matches(cell, '[A-Za-z0-9]@[A-Za-z0-9-]+[.][A-Za-z]')) AS email_cells
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN {TABLE_NAMES} AND data_type = 'VARCHAR' GROUP BY ALL)
SELECT f.*, t.table_name IS NOT NULL AS configured, NOT configured AND phone_cells + email_cells > 0 AS overlooked
FROM found f LEFT JOIN {sql.TARGETS} t ON t.table_name = f.table_name AND t.column_name = f.column_name"""


def plaintext_copy_leaks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Find customers whose phone number is encrypted in the customer table but still plaintext in their orders."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    phones = warehouse.read(CUSTOMERS.name).select(
        "customer_id", F.col("phone").alias("cell")
    )
    search_columns = {"in_phone": "recipient_phone", "in_address": "delivery_address"}
    orders = exposure.flag_plaintext_leaks(
        phones, warehouse.read(ORDERS.name), AesEcb(key), "order_id", search_columns
    )
    leak_counts = orders.groupBy("customer_id").agg(
        F.count_if("leaks").alias("leaking_orders"),
        F.count_if("in_phone").alias("phone_leaks"),
        F.count_if("in_address").alias("address_leaks"),
        F.max(F.when(F.col("leaks"), F.col("order_date"))).alias("last_leak_date"),
    )
    return leak_counts.filter(F.col("leaking_orders") > 0)


def join_on_encrypted_phone(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Join orders to customers on the encrypted phone number, so that lookups keep working during a migration."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    orders = warehouse.read(ORDERS.name).select(
        "order_id", "customer_id", "recipient_phone"
    )
    customers = warehouse.read(CUSTOMERS.name).select("customer_id", "phone")
    matched = exposure.match_by_token(
        orders.toDF("probe_id", "owner_id", "cell"),
        customers.toDF("owner_id", "cell"),
        AesEcb(key),
    )
    return matched.toDF(
        "order_id",
        "phone_token",
        "matching_customers",
        "first_customer_id",
        "buyer_matches",
    )


def ciphertext_frequency(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
    limit: int = 20,
) -> DataFrame:
    """Return each column's most frequent ciphertexts to show the frequency leakage of deterministic encryption."""
    cipher = AesEcb(key)
    tables = Warehouse(spark, data_dir, work_dir).read_each(TABLES)
    cardinalities = {
        spec: materialize_on_driver(exposure.compute_target_cardinalities(df, spec))
        for spec, df in tables.items()
    }
    high_cardinality = {
        spec: exposure.find_high_cardinality_targets(cardinalities[spec])
        for spec in tables
    }
    counts = union_per_table(
        tables,
        lambda df, spec: exposure.count_tokens(
            df, spec, cipher, high_cardinality[spec]
        ),
    )
    totals = union_per_table(tables, lambda _, spec: cardinalities[spec])
    return exposure.get_top_tokens(counts, ["table_name", "column_name"], limit, totals)


def ciphertext_linkage_groups(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Group customers who can be linked without the key through matching phone ciphertexts in any table."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    customers = (
        warehouse.read(CUSTOMERS.name)
        .select("customer_id", "phone")
        .toDF("owner_id", "cell")
    )
    recipients = (
        warehouse.read(ORDERS.name)
        .select("customer_id", "recipient_phone")
        .toDF("owner_id", "cell")
    )
    return exposure.find_linkage_groups(
        customers, recipients, AesEcb(key)
    ).withColumnRenamed("owner_id", "customer_id")
