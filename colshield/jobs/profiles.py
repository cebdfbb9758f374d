"""Profiling jobs for sensitive columns: encryption state, value sizes and required column widths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.functions.cells import is_blank, is_shaped
from colshield.functions.ciphers import AesEcb, MarkerCipher, aes_ciphers
from colshield.jobs import sql
from colshield.jobs.shop import (
    CUSTOMERS,
    ORDER_FEED,
    ORDERS,
    SAMPLE_KEY,
    SAMPLE_KEYS,
    TABLE_NAMES,
    TABLES,
)
from colshield.operators import catalog, profiling
from colshield.operators.control import CONTROL_TABLE
from colshield.operators.layout import union_per_table, union_all
from colshield.sources.warehouse import Warehouse

_COUNTED_TABLES = (*TABLE_NAMES, ORDER_FEED.name, CONTROL_TABLE)


def table_row_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the rows of the target and control tables, as a baseline for post-migration reconciliation."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in _COUNTED_TABLES
    )


TABLE_ROW_COUNTS_SQL = sql.union_all(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in _COUNTED_TABLES
)


def content_checksums(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    keys: Sequence[bytes] = SAMPLE_KEYS,
) -> DataFrame:
    """Checksum the plaintext of every column, after decrypting all encryption layers with any of ``keys``.

    Matching checksums before and after a migration, repair or key rotation show that no data was lost or altered,
    without joining the two versions or retaining the old one.
    """
    ciphers = aes_ciphers(keys)
    tables = Warehouse(spark, data_dir, work_dir).read_each(TABLES)
    return union_per_table(
        tables, lambda df, spec: profiling.compute_content_checksums(df, spec, ciphers)
    )


def flag_blank_cells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag the customers' null or blank target cells, which a migration leaves unchanged."""
    return profiling.flag_cells(
        Warehouse(spark, data_dir, work_dir).read(CUSTOMERS.name),
        CUSTOMERS,
        is_blank,
        "blank",
    )


FLAG_BLANK_CELLS_SQL = f"""
SELECT customer_id, {", ".join(f"{sql.blank(t)} AS {t}_blank" for t in CUSTOMERS.targets)} FROM tb_customer"""


def flag_ciphertext_cells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag the customers' target cells that match the AES ciphertext format. No encryption key is required."""
    customers_df = Warehouse(spark, data_dir, work_dir).read(CUSTOMERS.name)
    return profiling.flag_cells(customers_df, CUSTOMERS, is_shaped, "shaped")


FLAG_CIPHERTEXT_CELLS_SQL = f"""
SELECT customer_id, {", ".join(f"{sql.shaped(t)} AS {t}_shaped" for t in CUSTOMERS.targets)} FROM tb_customer"""


def cell_audit_trail(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish an audit trail of each target cell's migration outcome and its reason, without exposing values."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    audit_df = union_per_table(warehouse.read_each(TABLES), profiling.audit_trail)
    return warehouse.table("cell_audit_trail").publish(audit_df).rows


CELL_AUDIT_TRAIL_SQL = f"""
SELECT table_name, row_key, column_name,
       CASE WHEN {sql.blank("cell")} THEN 'SKIPPED_BLANK' WHEN {sql.marked("cell")} THEN 'SKIPPED_MARKED'
            WHEN {sql.shaped("cell")} THEN 'SKIPPED_SHAPED' ELSE 'ENCRYPTED' END AS outcome
FROM {sql.target_cells()}"""


def check_column_width(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the cells that would overflow their column once encrypted, and report the required width."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    columns_df = catalog.filter_by_schema(warehouse.read(catalog.COLUMN_CATALOG))
    length_functions = {
        "marker": MarkerCipher.encrypted_length,
        "aes": AesEcb.encrypted_length,
    }
    return union_per_table(
        warehouse.read_each(TABLES),
        lambda df, spec: profiling.compute_width_requirements(
            df, spec, catalog.fetch_target_widths(columns_df, spec), length_functions
        ),
    )


CHECK_COLUMN_WIDTH_SQL = sql.union_all(
    f"""
    WITH declared AS (
        SELECT max(character_maximum_length) FROM {sql.PUBLIC_COLUMNS}
        WHERE table_name = '{spec.name}' AND column_name = '{target}')
    SELECT '{spec.name}' AS table_name, '{target}' AS column_name, '{cipher}' AS cipher,
           (FROM declared) AS declared_width, count(*) AS pending_cells,
           CAST(max({length}) AS INTEGER) AS max_new_length, count(*) FILTER ({length} > (FROM declared)) AS too_long
    FROM {spec.name} WHERE {sql.pending(target)}"""
    for spec in TABLES
    for target in spec.targets
    for cipher, length in {
        "marker": f"length({target}) + 11",
        "aes": f"4 * ceil(16 * (strlen({target}) // 16 + 1) / 3)",
    }.items()
)


def protection_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the encryption coverage of each sensitive column, grouped by row creation month."""
    return union_per_table(
        Warehouse(spark, data_dir, work_dir).read_each([CUSTOMERS, ORDERS]),
        profiling.coverage,
    )


PROTECTION_COVERAGE_SQL = f"""
SELECT table_name, column_name, coalesce(created, 'all') AS created_month,
       count(*) FILTER ({sql.blank("cell")}) AS blank_cells, count(*) FILTER ({sql.marked("cell")}) AS marked_cells,
       count(*) FILTER ({sql.shaped("cell")}) AS shaped_cells, count(*) FILTER ({sql.pending("cell")}) AS pending_cells,
       (marked_cells + shaped_cells) / nullif(count(*) - blank_cells, 0) AS protected_share
FROM {sql.target_cells([CUSTOMERS, ORDERS], also="coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS created")}
GROUP BY table_name, column_name, ROLLUP (created)"""


def detector_accuracy(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Measure the ciphertext format check's false negatives and false positives, using the key for ground truth."""
    cipher = AesEcb(key)
    tables = Warehouse(spark, data_dir, work_dir).read_each(TABLES)
    return union_per_table(
        tables, lambda df, spec: profiling.evaluate_shape_test(df, spec, cipher)
    )


def approx_column_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate each target column's distinct count and size percentiles, to help choose a cipher and widths."""
    return union_per_table(
        Warehouse(spark, data_dir, work_dir).read_each(TABLES),
        profiling.approximate_profile,
    )


def sampled_pending_estimate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    fraction: float = 0.05,
    seed: int = 1,
) -> DataFrame:
    """Estimate the fraction of each table's rows still pending migration, using a random sample."""
    tables = Warehouse(spark, data_dir, work_dir).read_each(TABLES)
    return union_per_table(
        tables, lambda df, spec: profiling.estimate_pending(df, spec, fraction, seed)
    )
