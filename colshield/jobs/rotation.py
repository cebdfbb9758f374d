"""Key rotation jobs: report encryption key usage and re-encrypt tables with a new key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from colshield.jobs.shop import (
    CONTACTS,
    NEXT_SAMPLE_KEY,
    SAMPLE_KEY,
    SAMPLE_KEYS,
    TABLES,
)
from colshield.operators.keyring import ROTATION_COUNTS, Keyring
from colshield.operators.layout import union_per_table
from colshield.plans.rotation import rotate_files, include_backup_targets
from colshield.sources.storage import create_small_dataframe
from colshield.sources.warehouse import Warehouse


def key_usage(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    keys: Sequence[bytes] = SAMPLE_KEYS,
) -> DataFrame:
    """Count the cells of every target and backup column, grouped by the key and AES mode that decrypt them.

    ``key_no`` is the zero-based index into ``keys``. A key can be retired for these tables once no cells use it and
    none are ambiguous or encrypted multiple times. Cell values are never returned.
    """
    keyring = Keyring(keys)
    tables = Warehouse(spark, data_dir, work_dir).read_each((*TABLES, CONTACTS))
    return union_per_table(
        tables,
        lambda df, spec: keyring.usage(df, include_backup_targets(df, spec).targets),
    )


def rotate_all_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
    new_key: bytes = NEXT_SAMPLE_KEY,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Re-encrypt ``tables`` (default: all configured tables) with ``new_key``, and return counts per table.

    Covers both AES modes, in target and backup columns. Files with no cells encrypted with ``key`` are not rewritten.
    """
    report = rotate_files(
        Warehouse(spark, data_dir, work_dir), Keyring([new_key, key]), tables
    )
    steps = report.raise_for_failure(allow_idle=True).steps
    counts_schema = ", ".join(
        f"{name} bigint" for name in ("read_count", "write_count", *ROTATION_COUNTS)
    )
    records = [{"table_name": step.table_name, **step.counts} for step in steps]
    return create_small_dataframe(spark, records, f"table_name string, {counts_schema}")
