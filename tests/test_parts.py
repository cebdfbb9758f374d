"""Tests for migrating a table in resumable parts."""

import pytest
from pyspark.sql import functions as F

from colshield.functions.ciphers import AesGcm
from colshield.plans import parts
from colshield.plans.table import ProtectionConfig, publish_encrypted
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec
from tests.support.compare import assert_rows_equal
from tests.support.model import KEY, OTHER_KEY

NOTES_SPEC = TableSpec("notes", ("id",), ("note",))
NUM_ROWS = 240
NUM_PARTS = 4


@pytest.fixture
def warehouse(spark, tmp_path, work_dir):
    df = spark.range(NUM_ROWS, numPartitions=12).withColumns(
        {"note": F.concat(F.lit("n"), "id"), "day": F.col("id") % 2}
    )
    df.write.parquet(str(tmp_path / "notes.parquet"), partitionBy="day")
    return Warehouse(spark, tmp_path, work_dir)


@pytest.fixture
def attempt(warehouse, monkeypatch):
    """Provide a function that runs the migration and returns the number of parts written.

    Pass `interrupt_after` to interrupt the migration after that many parts.
    """

    def run_migration(key, interrupt_after=None):
        written_parts = []

        def publish_or_interrupt(*args):
            if len(written_parts) == interrupt_after:
                raise KeyboardInterrupt
            written_parts.append(publish_encrypted(*args))

        monkeypatch.setattr(parts, "publish_encrypted", publish_or_interrupt)
        bytes_per_part = warehouse.table("notes").location().size() // NUM_PARTS + 1
        parts.migrate_in_parts(
            warehouse,
            NOTES_SPEC,
            ProtectionConfig(AesGcm(key)),
            bytes_per_part=bytes_per_part,
        )
        return len(written_parts)

    return run_migration


@pytest.mark.parametrize(("key", "parts_left"), [(KEY, 1), (OTHER_KEY, NUM_PARTS)])
def test_restart_skips_completed_parts_unless_encryption_key_changed(
    warehouse, attempt, key, parts_left
):
    table = warehouse.table("notes")
    with pytest.raises(KeyboardInterrupt):
        attempt(KEY, interrupt_after=NUM_PARTS - 1)
    assert table.version() == 0

    assert attempt(key) == parts_left
    decrypted_df = table.read().withColumn("note", AesGcm(key).open(F.col("note")))
    assert_rows_equal(decrypted_df, [(n, f"n{n}", n % 2) for n in range(NUM_ROWS)])
    assert table.counts()["read_count"] == table.counts()["write_count"] == NUM_ROWS
    assert table.partition_columns() == ["day"]


def test_restart_rewrites_all_parts_if_input_changed(spark, warehouse, attempt):
    with pytest.raises(KeyboardInterrupt):
        attempt(KEY, interrupt_after=NUM_PARTS - 1)
    late_df = spark.createDataFrame(
        [(NUM_ROWS, "late", 0)], warehouse.read("notes").schema
    )
    late_df.write.parquet(
        warehouse.origin("notes").path, mode="append", partitionBy="day"
    )

    assert attempt(KEY) == NUM_PARTS
    assert warehouse.read("notes").count() == NUM_ROWS + 1


def test_table_migrated_in_parts_can_be_migrated_again(warehouse, attempt):
    assert [attempt(KEY), attempt(KEY)] == [NUM_PARTS, NUM_PARTS]
    assert warehouse.table("notes").counts()["filter_count"] == NUM_ROWS
