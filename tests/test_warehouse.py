"""Tests for versioned tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from colshield.errors import ConcurrentWriteError, TableNotFoundError
from colshield.sources.storage import (
    Location,
    materialize,
    materialize_step,
    new_scratch_location,
)
from colshield.sources.table import PartitionedTable
from colshield.sources.warehouse import Warehouse
from tests.support.compare import assert_rows_equal


def test_readers_see_latest_published_version_and_input_is_unchanged(
    spark, warehouse, odd_dir, work_dir
):
    input_path = Path(odd_dir) / "tb_order.parquet"
    original_bytes = input_path.read_bytes()
    table = warehouse.table("tb_order")

    for limit in (5, 2):
        table.publish(table.read().limit(limit), counts={"rows": F.count("*")})
        reopened_table = Warehouse(spark, odd_dir, work_dir).table("tb_order")
        assert (reopened_table.read().count(), reopened_table.counts()) == (
            limit,
            {"rows": limit},
        )
    assert input_path.read_bytes() == original_bytes
    assert table.superseded() == [str(input_path), f"{work_dir}/tb_order/v000001"]


def test_failed_write_preserves_previous_version(spark, warehouse):
    table = warehouse.table("numbers")
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.publish(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 90, "disk full").isNull()
            )
        )
    assert (table.version(), table.read().count()) == (1, 3)

    table.publish(spark.range(4))
    assert (table.versions(), table.read().count()) == ([1, 3], 4)


def test_version_rejected_before_commit_is_not_visible(spark, warehouse):
    def reject_version(version):
        assert version.rows.count() == 3
        raise ValueError

    with pytest.raises(ValueError):
        warehouse.table("numbers").publish(spark.range(3), before_commit=reject_version)
    assert not warehouse.table("numbers").exists()


def test_write_based_on_stale_read_is_rejected(warehouse):
    slow_writer = warehouse.table("tb_order")
    fast_writer = warehouse.table("tb_order")
    stale_df = slow_writer.read()
    fast_writer.publish(fast_writer.read().limit(1))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.publish(stale_df)
    assert slow_writer.read().count() == 1


def test_only_one_of_two_concurrent_commits_succeeds(spark, warehouse, monkeypatch):
    def write_after_concurrent_commit(commit_file, text):
        monkeypatch.undo()
        warehouse.table("numbers").publish(spark.range(2))
        commit_file.write_text(text)

    monkeypatch.setattr(Location, "write_text", write_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        warehouse.table("numbers").publish(spark.range(1))
    assert warehouse.read("numbers").count() == 2


def test_snapshot_is_retained_until_released_and_restored_without_copying(
    spark, warehouse
):
    table = warehouse.table("numbers")
    snapshot = table.publish(spark.range(3), snapshot=True)
    for n_rows in (5, 7):
        table.publish(spark.range(n_rows))
    assert table.superseded() == [table.location(2).path]

    assert table.restore().number == table.restore(snapshot.number).number == 4
    assert set(table.read().inputFiles()) == set(snapshot.rows.inputFiles())
    assert table.read_version(3).count() == 7
    table.release()
    assert table.superseded() == [table.location(version).path for version in (2, 3)]

    table.publish(table.read())
    assert table.location(1).path in table.superseded()
    with pytest.raises(TableNotFoundError):
        table.restore()


def test_versions_preserve_input_partition_layout(spark, tmp_path, work_dir):
    df = spark.range(600).withColumns(
        {"year": F.col("id") % 2, "shop": F.col("id") % 3}
    )
    df.write.parquet(str(tmp_path / "sales.parquet"), partitionBy=["year", "shop"])
    table = Warehouse(spark, tmp_path, work_dir).table("sales")

    table.publish(table.read())
    table.publish(table.read().repartition(8, "id"), shuffled=True)
    partition_dirs = sorted(
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    )
    assert partition_dirs == [
        f"year={year}/shop={shop}" for year in range(2) for shop in range(3)
    ]
    assert_rows_equal(table.read(), df.collect())


def test_metadata_columns_are_hidden_by_default(spark, warehouse):
    table = warehouse.table("numbers")
    df = spark.range(1).withColumns({"why": F.lit("because"), "helper": F.lit(7)})
    version = table.publish(
        df, counts={"total": F.sum("helper")}, notes=["why"], omit=["helper"]
    )
    assert version.rows.columns == table.read(notes=True).columns == ["id", "why"]
    assert (table.read().columns, version.counts) == (["id"], {"total": 7})


def test_appended_rows_are_scoped_to_one_version(spark, warehouse):
    table = warehouse.table("numbers")
    assert table.appended() is None
    table.append(spark.range(2))
    table.append(spark.range(1))
    assert_rows_equal(table.appended(), [(0,), (0,), (1,)])
    table.publish(table.appended())
    assert table.appended() is None


def test_partitioned_publish_overwrites_only_written_partitions(spark, warehouse):
    table = PartitionedTable(warehouse.work / "days")
    for rows in ([("old", 1), ("old", 2)], [("new", 2), ("new", 3)], []):
        table.publish(
            spark.createDataFrame(rows, "value string, day int"), partition_by=["day"]
        )
    assert_rows_equal(
        PartitionedTable(table.folder).read(), [("old", 1), ("new", 2), ("new", 3)]
    )
    assert table.superseded() == [f"{table.folder.path}/v000001/day=2"]


@pytest.mark.parametrize("name", ["absent", "../tb_order", "tb_*", "/etc", ""])
def test_read_rejects_unknown_or_unsafe_table_names(warehouse, name):
    with pytest.raises(TableNotFoundError):
        warehouse.read(name)


def test_scratch_space_uses_session_checkpoint_dir(spark, odd_dir):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Warehouse(spark, odd_dir).work.path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialize_step_deletes_only_its_own_intermediate_tables(spark):
    input_df = materialize(spark.range(3))
    intermediate_dfs = []

    def increment_ids(df):
        intermediate_dfs.append(materialize(df.selectExpr("id + 1 AS id")))
        return intermediate_dfs[0]

    assert_rows_equal(materialize_step(increment_ids, input_df), [(1,), (2,), (3,)])
    assert input_df.count() == 3
    assert not any(
        Path(uri.removeprefix("file://")).exists()
        for uri in intermediate_dfs[0].inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_location_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_location(fake_spark)
