"""Tests that streaming output is independent of batching, arrival order, restarts and replays."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from colshield.jobs import streams
from colshield.sources.storage import Location
from colshield.sources.table import Table
from colshield.streaming import arrivals, feeds, monitor, step_board
from colshield.streaming.current_state import create_latest_row_state
from tests.support import model, odd_shop
from tests.support.compare import assert_rows_equal, run_sql, read_input_rows

STREAMING_JOBS = {
    streams.migrate_incremental: ("order_feed", streams.MIGRATE_INCREMENTAL_SQL),
    streams.stream_upsert_orders: ("order_feed", None),
    streams.stream_plaintext_monitor: (
        "order_feed",
        streams.STREAM_PLAINTEXT_MONITOR_SQL,
    ),
    streams.stream_apply_patches: ("row_patch", streams.STREAM_APPLY_PATCHES_SQL),
    streams.stream_step_status: (
        "batch_step_execution",
        streams.STREAM_STEP_STATUS_SQL,
    ),
}


def deliver_files_incrementally(data_dir, source_table, n_files):
    """Write all tables except ``source_table``, then add one file of its shuffled rows per iteration.

    Each file's modification time is 30 days earlier than the previous file's, to simulate a backfill.
    """
    tables = odd_shop.tables()
    rows = tables.pop(source_table)
    odd_shop.write(data_dir, tables)
    for index in range(n_files):
        path = data_dir / f"{source_table}.parquet" / f"{index}.parquet"
        mtime = time.time() - index * 30 * 86_400
        odd_shop.write_file(path, source_table, rows[index::n_files])
        os.utime(path, (mtime, mtime))
        yield str(data_dir)


def get_expected_rows(job, data_dir):
    source_table, query = STREAMING_JOBS[job]
    return (
        run_sql(data_dir, query).to_pylist()
        if query
        else model.current_orders(read_input_rows(data_dir, source_table))
    )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_incremental_runs_match_batch_result_and_idle_run_is_noop(
    spark, odd_dir, tmp_path, work_dir, job
):
    for data_dir in deliver_files_incrementally(
        tmp_path / "data", STREAMING_JOBS[job][0], 3
    ):
        job(spark, data_dir, work_dir)
    files_before = set(Path(work_dir).rglob("*.parquet"))
    assert_rows_equal(job(spark, data_dir, work_dir), get_expected_rows(job, odd_dir))
    assert set(Path(work_dir).rglob("*.parquet")) == files_before


@pytest.mark.parametrize("job", list(STREAMING_JOBS)[1:])
def test_batch_replay_after_crash_is_idempotent(
    spark, odd_dir, tmp_path, work_dir, monkeypatch, job
):
    def crash_before_checkpoint_commit(stream_df, process_batch, checkpoint):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        arrivals.run_batches(stream_df, process_then_crash, checkpoint)

    for data_dir in deliver_files_incrementally(
        tmp_path / "data", STREAMING_JOBS[job][0], 2
    ):
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            for module in (feeds, monitor, step_board):
                patcher.setattr(module, "run_batches", crash_before_checkpoint_commit)
            job(spark, data_dir, work_dir)
        result_df = job(spark, data_dir, work_dir)
    assert_rows_equal(result_df, get_expected_rows(job, odd_dir))


def test_skipping_compaction_gives_same_result_without_rewriting_large_table(
    spark, odd_dir, tmp_path, work_dir
):
    for data_dir in deliver_files_incrementally(tmp_path / "data", "row_patch", 2):
        extra_orders = [
            (n, *row[1:])
            for n, row in enumerate(odd_shop.tables()["tb_order"] * 100, start=10**6)
        ]
        odd_shop.write(
            Path(data_dir), {"tb_order": odd_shop.tables()["tb_order"] + extra_orders}
        )
        result_df = streams.stream_apply_patches(
            spark, data_dir, work_dir, settle=False
        )
    assert_rows_equal(
        result_df, get_expected_rows(streams.stream_apply_patches, odd_dir)
    )
    assert Table(Location(spark, work_dir) / "tb_order_patched").version() == 0


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    spark.range(30, numPartitions=3).write.parquet(str(tmp_path / "backlog"))
    stream_df = arrivals.read_file_stream(
        Location(spark, tmp_path / "backlog"), "id bigint", bytes_per_batch=1
    )
    batch_sizes = []
    arrivals.run_batches(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path / "progress"),
    )
    assert batch_sizes == [10, 10, 10]


def test_stream_is_deduplicated_within_and_across_batches(spark, tmp_path):
    source = Location(spark, tmp_path / "arrivals")
    batches = []
    for values in ([1, 2, 2], [2, 3, 3], [1, 2]):
        spark.createDataFrame(values, "bigint").write.parquet(
            source.path, mode="append"
        )
        deduped_df = monitor.deduplicate_stream(
            arrivals.read_file_stream(source, "value bigint")
        )
        arrivals.run_batches(
            deduped_df,
            lambda batch_df, _: batches.append(sorted(batch_df.collect())),
            str(tmp_path / "state"),
        )
    assert batches == [[(1,), (2,)], [(3,)], []]


def test_small_upserts_are_visible_immediately_and_compacted_only_at_threshold(
    spark, warehouse
):
    def make_updates(revision, n_rows):
        return spark.range(n_rows, numPartitions=1).withColumn(
            "edition", F.lit(revision)
        )

    state = create_latest_row_state(warehouse.table("items"), ["id"], "edition")
    state.apply(make_updates(1, 10_000))
    state.apply(make_updates(3, 10))
    assert state.table.version() == 1
    assert_rows_equal(state.read().groupBy("edition").count(), [(1, 9990), (3, 10)])

    state.apply(make_updates(2, 5000))
    assert state.table.version() == 2
    assert_rows_equal(
        state.table.read().groupBy("edition").count(), [(1, 5000), (2, 4990), (3, 10)]
    )
