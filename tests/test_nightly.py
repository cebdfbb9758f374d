"""Tests for nightly batch runs over the change feed."""

from datetime import date, datetime

import pytest

from colshield.functions.ciphers import MarkerCipher
from colshield.jobs.migrations import MIGRATE_NIGHTLY_SQL
from colshield.jobs.shop import ORDER_FEED
from colshield.plans.nightly import NightlyRuns
from colshield.sources.warehouse import Warehouse
from tests.support import model, odd_shop
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_dicts,
    read_input_rows,
)


@pytest.fixture
def runs(warehouse):
    return NightlyRuns(warehouse, ORDER_FEED.name, ORDER_FEED.targets, MarkerCipher())


def test_changes_are_deduplicated_encrypted_and_partitioned_by_run_date(runs, odd_dir):
    runs.catch_up()
    changes = {
        row["change_id"]: row for row in read_input_rows(odd_dir, "order_feed")
    }.values()
    output_df = runs.output.read()
    assert_rows_equal(
        output_df.drop("run_date"), model.add_markers_to_rows(changes, runs.targets)
    )

    run_dates = {
        row["captured_at"]: row["run_date"] for row in collect_dicts(output_df)
    }
    assert run_dates[datetime(2024, 3, 10, 1, 59, 59, 999999)] == date(2024, 3, 10)
    assert run_dates[datetime(2024, 3, 10, 2)] == date(2024, 3, 11)
    assert {path.split("/")[-2] for path in output_df.inputFiles()} == {
        f"run_date={run_date}" for run_date in run_dates.values()
    }


def test_incremental_runs_match_full_backfill(runs, odd_dir):
    for run_date in (date(2024, 2, 1), date(2024, 3, 10), date(2024, 3, 11)):
        assert all(
            row["run_date"] <= run_date
            for row in collect_dicts(runs.catch_up(run_date))
        )
    assert_matches_sql(runs.catch_up().drop("skip_count"), odd_dir, MIGRATE_NIGHTLY_SQL)
    assert runs.output.read().count() == len(
        {row["change_id"] for row in read_input_rows(odd_dir, "order_feed")}
    )


def test_rerun_overwrites_only_its_own_partition(runs):
    counts = collect_dicts(runs.catch_up())
    rows = collect_dicts(runs.output.read())
    files = set(runs.output.read().inputFiles())
    run_date = date(2024, 3, 11)

    assert_rows_equal(runs.run(run_date, run_date), counts)
    assert_rows_equal(runs.output.read(), rows)
    assert files - set(runs.output.read().inputFiles()) == {
        path for path in files if f"={run_date}/" in path
    }


@pytest.mark.parametrize("newest_first", [False, True])
def test_late_arriving_files_reprocess_only_affected_partitions(
    spark, tmp_path, work_dir, newest_first
):
    feed = odd_shop.tables()["order_feed"]
    feed.append((10**6, datetime(2099, 1, 1), *feed[0][2:]))
    feed.sort(key=lambda change: change[1], reverse=newest_first)
    runs = NightlyRuns(
        Warehouse(spark, tmp_path, work_dir),
        ORDER_FEED.name,
        ORDER_FEED.targets,
        MarkerCipher(),
    )

    def ingest_batch(name, changes):
        odd_shop.write_file(
            tmp_path / "order_feed.parquet" / f"{name}.parquet", "order_feed", changes
        )
        assert_matches_sql(
            runs.catch_up().drop("skip_count"), tmp_path, MIGRATE_NIGHTLY_SQL
        )
        return set(runs.output.read().inputFiles())

    ingest_batch("first half", feed[:90])
    files_before = ingest_batch("second half", feed[90:])
    files_after = ingest_batch(
        "straggler", [(10**6 + 1, datetime(2024, 3, 10, 12), *feed[0][2:])]
    )
    assert files_before - files_after == {
        path for path in files_before if "=2024-03-11/" in path
    }
    assert runs.output.read().count() == len({change[0] for change in feed}) + 1

    runs.catch_up()
    assert set(runs.output.read().inputFiles()) == files_after
