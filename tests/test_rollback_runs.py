"""Tests for rollback runs: control table updates, ledger entries and retry behavior."""

import pytest
from colshield.jobs import backups, control, migrations, rollback
from colshield.operators.control import CONTROL_TABLE, SetStatus
from colshield.plans.sites import save_statuses
from colshield.sources.ledger import STEPS_TABLE, Ledger
from tests.support.compare import collect_dicts, read_input_rows
from tests.support.model import KEY, MARKER, OTHER_KEY


def get_table_statuses(warehouse):
    return {
        row["target_table_name"]: row["status"]
        for row in collect_dicts(warehouse.read(CONTROL_TABLE))
    }


def transform_targets(data_dir, spec, transform):
    return [
        row | {name: transform(row[name]) for name in spec.targets}
        for row in read_input_rows(data_dir, spec.name)
    ]


def strip_marker(cell):
    return cell and cell.removeprefix(MARKER)


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (rollback.decrypt_tables, {"tables": ["tb_customer", "tb_order"]}),
        (rollback.restore_all_tables, {"tables": ["tb_customer", "tb_order"]}),
        (rollback.restore_snapshot, {"table": "tb_customer"}),
        (backups.restore_from_backup, {}),
    ],
)
def test_rollback_reactivates_only_completed_target_tables(
    spark, warehouse, odd_dir, work_dir, job, options
):
    migrations.sink_table_snapshot(spark, odd_dir, work_dir)
    migrations.migrate_with_backup(spark, odd_dir, work_dir)
    save_statuses(warehouse, [SetStatus("COMPLETE"), SetStatus("INACTIVE", "tb_order")])
    statuses_before = get_table_statuses(warehouse)

    job(spark, odd_dir, work_dir, **options)
    assert get_table_statuses(warehouse) == statuses_before | {"tb_customer": "ACTIVE"}
    steps_df = Ledger(warehouse).read_recent(STEPS_TABLE).select("step_name", "status")
    assert ("rollbackStep_tb_customer", "COMPLETED") in steps_df.collect()
