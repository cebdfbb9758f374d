"""Tests for the control-table-driven migration: step order, ledger entries, failures, resumes and reruns."""

import logging

import pytest
from pyspark.sql import functions as F

from colshield.errors import (
    AlreadyCompletedError,
    MigrationError,
    TableNotFoundError,
    MissingPrimaryKeyError,
    NothingToMigrateError,
)
from colshield.functions.ciphers import MarkerCipher
from colshield.jobs import control, history
from colshield.jobs.shop import ORDERS, TABLE_NAMES, TABLES
from colshield.operators.control import CONTROL_TABLE, INACTIVE, SetStatus
from colshield.plans.run import (
    JOB_NAME,
    describe_outcome,
    preview_migration,
    rerun_tables,
    run_migration,
)
from colshield.plans.sites import FileBackend
from colshield.plans.table import ProtectionConfig
from colshield.sources.ledger import (
    EXECUTIONS_TABLE,
    INSTANCES_TABLE,
    PARAMETERS_TABLE,
    SCHEMAS,
    STEPS_TABLE,
    Ledger,
)
from colshield.sources.warehouse import Warehouse
from tests.support import model, odd_shop
from tests.support.compare import assert_rows_equal, collect_dicts, read_input_rows
from tests.support.odd_shop import PHONE


@pytest.fixture
def site(warehouse):
    return FileBackend(warehouse, ProtectionConfig(MarkerCipher()))


@pytest.fixture
def ledger(warehouse):
    return Ledger(warehouse)


def get_table_statuses(backend):
    return {
        row["target_table_name"]: row["status"]
        for row in collect_dicts(backend.control())
    }


def entries(ledger, table_name, *columns):
    """Return the given columns of the rows appended to a ledger table, oldest first."""
    appended_df = ledger.read_recent(table_name)
    return [
        tuple(row)
        for row in appended_df.orderBy(appended_df[0]).select(*columns).collect()
    ]


def test_failure_preserves_completed_tables_and_leaves_remaining_active(
    site, ledger, warehouse
):
    initial_statuses = get_table_statuses(site)
    report = run_migration(site, ledger, {"launch": "nightly"})

    assert [(step.table_name, step.outcome) for step in report.steps[:4]] == [
        ("tb_order", "COMPLETED"),
        ("tb_customer", "COMPLETED"),
        ("keyless", "FAILED"),
        ("Zed", "NOT_RUN"),
    ]
    assert get_table_statuses(site) == initial_statuses | {
        "tb_order": "COMPLETE",
        "tb_customer": "COMPLETE",
    }
    assert [warehouse.table(name).version() for name in TABLE_NAMES] == [1, 1, 0]
    with pytest.raises(MissingPrimaryKeyError):
        report.raise_for_failure()

    assert entries(ledger, INSTANCES_TABLE, "job_name") == [(JOB_NAME,)]
    assert entries(ledger, EXECUTIONS_TABLE, "status", "exit_message") == [
        ("FAILED", "NO_KEY: keyless has no primary key")
    ]
    assert (
        dict(entries(ledger, PARAMETERS_TABLE, "parameter_name", "parameter_value"))
        == report.parameters
    )
    assert report.parameters.keys() == {"timestamp", "launch"}
    assert entries(
        ledger,
        STEPS_TABLE,
        "step_name",
        "status",
        "write_count",
        "commit_count",
        "rollback_count",
    ) == [
        (
            "encryptionStep_tb_order",
            "COMPLETED",
            report.steps[0].counts["write_count"],
            1,
            0,
        ),
        (
            "encryptionStep_tb_customer",
            "COMPLETED",
            report.steps[1].counts["write_count"],
            1,
            0,
        ),
        ("encryptionStep_keyless", "FAILED", None, 0, 1),
    ]


@pytest.mark.parametrize(
    ("table", "targets", "error"),
    [
        ("member", "pin", "NO_DATA"),
        ("tb_order", " ,", "BAD_TARGETS"),
        ("tb_order", "recipient_name,order_date", "BAD_TARGETS"),
        ("order_feed", "recipient_name", "NO_KEY"),
    ],
)
def test_failed_step_reports_error_code(site, ledger, warehouse, table, targets, error):
    overrides = {
        "target_table_name": F.lit(table),
        "target_column_name": F.lit(targets),
        "status": F.lit("ACTIVE"),
    }
    warehouse.table(CONTROL_TABLE).publish(
        site.control().limit(1).withColumns(overrides)
    )
    (step,) = run_migration(site, ledger).steps
    assert (step.outcome, step.error, step.status_after) == ("FAILED", error, "ACTIVE")


def test_preview_reports_all_errors_and_predicts_counts(site, ledger, warehouse):
    preview = {step.table_name: step for step in preview_migration(site).steps}
    assert not warehouse.work.exists()
    errors = {
        name: step.error for name, step in preview.items() if step.outcome == "FAULTY"
    }
    assert errors == {
        "keyless": "NO_KEY",
        "nowhere": "NO_KEY",
        "Zed": "NO_DATA",
        "member": "NO_DATA",
    }
    for step in run_migration(site, ledger, tables=TABLE_NAMES).steps:
        assert step.counts.items() <= preview[step.table_name].counts.items()


def test_status_report_filters_by_table_or_status(spark, odd_dir):
    for filters in ({"table": "done"}, {"status": "COMPLETE"}):
        report_df = control.migration_status_report(spark, odd_dir, **filters)
        assert_rows_equal(report_df.select("target_table_name"), [("done",)])


def test_writes_nothing_without_active_control_rows(site, ledger, warehouse):
    with pytest.raises(NothingToMigrateError):
        run_migration(
            site, ledger, tables=["done", "lower", "padded"]
        ).raise_for_failure()
    assert not warehouse.work.exists()


@pytest.mark.parametrize("data_was_published", [False, True])
def test_resumed_run_matches_uninterrupted_run(
    spark, ledger, warehouse, odd_dir, work_dir, data_was_published
):
    class InterruptedBackend(FileBackend):
        def migrate(self, spec):
            counts = (
                super().migrate(spec)
                if data_was_published or spec.name != "tb_customer"
                else None
            )
            if spec.name == "tb_customer":
                raise KeyboardInterrupt
            return counts

    with pytest.raises(KeyboardInterrupt):
        run_migration(
            InterruptedBackend(warehouse, ProtectionConfig(MarkerCipher())),
            ledger,
            tables=TABLE_NAMES,
        )

    new_warehouse = Warehouse(spark, odd_dir, work_dir)
    report = run_migration(
        FileBackend(new_warehouse, ProtectionConfig(MarkerCipher())),
        Ledger(new_warehouse),
        tables=TABLE_NAMES,
    )

    assert [step.table_name for step in report.steps] == [
        "tb_customer",
        "tb_order_item",
    ]
    assert (report.steps[0].counts["write_count"] == 0) == data_was_published
    assert entries(ledger, EXECUTIONS_TABLE, "status") == [("STOPPED",), ("COMPLETED",)]
    for spec in TABLES:
        assert_rows_equal(
            new_warehouse.read(spec.name),
            model.add_markers_to_rows(
                read_input_rows(odd_dir, spec.name), spec.targets
            ),
        )
    outcome_df = describe_outcome(new_warehouse, TABLES).select(
        "table_name", "finished_in_run", "status", "pending_cells"
    )
    expected_runs = {"tb_order": 1, "tb_customer": 2, "tb_order_item": 2}
    assert_rows_equal(
        outcome_df.distinct(),
        [(name, run, "COMPLETE", 0) for name, run in expected_runs.items()],
    )


def test_rerun_updates_only_new_rows_in_completed_tables(site, ledger, warehouse):
    run_migration(site, ledger, tables=["tb_order"])
    orders_df = warehouse.read("tb_order")
    new_order_df = orders_df.limit(1).withColumns(
        {"order_id": F.lit(5), "recipient_phone": F.lit(PHONE)}
    )
    warehouse.table("tb_order").publish(orders_df.unionByName(new_order_df))
    site.set_status(SetStatus(INACTIVE, "tb_customer"))

    report = rerun_tables(site, ledger, ["tb_order", "tb_customer"])
    assert [(step.table_name, step.counts["write_count"]) for step in report.steps] == [
        ("tb_order", 1)
    ]
    assert report.parameters["rerun"] == "true"
    assert get_table_statuses(site)["tb_customer"] == INACTIVE


def test_job_instance_can_restart_until_completed_and_again_after_purge(ledger):
    job_args = JOB_NAME, {"timestamp": "1"}
    killed_execution = ledger.start(*job_args)
    ledger.finish(ledger.start(*job_args), "FAILED")
    ledger.finish(ledger.start(*job_args), "COMPLETED")
    assert entries(ledger, EXECUTIONS_TABLE, "status") == [
        ("STARTED",),
        ("FAILED",),
        ("COMPLETED",),
    ]
    assert entries(ledger, INSTANCES_TABLE, "job_instance_id") == [
        (killed_execution.job_instance_id,)
    ]

    ledger.purge("other")
    with pytest.raises(AlreadyCompletedError):
        ledger.start(*job_args)
    ledger.purge(JOB_NAME)
    ledger.start(*job_args)


def test_rejects_job_instance_completed_in_imported_history(spark, tmp_path, work_dir):
    imported_history = {
        INSTANCES_TABLE: [(1, JOB_NAME), (2, JOB_NAME), (3, "other")],
        EXECUTIONS_TABLE: [
            (n, n, status, *[None] * 5)
            for n, status in enumerate(["COMPLETED", "FAILED", "COMPLETED"], 1)
        ],
        PARAMETERS_TABLE: [
            (1, "run.id", "1"),
            (1, "run.id", "1"),
            (1, "note", "x"),
            (2, "run.id", "2"),
            (3, "run.id", "3"),
        ],
    }
    ledger = Ledger(
        Warehouse(spark, odd_shop.write(tmp_path, imported_history), work_dir)
    )
    with pytest.raises(AlreadyCompletedError):
        ledger.start(JOB_NAME, {"note": "x", "run.id": "1"})
    for run_id in "123":
        ledger.start(JOB_NAME, {"run.id": run_id})


def test_purge_reports_deleted_row_counts(ledger, odd_dir):
    for name, version in ledger.purge(JOB_NAME).items():
        assert (
            version.counts["rows_deleted"]
            == len(read_input_rows(odd_dir, name)) - version.rows.count()
            > 0
        )
    assert [
        version.counts["rows_deleted"] for version in ledger.purge(JOB_NAME).values()
    ] == [0] * len(SCHEMAS)
    assert [version.rows.count() for version in ledger.purge(None).values()] == [
        0
    ] * len(SCHEMAS)


def test_missing_ledger_is_not_treated_as_empty(spark, tmp_path, work_dir):
    ledger = Ledger(Warehouse(spark, tmp_path, work_dir))
    with pytest.raises(TableNotFoundError):
        ledger.read(STEPS_TABLE)
    ledger.start(JOB_NAME, {})
    assert [ledger.read(name).count() for name in (EXECUTIONS_TABLE, STEPS_TABLE)] == [
        1,
        0,
    ]


def test_reports_include_new_runs_and_imported_history(
    spark, site, ledger, odd_dir, work_dir
):
    report = run_migration(site, ledger, tables=["tb_order"])
    runs = collect_dicts(
        history.recent_runs(spark, odd_dir, work_dir).orderBy("list_position")
    )
    assert (runs[0]["job_execution_id"], runs[0]["status"]) == (
        report.execution.job_execution_id,
        "COMPLETED",
    )
    assert len({row["job_execution_id"] for row in runs}) == 5
    assert_rows_equal(
        history.latest_run_steps(spark, odd_dir, work_dir).select("step_name"),
        [("encryptionStep_tb_order",)],
    )


def test_status_write_failure_does_not_fail_step(ledger, warehouse, caplog):
    class ReadOnlyControlBackend(FileBackend):
        def set_status(self, command):
            raise PermissionError

    report = run_migration(
        ReadOnlyControlBackend(warehouse, ProtectionConfig(MarkerCipher())),
        ledger,
        tables=["tb_order"],
    )
    assert (report.failure, report.steps[0].outcome, report.steps[0].status_after) == (
        None,
        "COMPLETED",
        "ACTIVE",
    )
    assert "saving its status failed" in caplog.text


def test_cell_values_in_errors_do_not_leak_to_log_or_ledger(ledger, warehouse, caplog):
    class LeakyCipher(MarkerCipher):
        def encrypt(self, cell):
            return F.when(cell == PHONE, F.raise_error(cell)).otherwise(cell)

    caplog.set_level(logging.DEBUG, "colshield")
    report = run_migration(
        FileBackend(warehouse, ProtectionConfig(LeakyCipher())),
        ledger,
        tables=[ORDERS.name],
    )

    assert type(report.failure) is MigrationError
    assert PHONE in str(report.failure.__cause__)
    assert PHONE not in caplog.text + str(report.failure) + str(
        collect_dicts(ledger.read_recent(EXECUTIONS_TABLE))
    )
    assert warehouse.table(ORDERS.name).version() == 0


def test_status_commands_report_matched_row_counts(spark, warehouse, odd_dir, work_dir):
    control.config_set_status(spark, odd_dir, work_dir)
    counts = warehouse.table(CONTROL_TABLE).counts()
    assert [counts[name] for name in sorted(counts)] == [1, 1, 1, 0, 0]


def test_completed_step_without_control_row_only_logs_warning(
    spark, ledger, odd_dir, work_dir, caplog
):
    execution = ledger.start(JOB_NAME, {"timestamp": "1"})
    unmatched_tables = [f"stray{index:02}" for index in range(25)]
    for table in unmatched_tables:
        ledger.record_step(
            execution, f"encryptionStep_{table}", "COMPLETED", execution.start_time, {}
        )
    control_df = control.mark_completed(spark, odd_dir, work_dir)
    assert all(table in caplog.text for table in unmatched_tables)
    assert control_df.count() == len(read_input_rows(odd_dir, CONTROL_TABLE))
