"""Run the migration job over the control table's active tables, in order, stopping at the first failure.

Each table's data is written first, then its ledger step, and finally its status. If a run is killed
at any point, the next run therefore skips completed tables and safely rescans the rest.
"""

import logging
import time
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.errors import MigrationError, NothingToMigrateError
from colshield.functions.columns import text_columns
from colshield.operators.control import (
    ACTIVE,
    COMPLETE,
    CONTROL_TABLE,
    SetStatus,
    get_active_rows,
    build_status_report,
    target_names,
)
from colshield.operators.layout import union_per_table
from colshield.operators.profiling import dry_run, target_totals
from colshield.operators.protect import resolve_spec
from colshield.operators.steps import (
    RANGE_STEP_PREFIX,
    STEP_PREFIX,
    find_completing_runs,
)
from colshield.plans.partial import migrate_ranges
from colshield.plans.sites import FileBackend, Backend
from colshield.sources.ledger import EXECUTIONS_TABLE, STEPS_TABLE, Execution, Ledger
from colshield.sources.storage import create_small_dataframe
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec

log = logging.getLogger(__name__)

JOB_NAME = "migrationJob"

_NO_ACTIVE_ROW_MESSAGE = "the control table has no active row"
_REPORT_SCHEMA = (
    "table_name string, run_order int, outcome string, error string, read_count bigint, write_count bigint, "
    "filter_count bigint, {} bigint, status_after string"
)


@dataclass
class Step:
    """The state of one table within a run. ``outcome`` is ``COMPLETED``, ``FAILED`` or ``NOT_RUN``."""

    table_name: str
    run_order: int
    targets: list[str]
    status_after: str | None
    outcome: str = "NOT_RUN"
    error: str | None = None
    counts: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Job:
    """A job definition: its ledger names, a ``work`` function that returns a step's counts, and a post-step hook."""

    name: str
    step_prefix: str
    work: Callable[[Step], dict[str, int]]
    after_step: Callable[[Step], None] | None = None
    if_idle: str = _NO_ACTIVE_ROW_MESSAGE


@dataclass
class RunReport:
    """The result of a run. ``failure`` is the error that stopped it, if any."""

    steps: list[Step]
    parameters: dict[str, str]
    execution: Execution | None = None
    failure: MigrationError | None = None

    def raise_for_failure(self, allow_idle: bool = False) -> "RunReport":
        if self.failure and (self.steps or not allow_idle):
            raise self.failure
        return self

    def to_frame(
        self, spark: SparkSession, cell_count_column: str = "cells_encrypted"
    ) -> DataFrame:
        """Return one row per table in the run. Counts are null for tables that did not complete."""
        records = [{**vars(step), **step.counts} for step in self.steps]
        return create_small_dataframe(
            spark, records, _REPORT_SCHEMA.format(cell_count_column)
        )


def run_migration(
    site: Backend,
    ledger: Ledger,
    parameters: Mapping[str, str] | None = None,
    tables: Collection[str] | None = None,
) -> RunReport:
    """Run the job once. This is the entry point for command-line, nightly and manual launches.

    ``parameters`` identify the launch, and a ``timestamp`` is added if missing. A launch that has already
    completed is rejected. ``tables`` restricts the run to a subset of the control table. A table failure
    ends the run without raising, so the report still includes the completed work.
    """
    job = _build_migration_job(site, after_step=lambda step: _mark_complete(site, step))
    return run_steps(job, ledger, _plan_steps(site.control(), tables), parameters)


def run_one_table(
    site: Backend, ledger: Ledger, table: str, targets: Iterable[str]
) -> dict[str, int]:
    """Migrate a table in a standalone run, without a control row. Return its counts or raise on failure."""
    (step,) = (
        run_steps(
            _build_migration_job(site), ledger, [Step(table, 1, list(targets), None)]
        )
        .raise_for_failure()
        .steps
    )
    return step.counts


def run_key_ranges(
    site: FileBackend,
    ledger: Ledger,
    table: str,
    ranges: DataFrame,
    condition: Column | None = None,
    parameters: Mapping[str, str] | None = None,
) -> RunReport:
    """Migrate the given key ranges of an active table using ``migrate_ranges``. The table stays active.

    The step uses a distinct prefix so that reports do not mistake it for a full-table migration.
    """

    def migrate_step(step: Step) -> dict[str, int]:
        spec = site.describe(step.table_name, step.targets)
        return migrate_ranges(
            site.warehouse, spec, site.protection, ranges, condition
        ).counts

    steps = _plan_steps(site.control(), [table])
    return run_steps(
        Job(JOB_NAME, RANGE_STEP_PREFIX, migrate_step), ledger, steps, parameters
    )


def rerun_tables(
    site: Backend,
    ledger: Ledger,
    tables: Collection[str],
    parameters: Mapping[str, str] | None = None,
) -> RunReport:
    """Reactivate any completed ``tables`` and rerun them to encrypt newly added rows."""
    for table in tables:
        site.set_status(SetStatus(ACTIVE, table, only_if=COMPLETE))
    return run_migration(site, ledger, {**(parameters or {}), "rerun": "true"}, tables)


def preview_migration(
    site: Backend, tables: Collection[str] | None = None
) -> RunReport:
    """Report each active table as ``READY``, with its expected counts, or ``FAULTY``. Nothing is written.

    Unlike a real run, this dry run continues after an error so that all problems can be fixed at once.
    """
    report = _new_report(_plan_steps(site.control(), tables), {})
    for step in report.steps:
        try:
            spec = site.describe(step.table_name, step.targets)
            df = site.rows(spec.name)
            spec = resolve_spec(df, spec)
            counts = (
                site.protection.judge(df, spec)
                | dry_run(df, spec, site.protection.protects).first().asDict()
            )
            step.outcome, step.counts = "READY", counts | {
                "cells_encrypted": counts["cells_pending"]
            }
        except MigrationError as error:
            step.outcome, step.error, report.failure = (
                "FAULTY",
                error.code,
                report.failure or error,
            )
    return report


def describe_outcome(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Return metrics for each stored target column, with its table's status and the run that completed it."""
    ledger = Ledger(warehouse)
    completing_runs_df = find_completing_runs(
        ledger.read_recent(EXECUTIONS_TABLE), ledger.read_recent(STEPS_TABLE)
    )
    status_df = warehouse.read(CONTROL_TABLE).select(
        F.col("target_table_name").alias("table_name"), "status"
    )
    metrics_df = union_per_table(warehouse.read_each(specs), target_totals)
    joined_df = metrics_df.join(completing_runs_df, "table_name", "left").join(
        status_df, "table_name", "left"
    )
    return joined_df.select(
        *metrics_df.columns[:2], "finished_in_run", "status", *metrics_df.columns[2:]
    )


def describe_run(warehouse: Warehouse, report: RunReport) -> DataFrame:
    """Return per-table counts for a run that just ended, with each table's stored status and target metrics."""
    table_data = warehouse.read_each(
        TableSpec(step.table_name, (), tuple(step.targets)) for step in report.steps
    )
    aggregations = [
        F.sum(name).alias(name)
        for name in ("marked_cells", "pending_cells", "total_chars")
    ]
    metrics_df = (
        union_per_table(table_data, target_totals)
        .groupBy("table_name")
        .agg(*aggregations)
    )
    status_df = warehouse.read(CONTROL_TABLE).selectExpr(
        "target_table_name AS table_name", "status AS status_after"
    )
    counts_df = report.to_frame(warehouse.spark).select(
        "table_name", "read_count", "write_count"
    )
    return counts_df.join(status_df, "table_name", "left").join(
        metrics_df, "table_name"
    )


def run_steps(
    job: Job,
    ledger: Ledger,
    steps: list[Step],
    parameters: Mapping[str, str] | None = None,
) -> RunReport:
    """Execute the steps in order until one fails, recording the run and each step in the ledger."""
    is_new_launch = "timestamp" not in (parameters or {})
    parameters = {"timestamp": str(time.time_ns() // 1_000_000), **(parameters or {})}
    report = _new_report(steps, parameters, job.if_idle)
    if report.failure:
        log.error("%s", report.failure)
        return report

    report.execution = ledger.start(job.name, parameters, is_new_launch)
    status = "STOPPED"
    try:
        for step in steps:
            _run_step(job, ledger, report.execution, step)
            if job.after_step:
                job.after_step(step)
        status = "COMPLETED"
    except MigrationError as failure:
        status, report.failure = "FAILED", failure
        log.error("the run failed: %s", failure)
    finally:
        ledger.finish(
            report.execution,
            status,
            report.failure and f"{report.failure.code}: {report.failure}",
        )
    return report


def build_configured_steps(
    control_df: DataFrame, tables: Collection[str]
) -> list[Step]:
    """Build a step for each of ``tables`` that has a control row, regardless of status, in priority order."""
    status_df = build_status_report(
        control_df.filter(F.col("target_table_name").isin(list(tables)))
    )
    steps_df = status_df.select(
        "target_table_name", "list_position", target_names(), "status"
    )
    return sorted(
        (Step(*row) for row in steps_df.collect()), key=lambda step: step.run_order
    )


def build_stored_table_steps(
    warehouse: Warehouse, tables: Collection[str] | None
) -> list[Step]:
    """Build the configured steps for ``tables`` that have data (all by default), using the stored column casing.

    Targets that are not text columns are skipped with a warning, as are tables left with no targets.
    """
    stored_tables = [
        name for name in warehouse.table_names() if tables is None or name in tables
    ]
    steps = build_configured_steps(warehouse.read(CONTROL_TABLE), stored_tables)
    if missing_tables := sorted(
        {*(tables or [])} - {step.table_name for step in steps}
    ):
        log.warning(
            "these tables have no data or no control row: %s", ", ".join(missing_tables)
        )
    for step in steps:
        configured_targets, columns = step.targets, text_columns(
            warehouse.table(step.table_name).blank()
        )
        step.targets = [
            col_name for col_name in columns if col_name.lower() in configured_targets
        ]
        if len(step.targets) < len(configured_targets):
            log.warning(
                "%d names listed for %s are not text columns",
                len(configured_targets) - len(step.targets),
                step.table_name,
            )
    return [step for step in steps if step.targets]


def _plan_steps(control_df: DataFrame, tables: Collection[str] | None) -> list[Step]:
    if tables is not None:
        control_df = control_df.filter(F.col("target_table_name").isin(list(tables)))
    active_df = get_active_rows(control_df).select(
        "target_table_name", "run_order", target_names(), "status"
    )
    return sorted(
        (Step(*row) for row in active_df.collect()), key=lambda step: step.run_order
    )


def _build_migration_job(
    site: Backend, after_step: Callable[[Step], None] | None = None
) -> Job:
    def migrate_step(step: Step) -> dict[str, int]:
        return site.migrate(site.describe(step.table_name, step.targets))

    return Job(JOB_NAME, STEP_PREFIX, migrate_step, after_step)


def _new_report(
    steps: list[Step],
    parameters: dict[str, str],
    idle_message: str = _NO_ACTIVE_ROW_MESSAGE,
) -> RunReport:
    return RunReport(
        steps,
        parameters,
        failure=None if steps else NothingToMigrateError(idle_message),
    )


def _run_step(job: Job, ledger: Ledger, execution: Execution, step: Step) -> None:
    started_at, step.outcome = datetime.now(), "STOPPED"
    try:
        step.counts = job.work(step)
        step.outcome = "COMPLETED"
    except MigrationError as failure:
        step.outcome, step.error = "FAILED", failure.code
        raise
    except Exception as error:
        # Spark and database error messages can contain data values, so report only the exception type.
        step.outcome, step.error = "FAILED", MigrationError.code
        raise MigrationError(
            f"{step.table_name} failed with {type(error).__name__}"
        ) from error
    finally:
        ledger.record_step(
            execution,
            job.step_prefix + step.table_name,
            step.outcome,
            started_at,
            step.counts,
        )


def _mark_complete(site: Backend, step: Step) -> None:
    """Mark the table as complete. Its data is already committed, so a failure here only causes a rescan next run."""
    try:
        if site.set_status(SetStatus(COMPLETE, step.table_name)):
            step.status_after = COMPLETE
        else:
            log.warning("%s is migrated, but its control row has gone", step.table_name)
    except Exception as error:
        log.warning(
            "%s is migrated, but saving its status failed with %s",
            step.table_name,
            type(error).__name__,
        )
