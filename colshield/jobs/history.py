"""Jobs that report on and purge run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.operators import history
from colshield.operators.layout import union_all
from colshield.plans.run import JOB_NAME
from colshield.sources.ledger import (
    EXECUTIONS_TABLE,
    INSTANCES_TABLE,
    PARAMETERS_TABLE,
    STEPS_TABLE,
    Ledger,
)
from colshield.sources.warehouse import Warehouse

_TIME_COLUMNS = ("start_time", "end_time")
_RUN_COLUMNS = (
    "list_position",
    "job_instance_id",
    "job_name",
    "job_execution_id",
    "status",
    *_TIME_COLUMNS,
    "exit_code",
)
_STEP_COUNT_COLUMNS = ("read_count", "write_count", "commit_count")


def recent_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, limit: int = 5
) -> DataFrame:
    """Return the most recently created executions across all jobs."""
    executions = Ledger(Warehouse(spark, data_dir, work_dir)).read(EXECUTIONS_TABLE)
    recent_executions = history.get_recent_executions(executions, limit)
    return recent_executions.select(
        "job_execution_id", "list_position", *executions.columns[1:]
    )


RECENT_RUNS_SQL = """
SELECT job_execution_id,
       CAST(row_number() OVER (ORDER BY create_time DESC, job_execution_id DESC) AS INTEGER) AS list_position,
       * EXCLUDE (job_execution_id)
FROM batch_job_execution QUALIFY list_position <= 5"""


def run_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    job_name: str = JOB_NAME,
    limit: int = 10
) -> DataFrame:
    """Return a job's latest executions, including job instances that never ran."""
    ledger = Ledger(Warehouse(spark, data_dir, work_dir))
    latest_runs = history.get_job_history(
        ledger.read(INSTANCES_TABLE), ledger.read(EXECUTIONS_TABLE), job_name, limit
    )
    return latest_runs.select(*_RUN_COLUMNS, "exit_message")


RUN_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY job_execution_id DESC NULLS FIRST, job_instance_id DESC) AS INTEGER)
           AS list_position,
       job_instance_id, job_name, job_execution_id, status, start_time, end_time, exit_code, exit_message
FROM batch_job_instance LEFT JOIN batch_job_execution USING (job_instance_id)
WHERE job_name = 'migrationJob' QUALIFY list_position <= 10"""


def run_history_with_params(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    job_name: str = JOB_NAME,
    limit: int = 10
) -> DataFrame:
    """Return a job's latest executions with their launch parameters, for example to confirm a rerun."""
    ledger = Ledger(Warehouse(spark, data_dir, work_dir))
    latest_runs = history.get_job_history(
        ledger.read(INSTANCES_TABLE), ledger.read(EXECUTIONS_TABLE), job_name, limit
    )
    runs_with_params = history.with_parameters(
        latest_runs.drop("exit_message"), ledger.read(PARAMETERS_TABLE), limit
    )
    return runs_with_params.select(*_RUN_COLUMNS, "parameter_name", "parameter_value")


RUN_HISTORY_WITH_PARAMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY job_execution_id DESC NULLS FIRST, job_instance_id DESC,
                                        parameter_name NULLS LAST, parameter_value NULLS LAST) AS INTEGER)
           AS list_position,
       job_instance_id, job_name, job_execution_id, status, start_time, end_time, exit_code,
       parameter_name, parameter_value
FROM batch_job_instance
LEFT JOIN batch_job_execution USING (job_instance_id)
LEFT JOIN batch_job_execution_params USING (job_execution_id)
WHERE job_name = 'migrationJob' QUALIFY list_position <= 10"""


def run_step_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, limit: int = 10
) -> DataFrame:
    """Return the latest steps with their job execution status and their read, write and commit counts."""
    ledger = Ledger(Warehouse(spark, data_dir, work_dir))
    latest_steps = history.get_step_history(
        ledger.read(EXECUTIONS_TABLE), ledger.read(STEPS_TABLE), limit
    )
    execution_columns = ("job_execution_id", "job_status", *_TIME_COLUMNS)
    return latest_steps.select(
        "step_execution_id",
        "list_position",
        *execution_columns,
        "step_name",
        "step_status",
        *_STEP_COUNT_COLUMNS
    )


RUN_STEP_HISTORY_SQL = """
SELECT step_execution_id,
       CAST(row_number() OVER (ORDER BY create_time DESC, step_execution_id) AS INTEGER) AS list_position,
       job_execution_id, e.status AS job_status, e.start_time, e.end_time, step_name, s.status AS step_status,
       read_count, write_count, commit_count
FROM batch_job_execution e JOIN batch_step_execution s USING (job_execution_id) QUALIFY list_position <= 10"""


def latest_run_steps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the steps of the latest execution, numbered in order, with their counts."""
    ledger = Ledger(Warehouse(spark, data_dir, work_dir))
    steps = history.get_latest_execution_steps(
        ledger.read(EXECUTIONS_TABLE), ledger.read(STEPS_TABLE)
    )
    return steps.select(
        "step_execution_id",
        "step_no",
        "step_name",
        "status",
        *_STEP_COUNT_COLUMNS,
        "rollback_count",
        *_TIME_COLUMNS
    )


LATEST_RUN_STEPS_SQL = """
SELECT step_execution_id, CAST(row_number() OVER (ORDER BY step_execution_id) AS INTEGER) AS step_no,
       step_name, status, read_count, write_count, commit_count, rollback_count, start_time, end_time
FROM batch_step_execution WHERE job_execution_id = (SELECT max(job_execution_id) FROM batch_job_execution)"""


def nightly_run_calendar(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    job_name: str = JOB_NAME
) -> DataFrame:
    """Summarise each day's executions: counts by status, whether the 02:00 run was missed and the top error."""
    ledger = Ledger(Warehouse(spark, data_dir, work_dir))
    return history.build_nightly_calendar(
        ledger.read(INSTANCES_TABLE), ledger.read(EXECUTIONS_TABLE), job_name
    )


NIGHTLY_RUN_CALENDAR_SQL = """
WITH runs AS (
    SELECT CAST(create_time AS DATE) AS run_date, status, strftime(create_time, '%H:%M') = '02:00' AS nightly,
           regexp_replace(string_split(exit_message, chr(10))[1], '[0-9]+', '#', 'g') AS cause
    FROM batch_job_execution JOIN batch_job_instance USING (job_instance_id) WHERE job_name = 'migrationJob'),
days AS (
    SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM runs),
causes AS (
    SELECT run_date, cause AS top_cause FROM runs WHERE status = 'FAILED' AND cause IS NOT NULL GROUP BY run_date, cause
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY count(*) DESC, cause) = 1)
SELECT run_date, count(nightly) AS executions, count(*) FILTER (status = 'COMPLETED') AS completed,
       count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (nightly) = 0 AS nightly_missed, top_cause
FROM days LEFT JOIN runs USING (run_date) LEFT JOIN causes USING (run_date) GROUP BY run_date, top_cause"""


def purge_run_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    job_name: str | None = JOB_NAME
) -> DataFrame:
    """Purge a job's history from the four ledger tables, publish them and count the remaining rows per table and ID.

    If ``job_name`` is None, all jobs are purged.
    """
    purged_versions = Ledger(Warehouse(spark, data_dir, work_dir)).purge(job_name)
    remaining_ids = union_all(
        version.rows.select(
            F.lit(name).alias("table_name"), version.rows[0].alias("row_id")
        )
        for name, version in purged_versions.items()
    )
    return remaining_ids.groupBy("table_name", "row_id").agg(
        F.count("*").alias("rows_kept")
    )


PURGE_RUN_HISTORY_SQL = """
WITH instances AS (SELECT job_instance_id FROM batch_job_instance WHERE job_name = 'migrationJob'),
executions AS (SELECT job_execution_id FROM batch_job_execution WHERE job_instance_id IN (FROM instances)),
kept AS (
    SELECT 'batch_job_instance' AS table_name, job_instance_id AS row_id
    FROM batch_job_instance ANTI JOIN instances USING (job_instance_id)
    UNION ALL SELECT 'batch_job_execution', job_execution_id
    FROM batch_job_execution ANTI JOIN executions USING (job_execution_id)
    UNION ALL SELECT 'batch_step_execution', step_execution_id
    FROM batch_step_execution ANTI JOIN executions USING (job_execution_id)
    UNION ALL SELECT 'batch_job_execution_params', job_execution_id
    FROM batch_job_execution_params ANTI JOIN executions USING (job_execution_id))
SELECT table_name, row_id, count(*) AS rows_kept FROM kept GROUP BY ALL"""
