"""Audit and performance reports on the step executions of past runs."""

from pyspark.sql import DataFrame, SparkSession

from colshield.operators import steps
from colshield.sources.ledger import STEPS_TABLE, Ledger
from colshield.sources.warehouse import Warehouse


def audit_step_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find completed steps with inconsistent counts or timestamps, such as a rerun that read no rows."""
    return steps.find_anomalous_successes(_read_step_records(spark, data_dir, work_dir))


AUDIT_STEP_COUNTS_SQL = """
WITH steps AS (
    SELECT *, max(read_count) OVER (PARTITION BY step_name ORDER BY step_execution_id) AS most_read_so_far
    FROM batch_step_execution),
checked AS (
    SELECT step_execution_id,
           unnest([if(read_count IS NULL OR write_count IS NULL OR filter_count IS NULL, 'MISSING_COUNT', NULL),
                   if(read_count <> write_count + filter_count, 'COUNT_MISMATCH', NULL),
                   if(end_time IS NULL OR end_time < start_time, 'BAD_TIMES', NULL),
                   if(read_count = 0 AND most_read_so_far > 0, 'EMPTY_RERUN', NULL)]) AS problem,
           step_name
    FROM steps WHERE status = 'COMPLETED')
SELECT * FROM checked WHERE problem IS NOT NULL"""


def step_throughput(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report monthly migration throughput per table, with median and p95 step durations."""
    return steps.compute_monthly_throughput(
        _read_step_records(spark, data_dir, work_dir)
    )


STEP_THROUGHPUT_SQL = """
WITH months AS (
    SELECT substr(step_name, 16) AS table_name, CAST(date_trunc('month', start_time) AS DATE) AS month_start,
           count(*) AS step_count, CAST(sum(read_count) AS BIGINT) AS rows_read,
           list_sort(list((epoch_us(end_time) - epoch_us(start_time)) / 1e6)) AS seconds
    FROM batch_step_execution
    WHERE status = 'COMPLETED' AND starts_with(step_name, 'encryptionStep_')
      AND read_count IS NOT NULL AND end_time > start_time
    GROUP BY table_name, month_start)
SELECT * EXCLUDE (seconds), rows_read / list_sum(seconds) AS rows_per_second,
       seconds[(step_count + 1) // 2] AS median_seconds, seconds[(95 * step_count + 99) // 100] AS p95_seconds
FROM months"""


def failure_recovery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each streak of consecutive failures of a step and its time to recovery."""
    return steps.find_failure_streaks(_read_step_records(spark, data_dir, work_dir))


FAILURE_RECOVERY_SQL = """
WITH decided AS (
    SELECT *, row_number() OVER by_time AS place, lag(status) OVER by_time AS status_before,
           count(*) OVER (PARTITION BY step_name) AS steps
    FROM batch_step_execution WHERE status IN ('FAILED', 'COMPLETED')
    WINDOW by_time AS (PARTITION BY step_name ORDER BY start_time, step_execution_id))
SELECT f.step_execution_id AS first_step_id, f.step_name, f.start_time AS failed_since,
       coalesce(r.place, f.steps + 1) - f.place AS failures,
       r.step_execution_id AS recovered_step_id, r.end_time AS recovered_at,
       (epoch_us(r.end_time) - epoch_us(f.start_time)) / 1e6 AS seconds_to_recover
FROM (FROM decided WHERE status = 'FAILED' AND status_before IS DISTINCT FROM 'FAILED') f
ASOF LEFT JOIN (FROM decided WHERE status = 'COMPLETED') r ON r.step_name = f.step_name AND f.place < r.place"""


def overlapping_steps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find steps that started while another run was processing the same table, which risks double encryption."""
    return steps.find_overlapping_steps(_read_step_records(spark, data_dir, work_dir))


OVERLAPPING_STEPS_SQL = """
SELECT b.step_execution_id, b.step_name, b.start_time, count(*) AS busy_steps
FROM batch_step_execution b JOIN batch_step_execution a
  ON a.step_name = b.step_name AND a.step_execution_id <> b.step_execution_id
 AND a.start_time <= b.start_time AND a.end_time > b.start_time
WHERE starts_with(b.step_name, 'encryptionStep_') GROUP BY ALL"""


def _read_step_records(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    return Ledger(Warehouse(spark, data_dir, work_dir)).read(STEPS_TABLE)
