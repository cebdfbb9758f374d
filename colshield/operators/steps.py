"""Analyze the ledger's step records for throughput, failures and anomalies.

Steps are heavily skewed toward a few tables, so this module avoids windowing or collecting values by step name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.columns import any_null, names_where
from colshield.operators.ordering import with_position, with_running_total
from colshield.operators.skew import salted_join

# A step name is a prefix followed by the table name. The prefixes denote full encryption, key range encryption,
# full or partial rollback, and key rotation.
STEP_PREFIX = "encryptionStep_"
RANGE_STEP_PREFIX = "rangeStep_"
ROLLBACK_STEP_PREFIX = "rollbackStep_"
ROTATION_STEP_PREFIX = "rotationStep_"


def get_encryption_steps(steps_df: DataFrame, prefix: str = STEP_PREFIX) -> DataFrame:
    """Return the steps whose name starts with ``prefix`` (encryption steps by default), adding ``table_name``."""
    matching_df = steps_df.filter(F.col("step_name").startswith(prefix))
    return matching_df.withColumn(
        "table_name", F.substr("step_name", F.lit(len(prefix) + 1))
    )


def get_successful_step_durations(steps_df: DataFrame) -> DataFrame:
    """Return completed encryption steps with a positive duration, adding that duration as ``microseconds``."""
    completed_df = get_encryption_steps(steps_df).filter(
        _has_status("COMPLETED") & (F.col("end_time") > F.col("start_time"))
    )
    return completed_df.withColumn(
        "microseconds", _microseconds_between("start_time", "end_time")
    )


def latest_step_per_table(steps_df: DataFrame) -> DataFrame:
    """Return the id and exit code of each table's latest encryption step by id, unless a rollback started after it."""
    step_id = F.col("step_execution_id")
    by_table = (
        get_encryption_steps(steps_df)
        .union(get_encryption_steps(steps_df, ROLLBACK_STEP_PREFIX))
        .groupBy("table_name")
    )
    latest_cols = [
        F.max_by(name, step_id).alias(name)
        for name in ("step_execution_id", "exit_code", "step_name")
    ]
    return (
        by_table.agg(*latest_cols)
        .filter(F.col("step_name").startswith(STEP_PREFIX))
        .drop("step_name")
    )


def find_completing_runs(executions_df: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Return the last run that migrated each table, as its 1-based position in ``executions_df``."""
    runs_df = with_position(
        executions_df.select("job_execution_id"), "run_no", ["job_execution_id"]
    )
    completed_df = get_encryption_steps(steps_df).filter(_has_status("COMPLETED"))
    latest_df = completed_df.groupBy("table_name").agg(
        F.max("job_execution_id").alias("job_execution_id")
    )
    run_no = F.col("run_no").cast("int").alias("finished_in_run")
    return latest_df.join(runs_df, "job_execution_id").select("table_name", run_no)


def find_anomalous_successes(steps_df: DataFrame) -> DataFrame:
    """Return one row per ``problem`` found in the counts or timestamps of a completed step.

    ``EMPTY_RERUN`` flags a step that read no rows although an earlier step with the same name did, so
    the table may have been marked complete without being scanned.
    """
    completed_df = steps_df.filter(_has_status("COMPLETED"))
    read_count, write_count, filter_count = (
        F.col(f"{metric}_count").cast("decimal(20,0)")
        for metric in ("read", "write", "filter")
    )
    checks = {
        "MISSING_COUNT": any_null(["read_count", "write_count", "filter_count"]),
        "COUNT_MISMATCH": read_count != write_count + filter_count,
        "BAD_TIMES": F.col("end_time").isNull()
        | (F.col("end_time") < F.col("start_time")),
    }
    violations_df = completed_df.select(
        "step_execution_id",
        F.explode(names_where(checks)).alias("problem"),
        "step_name",
    )

    nonempty_df = steps_df.filter(F.col("read_count") > 0)
    first_nonempty_df = nonempty_df.groupBy("step_name").agg(
        F.min("step_execution_id").alias("first_id")
    )
    empty_df = completed_df.filter(F.col("read_count") == 0).select(
        "step_execution_id", "step_name"
    )
    reruns_df = salted_join(
        empty_df,
        first_nonempty_df,
        ["step_name"],
        spread_by=["step_execution_id"],
        how="inner",
    )
    reruns_df = reruns_df.filter(F.col("first_id") < F.col("step_execution_id"))
    return violations_df.unionByName(
        reruns_df.drop("first_id").withColumn("problem", F.lit("EMPTY_RERUN"))
    )


def compute_monthly_throughput(steps_df: DataFrame) -> DataFrame:
    """Compute rows per second and the exact median and 95th percentile step duration, per table and month.

    Percentiles use the nearest-rank method because Spark's exact percentile would hold a whole group in memory.
    """
    group_cols = ["table_name", "month_start"]
    durations_df = get_successful_step_durations(steps_df).filter(
        F.col("read_count").isNotNull()
    )
    durations_df = durations_df.withColumn(
        "month_start", F.trunc(F.col("start_time").cast("date"), "month")
    )
    order_cols = ["microseconds", "step_execution_id"]
    ranked_df = with_position(
        durations_df.select(*group_cols, *order_cols, "read_count"),
        "rank",
        order_cols,
        group_cols,
        total_as="step_count",
    )
    seconds = F.col("microseconds") / 1e6

    def percentile(percent: int) -> Column:
        return F.max(
            F.when(
                F.col("rank") == F.ceil(F.col("step_count") * percent / 100), seconds
            )
        )

    return ranked_df.groupBy(*group_cols, "step_count").agg(
        F.sum("read_count").alias("rows_read"),
        (F.sum("read_count") / F.sum(seconds)).alias("rows_per_second"),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
    )


def find_failure_streaks(steps_df: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures of a step name, with the success that ended it, if any.

    Uses gaps and islands: steps with the same number of preceding successes form one streak and its recovery.
    """
    order_cols = ["start_time", "step_execution_id"]
    finished_df = steps_df.filter(F.col("status").isin("FAILED", "COMPLETED"))
    finished_df = finished_df.select(
        "step_name",
        *order_cols,
        "end_time",
        _has_status("COMPLETED").cast("int").alias("success"),
    )
    cumulative_df = with_running_total(
        finished_df, "successes", F.col("success"), order_cols, ["step_name"]
    )

    is_failed = F.col("success") == 0
    streaks_df = cumulative_df.groupBy(
        "step_name", F.col("successes") - F.col("success")
    ).agg(
        F.min(F.when(is_failed, F.struct(*order_cols))).alias("first"),
        F.count_if(is_failed).alias("failures"),
        F.max(F.when(~is_failed, F.col("step_execution_id"))).alias(
            "recovered_step_id"
        ),
        F.max(F.when(~is_failed, F.col("end_time"))).alias("recovered_at"),
    )
    return streaks_df.filter(F.col("failures") > 0).select(
        F.col("first.step_execution_id").alias("first_step_id"),
        "step_name",
        F.col("first.start_time").alias("failed_since"),
        "failures",
        "recovered_step_id",
        "recovered_at",
        (_microseconds_between("first.start_time", "recovered_at") / 1e6).alias(
            "seconds_to_recover"
        ),
    )


def find_overlapping_steps(steps_df: DataFrame) -> DataFrame:
    """Return encryption steps that started while others, counted in ``busy_steps``, were running on the same table.

    Uses a sweep line to avoid a self-join: a start adds 1, an end subtracts 1, and a probe event per step
    reads the running total after all starts and ends at that step's start time.
    """

    def build_event(time_col: str, is_probe: bool, delta: int) -> Column:
        return F.struct(
            F.col(time_col).alias("at"),
            F.lit(is_probe).alias("is_reading"),
            F.lit(delta).alias("change"),
        )

    has_duration = (F.col("end_time") > F.col("start_time")).eqNullSafe(True)
    probe = build_event("start_time", True, 0)
    step_events = F.when(
        has_duration,
        F.array(
            build_event("start_time", False, 1),
            build_event("end_time", False, -1),
            probe,
        ),
    )
    events_df = get_encryption_steps(steps_df).select(
        "step_name",
        "step_execution_id",
        has_duration.cast("int").alias("own"),
        F.inline(step_events.otherwise(F.array(probe))),
    )
    order_cols = ["at", "is_reading", "step_execution_id"]
    concurrency_df = with_running_total(
        events_df, "busy", F.col("change"), order_cols, ["step_name"]
    )

    overlap_count = F.col("busy") - F.col("own")
    return concurrency_df.filter(F.col("is_reading") & (overlap_count > 0)).select(
        "step_execution_id",
        "step_name",
        F.col("at").alias("start_time"),
        overlap_count.alias("busy_steps"),
    )


def _has_status(status: str) -> Column:
    return F.col("status") == status


def _microseconds_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds between two ``timestamp_ntz`` columns, independent of the session time zone."""
    return ((F.col(end_col) - F.col(start_col)).cast("decimal(20,6)") * 1_000_000).cast(
        "bigint"
    )
