"""Reports on the job run history: instances, their executions, and each execution's steps and parameters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colshield.operators.ordering import top, with_position
from colshield.operators.skew import salted_join

NIGHTLY_HOUR = 2


def get_recent_executions(executions: DataFrame, limit: int) -> DataFrame:
    """Return the most recently created executions across all jobs."""
    return top(executions, limit, F.desc("create_time"), F.desc("job_execution_id"))


def get_job_history(
    instances: DataFrame, executions: DataFrame, job_name: str, limit: int
) -> DataFrame:
    """Return a job's latest executions, preceded by its instances that never ran.

    Only ids are ranked. The top ids are collected so that they can be pushed down as a filter on the wide scan.
    """
    id_columns = ["job_instance_id", "job_execution_id"]
    latest_ids = _top_n_per_parent(
        executions.select(*id_columns),
        "job_instance_id",
        limit,
        F.desc("job_execution_id"),
    )
    ranked = top(
        _filter_job_instances(instances, job_name).join(
            latest_ids, "job_instance_id", "left"
        ),
        limit,
        *_newest_first_order()
    )
    top_rows = ranked.toArrow()
    details = executions.filter(
        F.col("job_execution_id").isin(
            top_rows["job_execution_id"].drop_null().to_pylist()
        )
    )
    top_df = executions.sparkSession.createDataFrame(top_rows, ranked.schema)
    return top_df.join(details, id_columns, "left")


def with_parameters(history: DataFrame, parameters: DataFrame, limit: int) -> DataFrame:
    """Expand ``get_job_history`` output to one row per job parameter and return the first ``limit`` rows."""
    param_order = F.asc_nulls_last("parameter_name"), F.asc_nulls_last(
        "parameter_value"
    )
    history = history.drop("list_position").limit(limit)
    job_params = parameters.join(F.broadcast(history), "job_execution_id", "left_semi")
    top_params = job_params.orderBy(F.desc("job_execution_id"), *param_order).limit(
        limit
    )
    return top(
        history.join(F.broadcast(top_params), "job_execution_id", "left"),
        limit,
        *_newest_first_order(),
        *param_order
    )


def get_step_history(executions: DataFrame, steps: DataFrame, limit: int) -> DataFrame:
    """Return the steps of the most recently created executions, each with its execution's status and timestamps."""
    runs = executions.select(
        "job_execution_id",
        F.col("status").alias("job_status"),
        "create_time",
        "start_time",
        "end_time",
    )
    first_steps = _top_n_per_parent(
        steps, "job_execution_id", limit, F.asc("step_execution_id")
    )
    first_steps = first_steps.drop("start_time", "end_time").withColumnRenamed(
        "status", "step_status"
    )
    return top(
        runs.join(first_steps, "job_execution_id"),
        limit,
        F.desc("create_time"),
        F.asc("step_execution_id"),
    )


def get_latest_execution_steps(executions: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the steps of the execution with the highest id, numbered in ``step_no``.

    The id is collected first so that it can be pushed down to the steps scan as a literal filter.
    """
    (latest_id,) = executions.agg(F.max("job_execution_id")).first()
    latest_steps = steps.filter(F.col("job_execution_id") == F.lit(latest_id))
    return with_position(latest_steps, "step_no", ["step_execution_id"]).withColumn(
        "step_no", F.col("step_no").cast("int")
    )


def build_nightly_calendar(
    instances: DataFrame, executions: DataFrame, job_name: str
) -> DataFrame:
    """Summarise a job's history by day: execution counts, a missed nightly run flag and the top failure cause.

    A failure's cause is the first line of its message with the numbers masked, so that the same error
    on different rows is grouped together.
    """
    instance_ids = _filter_job_instances(instances, job_name).select("job_instance_id")
    is_failed = F.col("status") == "FAILED"
    first_line = F.substring_index("exit_message", "\n", 1)
    enriched = executions.select(
        "job_instance_id",
        "job_execution_id",
        F.col("create_time").cast("date").alias("run_date"),
        "status",
        (
            (F.hour("create_time") == NIGHTLY_HOUR) & (F.minute("create_time") == 0)
        ).alias("nightly"),
        F.when(is_failed, F.regexp_replace(first_line, "[0-9]+", "#")).alias("cause"),
    )
    runs = salted_join(
        enriched,
        instance_ids,
        ["job_instance_id"],
        spread_by=["job_execution_id"],
        how="inner",
    )

    count_exprs = {
        "executions": F.count("*"),
        "completed": F.count_if(F.col("status") == "COMPLETED"),
        "failed": F.count_if(is_failed),
        "nightly": F.count_if("nightly"),
    }
    by_cause = runs.groupBy("run_date", "cause").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    cause_order = F.when(
        F.col("cause").isNotNull(), F.struct(-F.col("failed"), "cause")
    )
    by_day = by_cause.groupBy("run_date").agg(
        *[F.sum(name).alias(name) for name in count_exprs],
        F.min_by("cause", cause_order).alias("top_cause")
    )

    date_range = by_day.agg(
        F.sequence(F.min("run_date"), F.max("run_date")).alias("days")
    )
    date_spine = date_range.select(F.explode("days").alias("run_date"))
    calendar = date_spine.join(by_day, "run_date", "left").fillna(0, list(count_exprs))
    nightly_missed = (F.col("nightly") == 0).alias("nightly_missed")
    return calendar.select(
        "run_date", "executions", "completed", "failed", nightly_missed, "top_cause"
    )


def exclude_job(
    instances: DataFrame,
    executions: DataFrame,
    steps: DataFrame,
    parameters: DataFrame,
    job_name: str,
) -> list[DataFrame]:
    """Return the four tables without a job's instances and their dependent rows. Existing orphan rows are kept."""

    def filter_by_parent(
        df: DataFrame, parents: DataFrame, join_key: str, how: str
    ) -> DataFrame:
        # Include the input partition id in the salt so that even exact duplicate rows are spread out.
        with_split = df.withColumn("_split", F.spark_partition_id())
        joined = salted_join(
            with_split,
            parents.select(join_key),
            [join_key],
            spread_by=with_split.columns,
            how=how,
            sample_of=df,
        )
        return joined.select(*df.columns)

    job_instances = _filter_job_instances(instances, job_name)
    execution_keys = executions.select("job_execution_id", "job_instance_id")
    job_executions = filter_by_parent(
        execution_keys, job_instances, "job_instance_id", "left_semi"
    )
    return [
        instances.filter(~F.col("job_name").eqNullSafe(job_name)),
        filter_by_parent(executions, job_instances, "job_instance_id", "left_anti"),
        filter_by_parent(steps, job_executions, "job_execution_id", "left_anti"),
        filter_by_parent(parameters, job_executions, "job_execution_id", "left_anti"),
    ]


def _filter_job_instances(instances: DataFrame, job_name: str) -> DataFrame:
    return instances.filter(F.col("job_name") == job_name)


def _newest_first_order() -> tuple[Column, Column]:
    return F.desc_nulls_first("job_execution_id"), F.desc("job_instance_id")


def _top_n_per_parent(
    df: DataFrame, parent_key: str, limit: int, order_by: Column
) -> DataFrame:
    """Return the first ``limit`` rows per parent. No other rows can appear in a report with that limit and order.

    Spark also applies the limit before the shuffle, so a parent with many rows does not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(parent_key).orderBy(order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= limit).drop("_rank")
