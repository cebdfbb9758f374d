"""A streaming status board with each table's latest step and its failures since the last success.

Step records arrive out of order, and a late success resolves only the failures that precede it. Open
failures are therefore stored in a separate table alongside the board. Each micro-batch is merged into both
using aggregations and joins, because per-key state would send all steps of a hot table to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.operators.skew import salted_join
from colshield.operators.steps import get_encryption_steps
from colshield.sources.storage import create_small_dataframe
from colshield.sources.table import Table
from colshield.streaming.arrivals import run_batches

BOARD_SCHEMA = (
    "table_name string, step_count bigint, rows_written bigint, last_step_id bigint, last_status string, "
    "last_success_id bigint, open_failures bigint"
)

_NOTES = ["last_step", "last_success"]


def run_board_stream(
    stream: DataFrame, board: Table, open_failures: Table, checkpoint: str
) -> DataFrame:
    """Update ``board`` with all available step records and return its contents."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        steps_df = get_encryption_steps(batch_df).select(
            "table_name",
            F.struct("start_time", "step_execution_id", "status").alias("step"),
            "write_count",
        )
        steps_df.persist()
        try:
            merge_board_batch(steps_df, batch_id, board, open_failures)
        finally:
            steps_df.unpersist()

    run_batches(stream, process_batch, checkpoint)
    return (
        board.read()
        if board.exists()
        else create_small_dataframe(board.spark, [], BOARD_SCHEMA)
    )


def merge_board_batch(
    steps_df: DataFrame, batch_id: int, board: Table, open_failures: Table
) -> None:
    """Merge one micro-batch into both tables exactly once.

    The board's commit record stores the batch ID and is written last. Open failures are deduplicated,
    so replaying the merge after a crash between the two writes is idempotent.
    """
    if batch_id <= board.counts().get("batch_id", -1):
        return

    step = F.col("step")
    summaries_df = steps_df.select(
        "table_name",
        F.lit(1).alias("step_count"),
        F.coalesce("write_count", F.lit(0)).alias("rows_written"),
        step.alias("last_step"),
        F.when(step["status"] == "COMPLETED", step).alias("last_success"),
    )
    failures_df = steps_df.filter(step["status"] == "FAILED").select(
        "table_name", "step"
    )
    if board.exists():
        summaries_df = summaries_df.unionByName(
            board.read(notes=True).select(*summaries_df.columns)
        )
        failures_df = failures_df.unionByName(open_failures.read())

    totals_df = summaries_df.groupBy("table_name").agg(
        *[F.sum(name).alias(name) for name in ("step_count", "rows_written")],
        *[F.max(name).alias(name) for name in _NOTES],
    )
    joined_df = salted_join(
        failures_df,
        totals_df.select("table_name", "last_success"),
        ["table_name"],
        spread_by=["step"],
    )
    unresolved_df = joined_df.filter(
        F.col("last_success").isNull() | (step > F.col("last_success"))
    )
    unresolved_df = open_failures.publish(
        unresolved_df.select("table_name", "step").distinct()
    ).rows

    board_df = totals_df.join(
        unresolved_df.groupBy("table_name").count(), "table_name", "left"
    ).select(
        "table_name",
        "step_count",
        "rows_written",
        F.col("last_step.step_execution_id").alias("last_step_id"),
        F.col("last_step.status").alias("last_status"),
        F.col("last_success.step_execution_id").alias("last_success_id"),
        F.coalesce("count", F.lit(0)).alias("open_failures"),
        *_NOTES,
    )
    board.publish(board_df, counts={"batch_id": F.lit(batch_id)}, notes=_NOTES)
