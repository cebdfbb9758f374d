"""Hourly counts of incoming changes and of those that still contain unprotected values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.functions.cells import is_pending
from colshield.functions.columns import column, count_true
from colshield.session import default_setting
from colshield.sources.storage import create_small_dataframe
from colshield.sources.table import Table
from colshield.streaming.arrivals import run_batches

COUNTS_SCHEMA = "window_start timestamp_ntz, change_count bigint, exposed_changes bigint, pending_cells bigint"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def count_exposed_changes(
    stream: DataFrame,
    targets: Sequence[str],
    change_id: str,
    times: Sequence[str],
    table: Table,
    checkpoint: str,
) -> DataFrame:
    """Update the hourly counts in ``table`` and return them.

    Each change is counted once, in the hour of its first non-null ``times`` column, no matter how late it
    arrives. The table's commit record stores the last processed batch ID, so replaying a batch is idempotent.
    """
    changes_df = stream.select(
        change_id,
        F.coalesce(*times).alias("changed_at"),
        count_true(is_pending(column(target)) for target in targets).alias("pending"),
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.counts().get("batch_id", -1):
            # Force evaluation: Spark commits a micro-batch's state only when its rows are consumed.
            batch_df.count()
            return
        counts_df = batch_df.select(
            F.window("changed_at", "1 hour")["start"].alias("window_start"),
            F.lit(1).alias("change_count"),
            (F.col("pending") > 0).cast("int").alias("exposed_changes"),
            F.col("pending").alias("pending_cells"),
        )
        if table.exists():
            counts_df = counts_df.unionByName(table.read())
        totals_df = counts_df.groupBy("window_start").agg(
            *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
        )
        table.publish(totals_df, counts={"batch_id": F.lit(batch_id)})

    with default_setting(stream.sparkSession, _STATE_STORE, _ON_DISK):
        run_batches(deduplicate_stream(changes_df), update_counts, checkpoint)
    return (
        table.read()
        if table.exists()
        else create_small_dataframe(table.spark, [], COUNTS_SCHEMA)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires the update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily repeated row
    does not skew one task. State is kept indefinitely because a duplicate can arrive at any time.
    In a streaming query, ``current_timestamp`` is the micro-batch timestamp, which is unchanged on replay.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")
