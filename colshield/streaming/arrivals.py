"""Helpers for reading file streams and running queries with the available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from colshield.sources.storage import Location

BYTES_PER_BATCH = 256 * 2**30

# By default Spark ignores files more than a week older than the newest one, which would skip backfilled files.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    source: Location, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files at ``source``, a directory or a single file, with an explicit schema.

    A backlog is processed in micro-batches of about ``bytes_per_batch``, each of which is
    checkpointed. A batch always includes at least one file, and files are never skipped because of their age.
    """
    # The file source requires a literal path to be a directory, but a glob pattern can match a single file.
    path = f"{source.path[:-1]}[{source.path[-1]}]" if source.is_file() else source.path
    reader = source.spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(path)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from ``checkpoint``, process all available data, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID. The last batch is replayed after a crash."""
    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), checkpoint
    )
