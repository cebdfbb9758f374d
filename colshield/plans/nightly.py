"""Nightly incremental processing of a change feed.

Each run covers the changes logged in the 24 hours before it starts. Any number of missed runs is backfilled
in one pass, with the same result as running them in sequence. Progress is tracked per file rather than by
watermark, so late data causes its run date to be reprocessed and a wrong timestamp cannot cause data to be skipped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.ciphers import Cipher
from colshield.operators.history import NIGHTLY_HOUR
from colshield.operators.layout import union_all
from colshield.operators.protect import encrypt, step_counts
from colshield.sources.storage import materialize
from colshield.sources.table import PartitionedTable, Table
from colshield.sources.warehouse import Warehouse

_FILE_IDENTITY_COLUMNS = ["file_path", "file_size", "file_modification_time"]


@dataclass(frozen=True)
class NightlyRuns:
    """Nightly encryption runs for one change feed. Rows are deduplicated on ``change_id``."""

    warehouse: Warehouse
    feed: str
    targets: Sequence[str]
    cipher: Cipher
    change_id: str = "change_id"
    logged_at: str = "captured_at"

    @property
    def output(self) -> PartitionedTable:
        """The encrypted output table, partitioned by ``run_date``."""
        return PartitionedTable(self.warehouse.work / f"{self.feed}_nightly")

    @property
    def counts(self) -> Table:
        """The table of counts for each run date that had rows."""
        return self.warehouse.table(f"{self.feed}_nightly_counts")

    @property
    def arrivals(self) -> Table:
        """The checkpoint table, with one row per feed file and run date, flagged ``done`` once processed."""
        return self.warehouse.table(f"{self.feed}_nightly_files")

    def catch_up(self, end_date: date | None = None) -> DataFrame:
        """Process every run date up to ``end_date`` with unprocessed rows, and return the counts for all runs so far.

        Only new files and files that share a run date with them are read. Files are marked done only after
        the output and counts are published, so an interrupted run is safe to retry.
        """
        arrivals_df = materialize(self._with_new_arrivals())
        is_due = F.col("run_date") <= end_date if end_date else F.lit(True)
        run_dates = _collect_distinct(
            arrivals_df.filter(is_due & ~F.col("done")), "run_date"
        )
        if not run_dates and self.counts.exists():
            return self.counts.read()

        file_paths = _collect_distinct(
            arrivals_df.filter(F.col("run_date").isin(run_dates)), "file_path"
        )
        changes_df = self._read_files(file_paths).filter(
            self._run_date().isin(run_dates)
        )
        counts_df = self._publish(changes_df)
        self.arrivals.publish(arrivals_df.withColumn("done", F.col("done") | is_due))
        return counts_df

    def run(self, start_date: date, end_date: date) -> DataFrame:
        """Process or reprocess ``start_date`` through ``end_date``, and return the counts for all runs so far.

        Output for other run dates is preserved. The date bounds are pushed down to the feed scan.
        """
        logged_at = F.col(self.logged_at)
        in_range = (
            logged_at >= _run_start_timestamp(start_date - timedelta(days=1))
        ) & (logged_at < _run_start_timestamp(end_date))
        return self._publish(self.warehouse.read(self.feed).filter(in_range))

    def _run_date(self) -> Column:
        return (F.col(self.logged_at) + timedelta(hours=24 - NIGHTLY_HOUR)).cast("date")

    def _read_files(self, paths: Sequence[str]) -> DataFrame:
        return self.warehouse.table(self.feed).read(
            files=F.col("_metadata.file_path").isin(paths)
        )

    def _with_new_arrivals(self) -> DataFrame:
        """Return the recorded arrivals plus one row per run date of each new or modified file."""
        if self.warehouse.table(self.feed).has_manifest():
            raise ValueError(
                f"{self.feed} is stored by key, and is no longer a folder in which files arrive"
            )
        reader = self.warehouse.spark.read
        feed_path = self.warehouse.table(self.feed).location().path
        recorded_dfs = [self.arrivals.read()] if self.arrivals.exists() else []
        identity_cols = [f"_metadata.{name}" for name in _FILE_IDENTITY_COLUMNS]
        changes_df = reader.parquet(feed_path)
        if recorded_dfs:
            files_df = reader.load(feed_path, "binaryFile").select(*identity_cols)
            new_paths = _collect_distinct(
                files_df.join(recorded_dfs[0], _FILE_IDENTITY_COLUMNS, "left_anti"),
                "file_path",
            )
            changes_df = changes_df.filter(F.col("_metadata.file_path").isin(new_paths))
        new_arrivals_df = changes_df.select(
            *identity_cols,
            self._run_date().alias("run_date"),
            F.lit(False).alias("done"),
        )
        return union_all([new_arrivals_df.distinct(), *recorded_dfs])

    def _publish(self, changes_df: DataFrame) -> DataFrame:
        encrypted_df = encrypt(
            changes_df.dropDuplicates([self.change_id]), self.targets, self.cipher
        )
        version = self.output.publish(
            encrypted_df.withColumn("run_date", self._run_date()),
            notes=["cells_encrypted"],
            partition_by=["run_date"],
            shuffled=True,
        )

        counts_df = version.rows.groupBy("run_date").agg(
            *[expr.alias(name) for name, expr in step_counts().items()]
        )
        if self.counts.exists():
            counts_df = counts_df.unionByName(
                self.counts.read().join(counts_df, "run_date", "left_anti")
            )
        return self.counts.publish(counts_df).rows


def _collect_distinct(df: DataFrame, col_name: str) -> list:
    """Collect distinct run dates or file paths to the driver, where Spark already lists every file of a scan."""
    return [value for (value,) in df.select(col_name).distinct().collect()]


def _run_start_timestamp(run_date: date) -> Column:
    return F.lit(datetime.combine(run_date, time(NIGHTLY_HOUR)).isoformat()).cast(
        "timestamp_ntz"
    )
