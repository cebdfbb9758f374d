"""Copy-on-write updates that replace only the changed files of a stored table.

A job prunes files by their key bounds, then scans just the columns needed to detect changes. Only files with a changed
row are read in full and rewritten. The new version shares all other files with the previous version.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.columns import column
from colshield.operators.keys import KeyRanges
from colshield.operators.layout import repartition_for_parallelism
from colshield.operators.row_set import RowBitmap
from colshield.plans.table import get_non_target_partition_columns
from colshield.sources.manifest import FILE_COLUMN, GROUP, ROW_COLUMN
from colshield.sources.storage import materialize_on_driver
from colshield.sources.table import (
    PreCommitHook,
    Table,
    Version,
    expose_metadata_columns,
)
from colshield.spec import TableSpec

# Name of the counter that numbers consecutive key-range migrations. Other rewrites carry it forward.
RUN_NO = "run_no"

# Number of rows sampled from an average-sized file to detect cheaply that it needs rewriting.
SAMPLED_ROWS_PER_FILE = 500

# Actions a run can take on a file, in ascending order of precedence.
_ACTIONS = ("UNREAD", "REUSED", "REWRITTEN")
_TOTAL = "_total_"


class FileSelection:
    """The files of a table, or of one ``part``, that overlap the given key ranges (all files if ranges are omitted).

    ``rows`` holds the rows of those files, with annotations from earlier runs. If there are too many ranges to search,
    they are sort-merged once with just the key columns. Later scans look up the matching rows in a bitmap.
    """

    def __init__(
        self,
        table: Table,
        spec: TableSpec,
        ranges: DataFrame | None = None,
        part: int | None = None,
    ):
        self.table = table
        self.spec = spec
        self.files = table.manifest(spec.keys)
        if ranges is None:
            self._ranges, flagged_df = None, self.files.entries.withColumn(
                "_overlaps", F.lit(True)
            )
        else:
            self._ranges = KeyRanges(
                ranges, table.blank().select(*map(column, spec.keys)).schema
            )
            flagged_df = self._ranges.flag_overlaps(self.files.entries, "_overlaps")
        if part is not None:
            flagged_df = flagged_df.withColumn(
                "_overlaps", F.col("_overlaps") & (F.col("part_no") == part)
            )
        self._entries = materialize_on_driver(flagged_df)
        self._swept = self._ranges is not None and not self._ranges.searchable
        self.rows = self._read(self._entries.filter("_overlaps"))
        self._members = self._sweep() if self._swept else None

    def flag_inside(self, rows: DataFrame, name: str) -> DataFrame:
        """Flag the rows whose key is within the ranges. ``rows`` must come from this selection or its rewrite."""
        if self._members:
            return self._members.flag(rows, name).drop(ROW_COLUMN)
        return (
            self._ranges.flag_rows(rows, name)
            if self._ranges
            else rows.withColumn(name, F.lit(True))
        )

    def decide(
        self,
        evaluated_df: DataFrame,
        written: Column,
        notes_changed: Column,
        counts: Mapping[str, Column],
        costly: bool,
    ) -> "Rewrite":
        """Plan, in a single scan, a rewrite of the files with a row matching ``written`` or ``notes_changed``.

        ``evaluated_df`` is ``rows`` plus the columns needed by these predicates and ``counts``. The counts must be
        additive across files. If the change is ``costly``, a scan of few files is repartitioned to use all cores.
        """
        return self._rewrite(
            _by_file(evaluated_df, written, notes_changed, counts), costly
        )

    def decide_sparingly(
        self,
        evaluate: Callable[[DataFrame], DataFrame],
        written: Column,
        counts: Mapping[str, Column],
        tallies: Sequence[str],
    ) -> "Rewrite":
        """Plan the same rewrite as ``decide`` by sampling first, for when ``evaluate`` costs about as much as the change.

        One changed row in the sample proves that its file needs rewriting, so only the other files are fully evaluated.
        Counts for rewritten files come from the ``tallies`` stored with them: the columns the predicate and counts need.
        """

        def compute_file_stats(evaluated_df: DataFrame) -> DataFrame:
            return _by_file(evaluated_df, written, F.lit(False), counts)

        candidate_files_df = self._entries.filter("_overlaps").withColumn(
            GROUP, F.xxhash64("home", "file")
        )
        sample_fraction = min(
            1.0,
            SAMPLED_ROWS_PER_FILE
            / (candidate_files_df.agg(F.avg("row_count")).first()[0] or 1),
        )
        changed_files_df = materialize_on_driver(
            compute_file_stats(
                evaluate(self.rows.sample(sample_fraction, seed=0))
            ).filter("_changes")
        )
        remaining_df = self._read(
            candidate_files_df.join(changed_files_df, GROUP, "left_anti")
        )
        file_stats_df = (
            changed_files_df.unionByName(
                compute_file_stats(evaluate(repartition_for_parallelism(remaining_df)))
            )
            if remaining_df.inputFiles()
            else changed_files_df
        )
        return replace(
            self._rewrite(file_stats_df, costly=True),
            tallies=tallies,
            recount=compute_file_stats,
        )

    def _rewrite(self, file_stats_df: DataFrame, costly: bool) -> "Rewrite":
        action = (
            F.when(F.col("_changes"), "REWRITTEN")
            .when(F.col("_overlaps"), "REUSED")
            .otherwise("UNREAD")
        )
        file_actions_df = self._entries.withColumn(
            GROUP, F.xxhash64("home", "file")
        ).join(file_stats_df, GROUP, "left")
        file_actions_df = materialize_on_driver(
            file_actions_df.withColumn("action", action)
        )

        source_df = self._read(file_actions_df.filter("action = 'REWRITTEN'"))
        rows = repartition_for_parallelism(source_df) if costly else source_df
        shuffled = rows is not source_df or bool(
            self._members and not self._members.is_broadcast
        )
        return Rewrite(self, file_actions_df, source_df, rows, shuffled)

    def _read(self, entries: DataFrame) -> DataFrame:
        return with_file_group(self.files.only(entries).scan(numbered=self._swept))

    def _sweep(self) -> RowBitmap:
        flagged_df = self._ranges.flag_rows(
            self.rows.select(*map(column, self.spec.keys), GROUP, ROW_COLUMN), "_inside"
        )
        return RowBitmap(flagged_df.filter("_inside"), GROUP, ROW_COLUMN)


@dataclass(frozen=True)
class Rewrite:
    """The files a job will replace. ``source`` scans them, and ``rows`` is the same data, ready to transform.

    If ``recount`` is set, it recomputes the counts for these files from the ``tallies`` of the written rows.
    """

    selection: FileSelection
    decided: DataFrame
    source: DataFrame
    rows: DataFrame
    shuffled: bool
    tallies: Sequence[str] = ()
    recount: Callable[[DataFrame], DataFrame] | None = None

    def publish(
        self,
        updated_df: DataFrame,
        *,
        omit: Sequence[str] = (),
        notes: Sequence[str] = (),
        constants: Mapping[str, int] | None = None,
        before_commit: PreCommitHook | None = None,
    ) -> Version:
        """Atomically replace the files with ``updated_df``, preserving existing annotations."""
        table = self.selection.table
        spec = self.selection.spec
        replaced_files_df, retained_files_df = (
            self.decided.filter(f"action {op} 'REWRITTEN'") for op in ("=", "<>")
        )
        inherited_counts = {
            name: count for name, count in table.counts().items() if name == RUN_NO
        }

        def validate_and_record_stats(written: Version) -> None:
            files = self.decided
            if self.recount:
                recounted_df = replaced_files_df.select(
                    GROUP, "part_no", "action"
                ).join(self.recount(written.rows), GROUP)
                files = materialize_on_driver(
                    recounted_df.unionByName(
                        retained_files_df.select(recounted_df.columns)
                    )
                )
            written.counts.update({**_collect_totals(files), **(constants or {})})
            if before_commit:
                before_commit(written)
            _aggregate_by_part(files).write.parquet(_record_path(table, written.number))

        return table.publish_files(
            updated_df,
            spec.keys,
            replaced_files_df.select(GROUP, "part_no"),
            retained_files_df.select(
                *map(column, self.selection.files.entries.columns)
            ),
            counts=inherited_counts,
            notes=list({*table.notes(), *notes}),
            tallies=self.tallies,
            omit=omit,
            partition_by=get_non_target_partition_columns(table, spec),
            shuffled=self.shuffled,
            before_commit=validate_and_record_stats,
        )


def read_run_record(table: Table, number: int) -> DataFrame:
    """Read the per-part ``action``, ``read_count`` and ``write_count`` of the rewrite that published a version.

    A part is ``REWRITTEN``, ``REUSED`` (read but unchanged) or ``UNREAD``. A part with several files reports the
    highest-precedence action among them.
    """
    return table.spark.read.parquet(_record_path(table, number))


def with_file_group(scan_df: DataFrame) -> DataFrame:
    """Add a per-file ``GROUP`` column to a manifest scan and expose its annotation columns."""
    return expose_metadata_columns(
        scan_df.withColumn(
            GROUP, F.xxhash64(f"{FILE_COLUMN}.home", f"{FILE_COLUMN}.file")
        ).drop(FILE_COLUMN)
    )


def _record_path(table: Table, number: int) -> str:
    return f"{table.location(number).path}.record"


def _by_file(
    evaluated_df: DataFrame,
    written: Column,
    notes_changed: Column,
    counts: Mapping[str, Column],
) -> DataFrame:
    return evaluated_df.groupBy(GROUP).agg(
        F.bool_or(written | notes_changed).alias("_changes"),
        F.count("*").alias("read_count"),
        F.count_if(written).alias("write_count"),
        *[value.alias(_TOTAL + name) for name, value in counts.items()],
    )


def _collect_totals(files: DataFrame) -> dict[str, int]:
    metric_names = [
        name.removeprefix(_TOTAL) for name in files.columns if name.startswith(_TOTAL)
    ]
    return (
        files.agg(
            *[
                F.coalesce(F.sum(_TOTAL + name), F.lit(0)).alias(name)
                for name in metric_names
            ]
        )
        .first()
        .asDict()
    )


def _aggregate_by_part(files: DataFrame) -> DataFrame:
    part_action = F.max_by(
        "action", F.array_position(F.lit(list(_ACTIONS)), F.col("action"))
    ).alias("action")
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("read_count", "write_count")
    ]
    return files.coalesce(1).groupBy("part_no").agg(part_action, *counts)
