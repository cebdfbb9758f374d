"""Migrate a subset of a stored table, at a cost proportional to that subset.

A run prunes files whose key bounds do not overlap its ranges, and scans the rest for just the columns that determine
whether a row changes. Only files with changed rows are read in full and rewritten; the new version shares the others
with the previous one. If the table is sorted by key, a migration split into many runs therefore writes it about once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.columns import (
    any_of,
    column,
    count_true,
    require_new_columns,
    resolve_columns,
)
from colshield.operators import protect
from colshield.operators.keys import with_part_number
from colshield.operators.undo import undone_by_name
from colshield.plans.rewrite import RUN_NO, FileSelection, with_file_group
from colshield.plans.table import ProtectionConfig, verify_if_enabled
from colshield.sources.manifest import GROUP, key_bound_column_names
from colshield.sources.table import Table, Version
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec


def lay_out(table: Table, keys: Sequence[str], num_parts: int) -> Version:
    """Publish a table range-partitioned by key into ``num_parts`` parts of equal row count, shuffling the rows once.

    This also compacts a table that partial runs have fragmented across many directories.
    """
    df = table.read()
    keys = resolve_columns(keys, df.columns)
    return table.publish_files(
        with_part_number(df, GROUP, keys, num_parts).repartition(GROUP), keys
    )


def migrate_ranges(
    warehouse: Warehouse,
    spec: TableSpec,
    protection: ProtectionConfig,
    ranges: DataFrame,
    condition: Column | None = None,
) -> Version:
    """Like ``migrate``, but only for rows within ``ranges`` that satisfy ``condition``.

    ``ranges`` has the format returned by ``find_pending_ranges`` and ``split_into_equal_ranges``. The counts cover the
    files that were read. Consecutive range runs are numbered in the ``run_no`` count, and the ``written_in_run``
    metadata column records which run wrote each row.
    """
    table = warehouse.table(spec.name)
    run = PartialRun(table, spec, protection, ranges)
    run_no = table.counts().get(RUN_NO, 0) + 1
    written_in_run = F.when(F.col("cells_encrypted") > 0, run_no).otherwise(
        run.note("written_in_run", "int")
    )
    is_selected = run.inside if condition is None else run.inside & condition
    return run.publish(
        is_selected,
        {"written_in_run": written_in_run},
        protect.step_counts(),
        run_no=run_no,
    )


class PartialRun:
    """A migration run over the files of a table, or of one part (``part_no``), that overlap the given key ranges.

    Any configured guard validates all cells in those files.
    """

    def __init__(
        self,
        table: Table,
        spec: TableSpec,
        protection: ProtectionConfig,
        ranges: DataFrame,
        part_no: int | None = None,
    ):
        self._table = table
        self._protection = protection
        self._blank = table.blank()
        self.spec = protect.resolve_spec(self._blank, spec)
        self._selection = FileSelection(table, self.spec, ranges, part_no)
        self._findings = protection.judge(self._selection.rows, self.spec)
        self.inside = F.col("_inside")

    def rows_inside(self) -> DataFrame:
        """Return the rows within the key ranges, as they were before the run."""
        return self._selection.flag_inside(self._selection.rows, "_inside").filter(
            self.inside
        )

    def note(self, name: str, data_type: str) -> Column:
        """Return the metadata column ``name`` written by earlier runs, or null if absent, cast to ``data_type``."""
        require_new_columns(self._blank, name)
        return (column(name) if name in self._table.notes() else F.lit(None)).cast(
            data_type
        )

    def publish(
        self,
        is_selected: Column,
        notes: Mapping[str, Column],
        counts: Mapping[str, Column],
        **constants: int,
    ) -> Version:
        """Encrypt pending targets in rows matching ``is_selected``, and rewrite files whose cells or ``notes`` change.

        ``notes`` (per-row metadata columns) and ``counts`` may reference ``cells_encrypted``. The counts must be
        additive across files, and are recorded together with ``constants``.
        """
        flagged_df = self._judged(self._selection.rows, is_selected)
        previous_notes = {
            name: column(name) for name in notes if name in flagged_df.columns
        }
        notes_changed = any_of(
            ~expr.eqNullSafe(previous_notes.get(name)) for name, expr in notes.items()
        )
        protection, spec = self._protection, self.spec
        cells_changed = F.col("cells_encrypted") > 0
        rewrite = self._selection.decide(
            flagged_df,
            cells_changed,
            notes_changed,
            counts,
            protection.cipher.is_costly,
        )

        annotated_df = (
            self._judged(rewrite.rows, is_selected)
            .withColumns({**notes, **self._undo_notes()})
            .drop("cells_encrypted")
        )
        return rewrite.publish(
            protection.encrypt_where(annotated_df, spec.targets, F.col("_chosen")),
            omit=["_inside", "_chosen", "cells_encrypted"],
            notes=list(notes),
            constants=self._findings | constants,
            before_commit=lambda version: verify_if_enabled(
                rewrite.source, version.rows, spec, protection
            ),
        )

    def _judged(self, df: DataFrame, is_selected: Column) -> DataFrame:
        """Add the ``_chosen`` flag and the expected ``cells_encrypted`` count, without encrypting anything."""
        pending_count = count_true(
            self._protection.is_pending(column(target)) for target in self.spec.targets
        )
        flagged_df = self._selection.flag_inside(df, "_inside").withColumn(
            "_chosen", is_selected
        )
        return flagged_df.withColumn(
            "cells_encrypted", F.when(F.col("_chosen"), pending_count).otherwise(0)
        )

    def _undo_notes(self) -> dict[str, Column]:
        """Return updates that clear the rollback metadata of re-encrypted cells, so the next rollback won't skip them."""
        note_cols = self._table.notes()
        return {
            undo_col: F.when(
                F.col("_chosen") & self._protection.is_pending(column(target)), None
            ).otherwise(column(undo_col))
            for target in self.spec.targets
            if (undo_col := undone_by_name(target)) in note_cols
        }


def compute_part_stats(table: Table, version_no: int, spec: TableSpec) -> DataFrame:
    """Return the key bounds, ``row_count`` and stored target length (``total_chars``) for each part of a version."""
    manifest = table.manifest(spec.keys, version_no)
    char_count = sum(
        F.coalesce(F.length(column(target)), F.lit(0)).cast("bigint")
        for target in spec.targets
    )
    file_stats_df = (
        with_file_group(manifest.scan())
        .groupBy(GROUP)
        .agg(F.sum(char_count).alias("total_chars"))
    )
    lower_cols = key_bound_column_names(spec.keys)[: len(spec.keys)]
    upper_cols = key_bound_column_names(spec.keys)[len(spec.keys) :]
    return (
        manifest.entries.join(file_stats_df, F.xxhash64("home", "file") == F.col(GROUP))
        .groupBy("part_no")
        .agg(
            *[
                F.min(F.struct(*map(column, lower_cols)))[name].alias(name)
                for name in lower_cols
            ],
            *[
                F.max(F.struct(*map(column, upper_cols)))[name].alias(name)
                for name in upper_cols
            ],
            *[F.sum(name).alias(name) for name in ("row_count", "total_chars")],
        )
    )
