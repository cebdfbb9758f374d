"""Quarantine rows whose ciphertext would exceed a column's width, and reprocess them later.

A quarantined row is left unchanged, in plaintext. The quarantine table records the key, column and required width of
each overflowing cell, but never its value. Rows are annotated with ``outcome`` and ``overflow_columns``. Quarantined
rows are scattered across a table, so they are stored in separate files and reprocessing rewrites only those files.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.columns import (
    any_null,
    column,
    names_where,
    require_new_columns,
)
from colshield.operators.layout import unpivot_columns
from colshield.plans.partial import PartialRun
from colshield.plans.table import (
    ProtectionConfig,
    read_validated_table,
    get_non_target_partition_columns,
    repartition_for_cipher,
    verify_if_enabled,
)
from colshield.sources.manifest import GROUP
from colshield.sources.table import Version
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec

Widths = Mapping[str, int | None]

_ANNOTATION_COLUMNS = ("outcome", "overflow_columns")
_OUTCOMES = ("WRITTEN", "FILTERED", "QUARANTINED")
_MIGRATED_PART, _QUARANTINED_PART = 1, 2


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that lists the rows that could not be migrated."""
    return f"{table}_quarantine"


def migrate_what_fits(
    warehouse: Warehouse, spec: TableSpec, protection: ProtectionConfig, widths: Widths
) -> Version:
    """Migrate a table, marking each row as ``WRITTEN``, ``FILTERED`` or ``QUARANTINED``.

    The quarantine table is published first, so no plaintext row is ever left untracked.
    """
    table = warehouse.table(spec.name)
    source_df, spec, guard_counts = read_validated_table(
        table, spec, protection, check_key=False
    )
    require_new_columns(source_df, *_ANNOTATION_COLUMNS)

    def verify_and_publish_quarantine(staged: Version) -> None:
        verify_if_enabled(source_df, staged.rows, spec, protection)
        quarantined_df = staged.rows.filter(F.col("outcome") == "QUARANTINED")
        warehouse.table(quarantine_table_name(spec.name)).publish(
            _find_overflowing_cells(quarantined_df, spec, protection, widths)
        )
        outcome_counts_df = staged.rows.agg(
            *[
                F.count_if(F.col("outcome") == outcome).alias(outcome.lower())
                for outcome in _OUTCOMES
            ]
        )
        staged.counts.update(outcome_counts_df.first().asDict() | guard_counts)

    flagged_df = repartition_for_cipher(protection.cipher, source_df).withColumn(
        "overflow_columns", _overflow_column_names(spec, protection, widths)
    )
    fits = F.size("overflow_columns") == 0
    routing_columns = {
        "outcome": _row_outcome(fits, "WRITTEN"),
        GROUP: F.when(fits, _MIGRATED_PART).otherwise(_QUARANTINED_PART),
    }
    return table.publish_files(
        protection.encrypt_where(flagged_df, spec.targets, fits).withColumns(
            routing_columns
        ),
        spec.keys,
        notes=_ANNOTATION_COLUMNS,
        omit=["cells_encrypted"],
        partition_by=get_non_target_partition_columns(table, spec),
        before_commit=verify_and_publish_quarantine,
    )


def reprocess_quarantined(
    warehouse: Warehouse, spec: TableSpec, protection: ProtectionConfig, widths: Widths
) -> Version:
    """Migrate the quarantined rows that fit the new ``widths`` and mark them as ``REPROCESSED``.

    Each quarantined key becomes a single-key range in a partial run. The run reads only the quarantined rows' files or,
    if another job has since moved the rows, the files that overlap their keys. Rows are removed from the quarantine
    table only after the main table is published, so an interrupted run is safe to retry.
    """
    quarantine_table = warehouse.table(quarantine_table_name(spec.name))
    quarantine_df = quarantine_table.read()
    keys_df = (
        quarantine_df.filter(~any_null(spec.keys))
        .select(*map(column, spec.keys))
        .distinct()
    )
    ranges_df = keys_df.select(
        *[
            column(key).alias(f"{bound}_{key}")
            for bound in ("first", "last")
            for key in spec.keys
        ]
    )
    run = PartialRun(
        warehouse.table(spec.name), spec, protection, ranges_df, _QUARANTINED_PART
    )
    if not keys_df.join(run.rows_inside(), list(spec.keys), "left_anti").isEmpty():
        run = PartialRun(warehouse.table(spec.name), spec, protection, ranges_df)

    overflow_columns = _overflow_column_names(run.spec, protection, widths)
    previous_outcome = run.note("outcome", "string")
    fits = F.size(overflow_columns) == 0
    already_reprocessed = previous_outcome.eqNullSafe("REPROCESSED") & fits
    annotations = {
        "outcome": F.when(
            run.inside & ~already_reprocessed, _row_outcome(fits, "REPROCESSED")
        ).otherwise(previous_outcome),
        "overflow_columns": F.when(run.inside, overflow_columns).otherwise(
            run.note("overflow_columns", "array<string>")
        ),
    }
    counts = {
        "rows_reprocessed": F.count_if(F.col("cells_encrypted") > 0),
        "rows_left": F.count_if(run.inside & ~fits),
    }
    version = run.publish(run.inside & fits, annotations, counts)

    # Rows with a null key column cannot be looked up, so they remain in the quarantine table.
    remaining_df = _find_overflowing_cells(
        run.rows_inside(), run.spec, protection, widths
    )
    quarantine_table.publish(
        remaining_df.unionByName(quarantine_df.filter(any_null(spec.keys)))
    )
    return version


def _width_columns(
    target: str, protection: ProtectionConfig, widths: Widths
) -> dict[str, Column]:
    cell = column(target)
    return {
        "declared_width": F.lit(widths.get(target)).cast("int"),
        "needed_width": protection.cipher.encrypted_length(
            F.when(protection.is_pending(cell), cell)
        ),
    }


def _overflow_column_names(
    spec: TableSpec, protection: ProtectionConfig, widths: Widths
) -> Column:
    widths_by_target = {
        target: _width_columns(target, protection, widths) for target in spec.targets
    }
    return names_where(
        {
            target: cols["needed_width"] > cols["declared_width"]
            for target, cols in widths_by_target.items()
        }
    )


def _row_outcome(fits: Column, success_outcome: str) -> Column:
    return (
        F.when(~fits, "QUARANTINED")
        .when(F.col("cells_encrypted") > 0, success_outcome)
        .otherwise("FILTERED")
    )


def _find_overflowing_cells(
    df: DataFrame, spec: TableSpec, protection: ProtectionConfig, widths: Widths
) -> DataFrame:
    cells_df = unpivot_columns(
        df,
        spec.targets,
        lambda target: _width_columns(target, protection, widths),
        spec.keys,
    )
    return cells_df.filter("needed_width > declared_width")
