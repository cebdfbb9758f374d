"""Rotate stored tables to a new encryption key and record the run in the ledger.

Only files containing a cell encrypted with an older key are rewritten, so an interrupted rotation can be resumed by
rerunning it. A rotation too large for one nightly window can be split by key range. Table statuses are unchanged
because no cell reverts to plaintext.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.errors import VerificationError
from colshield.functions.columns import column, require_new_columns
from colshield.operators.backups import backups_of
from colshield.operators.catalog import (
    DEFAULT_SCHEMA,
    KEY_CATALOG,
    filter_by_schema,
    fetch_primary_key,
)
from colshield.operators.keyring import ROTATION_COUNTS, Keyring
from colshield.operators.layout import repartition_for_parallelism
from colshield.operators.protect import resolve_spec, resolve_targets, step_counts
from colshield.operators.steps import ROTATION_STEP_PREFIX
from colshield.plans.rewrite import FileSelection
from colshield.plans.run import (
    Job,
    RunReport,
    Step,
    run_steps,
    build_stored_table_steps,
)
from colshield.plans.table import get_non_target_partition_columns
from colshield.session import default_setting
from colshield.sources.ledger import Ledger
from colshield.sources.table import PreCommitHook, Table, Version
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec

log = logging.getLogger(__name__)

JOB_NAME = "rotationJob"

_UNRESOLVED_COUNTS = ("cells_ambiguous", "cells_unopened", "cells_layered")
# Ciphertext splits take several times longer than plaintext ones, so one split per core would cause stragglers.
_SPLITS_PER_CORE = 8


def rotate_files(
    warehouse: Warehouse,
    keyring: Keyring,
    tables: Collection[str] | None = None,
    ranges: DataFrame | None = None,
    parameters: Mapping[str, str] | None = None,
    schema: str = DEFAULT_SCHEMA,
    verify: bool = False,
) -> RunReport:
    """Rotate the configured columns of ``tables``, by default of all stored ones, whatever their status."""

    def rotate_step(step: Step) -> dict[str, int]:
        primary_key = fetch_primary_key(
            filter_by_schema(warehouse.read(KEY_CATALOG), schema), step.table_name
        )
        spec = TableSpec(step.table_name, primary_key, tuple(step.targets))
        return rotate_table(
            warehouse.table(spec.name), spec, keyring, ranges, verify
        ).counts

    job = Job(
        JOB_NAME,
        ROTATION_STEP_PREFIX,
        rotate_step,
        if_idle="there is no configured table to rotate",
    )
    return run_steps(
        job, Ledger(warehouse), build_stored_table_steps(warehouse, tables), parameters
    )


def rotate_table(
    table: Table,
    spec: TableSpec,
    keyring: Keyring,
    ranges: DataFrame | None = None,
    verify: bool = False,
) -> Version:
    """Rotate the target columns and their backups, for all rows or only those within ``ranges``.

    Row counts cover the files that were read, and cell counts cover the rows in range. With ``verify``, the rewritten
    files must decrypt to their original content before they are committed. A table without key columns supports
    neither ranges nor per-file key bounds, so it is rewritten in full.
    """
    spec = include_backup_targets(table.blank(), spec)
    min_partitions = _SPLITS_PER_CORE * table.spark.sparkContext.defaultParallelism
    with default_setting(
        table.spark, "spark.sql.files.minPartitionNum", str(min_partitions)
    ):
        if spec.keys or ranges is not None:
            version = _rotate_changed_files(
                table, resolve_spec(table.blank(), spec), keyring, ranges, verify
            )
        else:
            version = _rotate_full_table(table, spec, keyring, verify)
    if unresolved_counts := {
        name: version.counts[name]
        for name in _UNRESOLVED_COUNTS
        if version.counts[name]
    }:
        log.warning(
            "some cells of %s may need another key than the new one: %s",
            spec.name,
            unresolved_counts,
        )
    return version


def include_backup_targets(df: DataFrame, spec: TableSpec) -> TableSpec:
    """Add the backup columns to the targets, since a rerun may have saved ciphertext in them."""
    targets = resolve_targets(df, spec.targets)
    return replace(
        spec,
        targets=tuple(dict.fromkeys([*targets, *backups_of(df, targets).values()])),
    )


def _rotate_changed_files(
    table: Table,
    spec: TableSpec,
    keyring: Keyring,
    ranges: DataFrame | None,
    verify: bool,
) -> Version:
    def rotate_rows(df: DataFrame) -> DataFrame:
        # Rotate temporary copies that are null outside the ranges, so no decryption is attempted on those rows.
        temp_columns = {
            f"_copy_{index}": target for index, target in enumerate(spec.targets)
        }
        require_new_columns(df, "_inside", *temp_columns)
        flagged_df = selection.flag_inside(df, "_inside")
        copied_df = flagged_df.withColumns(
            {
                temp: F.when(F.col("_inside"), column(target))
                for temp, target in temp_columns.items()
            }
        )
        rotated_df = keyring.rotate(copied_df, list(temp_columns))
        return rotated_df.withColumns(
            {
                target: F.coalesce(temp, column(target))
                for temp, target in temp_columns.items()
            }
        ).drop(*temp_columns)

    selection = FileSelection(table, spec, ranges)
    is_rotated = F.col("cells_rotated") > 0
    rewrite = selection.decide_sparingly(
        rotate_rows, is_rotated, _rotation_metrics(), ROTATION_COUNTS
    )
    validator = (
        _make_checksum_validator(rewrite.source, spec, keyring) if verify else None
    )
    return rewrite.publish(
        rotate_rows(rewrite.rows), omit=["_inside"], before_commit=validator
    )


def _rotate_full_table(
    table: Table, spec: TableSpec, keyring: Keyring, verify: bool
) -> Version:
    source_df = table.read(notes=True)
    return table.publish(
        keyring.rotate(repartition_for_parallelism(source_df), spec.targets),
        counts=_rotation_metrics(),
        notes=table.notes(),
        omit=ROTATION_COUNTS,
        partition_by=get_non_target_partition_columns(table, spec),
        before_commit=(
            _make_checksum_validator(source_df, spec, keyring) if verify else None
        ),
    )


def _rotation_metrics() -> dict[str, Column]:
    return {
        name: F.coalesce(F.sum(name), F.lit(0)) for name in ROTATION_COUNTS
    } | step_counts("cells_rotated")


def _make_checksum_validator(
    source_df: DataFrame, spec: TableSpec, keyring: Keyring
) -> PreCommitHook:
    """Build a hook that checks a version decrypts to the same content as ``source_df``. Checksums avoid a join."""

    def compute_checksums(df: DataFrame) -> tuple[int, ...]:
        # Sum the hashes: without a primary key, duplicate rows would cancel out under XOR.
        hashes = [
            F.xxhash64(*map(column, spec.keys), keyring.content(column(target)))
            for target in spec.targets
        ]
        return tuple(
            df.agg(
                F.count("*"),
                *[F.sum(hash_col.cast("decimal(28,0)")) for hash_col in hashes],
            ).first()
        )

    def validate(staged: Version) -> None:
        if compute_checksums(source_df) != compute_checksums(staged.rows):
            raise VerificationError(
                f"the rotated {spec.name} does not decrypt to what it held"
            )

    return validate
