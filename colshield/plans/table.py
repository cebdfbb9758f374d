"""Migrate one stored table: validate it, encrypt pending cells, and publish the result with its counts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.errors import VerificationError
from colshield.functions.cells import CellPredicate, is_pending
from colshield.functions.ciphers import Cipher
from colshield.functions.columns import column
from colshield.operators import protect
from colshield.operators.guard import KeyGuard
from colshield.operators.keys import validate_primary_key
from colshield.operators.layout import repartition_for_parallelism
from colshield.operators.profiling import checksum
from colshield.sources.table import Table, Version
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec


@dataclass(frozen=True)
class ProtectionConfig:
    """Encryption settings for a migration.

    ``protected`` overrides the cipher's predicate for detecting already encrypted cells. ``backup`` copies
    each original value to a backup column, which leaves plaintext in the table until the backups are cleared.
    ``verify`` decrypts the new ciphertext and compares it with the input before the commit.
    ``guard`` rejects tables containing ciphertext from an unknown key, and prevents recognised ciphertext
    from being encrypted twice.
    """

    cipher: Cipher
    protected: CellPredicate | None = None
    backup: bool = False
    verify: bool = False
    guard: KeyGuard | None = None

    def protects(self, cell: Column) -> Column:
        is_protected = (self.protected or self.cipher.protects)(cell)
        return self.guard.spares(cell) | is_protected if self.guard else is_protected

    def judge(self, df: DataFrame, spec: TableSpec) -> dict[str, int]:
        """Validate ``df`` with the guard and count tolerated undecryptable cells as ``<target> cells_unopened``."""
        undecryptable_counts = self.guard.judge(df, spec) if self.guard else {}
        return {
            f"{target} cells_unopened": count
            for target, count in undecryptable_counts.items()
        }

    def is_pending(self, cell: Column) -> Column:
        return is_pending(cell, self.protects)

    def encrypt_where(
        self, df: DataFrame, targets: Sequence[str], condition: Column
    ) -> DataFrame:
        """Encrypt the pending target cells of rows matching ``condition``, and add ``cells_encrypted``."""

        def encrypt_cell(cell: Column) -> Column:
            return self.cipher.encrypt(F.when(condition & self.is_pending(cell), cell))

        return protect.rewrite_cells(
            df, targets, encrypt_cell, "cells_encrypted", self.backup
        )


class ValidatedTable(NamedTuple):
    """A table that passed validation: its rows, its spec with resolved column names, and the guard's counts."""

    rows: DataFrame
    spec: TableSpec
    findings: dict[str, int]


def migrate(
    warehouse: Warehouse,
    spec: TableSpec,
    protection: ProtectionConfig,
    check_key: bool = True,
) -> Version:
    """Encrypt a table's pending target cells and publish a new version with the step's counts.

    A large table is rewritten in a single scan with no shuffle. ``check_key`` first shuffles the key columns
    to validate that they are unique and non-null, which is unnecessary if a database has enforced the key.
    """
    table = warehouse.table(spec.name)
    df, spec, guard_counts = read_validated_table(table, spec, protection, check_key)
    return publish_encrypted(
        table,
        df,
        spec,
        protection,
        get_non_target_partition_columns(table, spec),
        guard_counts,
    )


def read_validated_table(
    table: Table, spec: TableSpec, protection: ProtectionConfig, check_key: bool
) -> ValidatedTable:
    """Read a table and validate that it can be migrated."""
    df = table.read()
    spec = protect.resolve_spec(df, spec)
    guard_counts = protection.judge(df, spec)
    if check_key:
        validate_primary_key(df, spec)
    return ValidatedTable(df, spec, guard_counts)


def get_non_target_partition_columns(table: Table, spec: TableSpec) -> list[str]:
    """Return the table's partition columns, excluding targets because their ciphertext may be unique per row."""
    return [name for name in table.partition_columns() if name not in spec.targets]


def publish_encrypted(
    table: Table,
    df: DataFrame,
    spec: TableSpec,
    protection: ProtectionConfig,
    partition_by: Sequence[str],
    guard_counts: Mapping[str, int],
) -> Version:
    """Encrypt validated rows and publish them as the next version of ``table``, adding ``guard_counts`` to its counts."""
    cipher = protection.cipher
    return table.publish(
        protect.encrypt(
            repartition_for_cipher(cipher, df),
            spec.targets,
            cipher,
            protection.protects,
            protection.backup,
        ),
        counts=protect.step_counts()
        | {name: F.lit(count) for name, count in guard_counts.items()},
        omit=["cells_encrypted"],
        partition_by=partition_by,
        before_commit=lambda staged: verify_if_enabled(
            df, staged.rows, spec, protection
        ),
    )


def verify_if_enabled(
    source_df: DataFrame,
    written_df: DataFrame,
    spec: TableSpec,
    protection: ProtectionConfig,
) -> None:
    """If verification is enabled, raise unless the written targets decrypt to the source values. Checksums avoid a join."""
    if not protection.verify:
        return
    cipher = protection.cipher

    def get_source_plaintext(cell: Column) -> Column:
        return F.coalesce(cipher.open(F.when(~protection.is_pending(cell), cell)), cell)

    def compute_checksums(
        df: DataFrame, to_plaintext: Callable[[Column], Column]
    ) -> tuple[int, ...]:
        checksums = [
            checksum(spec.keys, to_plaintext(column(target))) for target in spec.targets
        ]
        return tuple(df.agg(F.count("*"), *checksums).first())

    if compute_checksums(source_df, get_source_plaintext) != compute_checksums(
        written_df, cipher.decrypt
    ):
        raise VerificationError(
            f"the encrypted {spec.name} does not decrypt to its input"
        )


def repartition_for_cipher(cipher: Cipher, df: DataFrame) -> DataFrame:
    """Repartition a scan of few files across all cores if the cipher is expensive enough to justify a shuffle."""
    return repartition_for_parallelism(df) if cipher.is_costly else df
