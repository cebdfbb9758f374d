"""Encrypt and decrypt a table's target columns. Both are projections and need no shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType

from colshield.errors import (
    InvalidTargetsError,
    MissingPrimaryKeyError,
    UnknownColumnError,
)
from colshield.functions.cells import CellPredicate, is_pending, is_shaped
from colshield.functions.ciphers import Cipher
from colshield.functions.columns import (
    any_of,
    backup_name,
    column,
    count_true,
    require_new_columns,
    resolve_columns,
    text_columns,
)
from colshield.spec import TableSpec


def resolve_targets(df: DataFrame, targets: Sequence[str]) -> tuple[str, ...]:
    """Resolve target names against the schema. Each must match a string column, or data would stay unencrypted."""
    if not targets:
        raise InvalidTargetsError("no target columns are listed")
    try:
        return resolve_columns(targets, text_columns(df))
    except UnknownColumnError as error:
        raise InvalidTargetsError(f"targets must be text columns: {error}") from None


def resolve_spec(df: DataFrame, spec: TableSpec) -> TableSpec:
    """Validate the key and target columns, and return a spec with their names as they appear in the schema."""
    if not spec.keys:
        raise MissingPrimaryKeyError(f"{spec.name} has no primary key")
    targets = resolve_targets(df, spec.targets)
    keys = resolve_columns(spec.keys, df.columns)
    if overlap := sorted(set(keys) & set(targets)):
        raise InvalidTargetsError(
            f"key columns of {spec.name} cannot be targets: {', '.join(overlap)}"
        )
    return TableSpec(spec.name, keys, targets)


def add_backup_columns(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Add a null backup column of the same type for each target that does not already have one."""
    existing_cols = {name.lower() for name in df.columns}
    without_backup = [
        target
        for target in resolve_columns(targets, df.columns)
        if backup_name(target) not in existing_cols
    ]
    return df.withColumns(
        {
            backup_name(t): F.lit(None).cast(df.schema[t].dataType)
            for t in without_backup
        }
    )


def rewrite_cells(
    df: DataFrame,
    targets: Sequence[str],
    replacement_fn: Callable[[Column], Column],
    count_col: str,
    backup: bool = False,
) -> DataFrame:
    """Replace target cells where ``replacement_fn`` is non-null, and count replacements per row in ``count_col``.

    With ``backup``, the previous value of each replaced cell is saved to its backup column. Replacements are
    staged in a separate projection so that each is evaluated only once.
    """
    targets = resolve_targets(df, targets)
    require_new_columns(df, count_col)
    new_cols = {target: f"_new_{i}" for i, target in enumerate(targets)}
    is_replaced = {target: F.col(new_cols[target]).isNotNull() for target in targets}

    updates = {
        target: F.coalesce(new_cols[target], column(target)) for target in targets
    }
    if backup:
        df = add_backup_columns(df, targets)
        for target in targets:
            (backup_col,) = resolve_columns([backup_name(target)], df.columns)
            if backup_col in targets:
                raise InvalidTargetsError(
                    f"{backup_col} cannot be both a target and a backup"
                )
            updates[backup_col] = F.when(is_replaced[target], column(target)).otherwise(
                column(backup_col)
            )
    updates[count_col] = count_true(is_replaced.values())

    staged_df = df.withColumns(
        {new_cols[target]: replacement_fn(column(target)) for target in targets}
    )
    return staged_df.withColumns(updates).drop(*new_cols.values())


def encrypt(
    df: DataFrame,
    targets: Sequence[str],
    cipher: Cipher,
    protected: CellPredicate | None = None,
    backup: bool = False,
) -> DataFrame:
    """Encrypt pending target cells without trimming them, and add a ``cells_encrypted`` count.

    ``protected`` overrides the cipher's predicate for detecting already encrypted cells.
    """
    return rewrite_cells(
        df,
        targets,
        lambda cell: new_value(cell, cipher, protected),
        "cells_encrypted",
        backup,
    )


def decrypt(df: DataFrame, targets: Sequence[str], cipher: Cipher) -> DataFrame:
    """Remove one encryption layer from each encrypted target cell, and add a ``cells_decrypted`` count."""
    return rewrite_cells(df, targets, cipher.open, "cells_decrypted")


def decrypt_and_audit(
    df: DataFrame, targets: Sequence[str], cipher: Cipher
) -> DataFrame:
    """Like ``decrypt``, but also count ciphertext-like cells that failed to decrypt in ``cells_unreadable``."""
    original_cols = {
        target: f"_before_{i}" for i, target in enumerate(resolve_targets(df, targets))
    }
    decrypted_df = decrypt(
        df.withColumns({orig: column(t) for t, orig in original_cols.items()}),
        targets,
        cipher,
    )
    unreadable_count = count_true(
        column(t).eqNullSafe(F.col(orig)) & is_shaped(column(t))
        for t, orig in original_cols.items()
    )
    return decrypted_df.withColumn("cells_unreadable", unreadable_count).drop(
        *original_cols.values()
    )


def new_value(
    cell: Column, cipher: Cipher, protected: CellPredicate | None = None
) -> Column:
    """Return the cell's ciphertext if it is pending encryption, otherwise null.

    The condition goes inside the cipher call because Spark evaluates Python UDFs even in branches not taken.
    """
    return cipher.encrypt(F.when(is_pending(cell, protected or cipher.protects), cell))


def build_patch(df: DataFrame, spec: TableSpec, cipher: Cipher) -> DataFrame:
    """Return the keys and new target values of rows that need encryption. Null means keep the stored value."""
    spec = resolve_spec(df, spec)
    pending_df = df.filter(
        any_of(is_pending(column(target), cipher.protects) for target in spec.targets)
    )
    return pending_df.select(
        *map(column, spec.keys),
        *[new_value(column(t), cipher).alias(t) for t in spec.targets],
    )


def step_counts(count_col: str = "cells_encrypted") -> dict[str, Column]:
    """Return aggregate expressions for migration metrics, given a per-row changed-cell count such as ``encrypt`` adds.

    A row counts as written if any cell changed, otherwise as filtered. Rows are never skipped: an error fails the table.
    """
    changed_count = F.col(count_col)
    return {
        "read_count": F.count("*"),
        "write_count": F.count_if(changed_count > 0),
        "filter_count": F.count_if(changed_count == 0),
        "skip_count": F.lit(0).cast("bigint"),
        count_col: F.coalesce(F.sum(changed_count), F.lit(0)),
    }


def cast_targets_to_string(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Cast numeric, date and other scalar target columns to string so that they can be encrypted."""
    targets = resolve_columns(targets, df.columns)
    for target in targets:
        data_type = df.schema[target].dataType
        if not isinstance(data_type, AtomicType) or isinstance(data_type, BinaryType):
            raise InvalidTargetsError(
                f"{target} is of type {data_type.simpleString()}, which has no faithful text form"
            )
    return df.withColumns(
        {target: column(target).try_cast("string") for target in targets}
    )
