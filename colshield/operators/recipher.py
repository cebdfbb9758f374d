"""Re-encrypt already protected cells: rotate keys, upgrade placeholder markers and remove redundant layers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.cells import MARKER, MIN_CIPHERTEXT_LENGTH, is_marked, never
from colshield.functions.ciphers import Aes, AesEcb, Cipher, try_decrypt_any
from colshield.functions.columns import any_of, column, require_new_columns
from colshield.operators.layout import unpivot_columns
from colshield.operators.protect import new_value, resolve_targets, rewrite_cells

_LEADING_MARKERS_PATTERN = rf"\A(?:{re.escape(MARKER)})++"
_BASE64_EXPANSION_RATIO = 4 / 3


def rotate(
    df: DataFrame, targets: Sequence[str], old_cipher: Cipher, new_cipher: Cipher
) -> DataFrame:
    """Re-encrypt with ``new_cipher`` the cells that ``old_cipher`` can decrypt, and add a ``cells_rotated`` count.

    Decrypted values exist only within a single expression and are never stored in a column.
    """
    return rewrite_cells(
        df,
        targets,
        lambda cell: new_cipher.encrypt(old_cipher.open(cell)),
        "cells_rotated",
    )


def rotation_name(target: str) -> str:
    """Return the name of the status column that ``rotate_and_audit`` adds for a target."""
    return f"{target}_rotation"


def rotate_and_audit(
    df: DataFrame, targets: Sequence[str], old_cipher: Cipher, new_cipher: Cipher
) -> DataFrame:
    """Like ``rotate``, but add a status column per target (see ``rotation_name``) instead of the count.

    The status is ``ROTATED``, ``CURRENT`` (already uses the new cipher), ``UNREADABLE`` (looks like ciphertext but
    cannot be decrypted) or ``OTHER``. Only ``ROTATED`` cells change, so an interrupted rotation is safe to rerun.
    """
    rotated_cols = {
        target: f"_moved_{i}" for i, target in enumerate(resolve_targets(df, targets))
    }
    require_new_columns(df, *map(rotation_name, rotated_cols))
    updates = {}
    for target, rotated_col in rotated_cols.items():
        updates[target] = F.coalesce(rotated_col, column(target))
        updates[rotation_name(target)] = (
            F.when(F.col(rotated_col).isNotNull(), "ROTATED")
            .when(new_cipher.protects(column(target)), "CURRENT")
            .when(old_cipher.resembles(column(target)), "UNREADABLE")
            .otherwise("OTHER")
        )
    staged_df = df.withColumns(
        {
            name: new_cipher.encrypt(old_cipher.open(column(t)))
            for t, name in rotated_cols.items()
        }
    )
    return staged_df.withColumns(updates).drop(*rotated_cols.values())


def upgrade_markers(df: DataFrame, targets: Sequence[str], cipher: Cipher) -> DataFrame:
    """Replace placeholder markers with real encryption, and add a ``markers_removed`` count.

    Blank or already encrypted values only have their markers stripped. Unmarked cells are unchanged.
    """
    targets = resolve_targets(df, targets)
    stripped_cols = {target: f"_bare_{i}" for i, target in enumerate(targets)}
    staged_df = df.withColumns(
        {
            stripped_cols[t]: F.when(is_marked(column(t)), strip_markers(column(t)))
            for t in targets
        }
    )

    updates = {
        t: F.coalesce(
            new_value(F.col(stripped_cols[t]), cipher), stripped_cols[t], column(t)
        )
        for t in targets
    }
    removed_count = sum(
        F.coalesce(
            _count_stripped_markers(column(t), F.col(stripped_cols[t])), F.lit(0)
        )
        for t in targets
    )
    return staged_df.withColumns({**updates, "markers_removed": removed_count}).drop(
        *stripped_cols.values()
    )


def layers_name(target: str) -> str:
    """Return the name of the column in which ``repair_layers`` records the layers removed from a target."""
    return f"{target}_layers"


def repair_layers(df: DataFrame, targets: Sequence[str], cipher: AesEcb) -> DataFrame:
    """Reduce cells with two or more layers, in any combination of marker and AES, to a single AES layer.

    Adds a column per target (see ``layers_name``) with the counts of removed layers, or null if the
    cell is unchanged. Any nesting depth is handled in a single pass over the table.
    """
    targets = resolve_targets(df, targets)
    unwrapped_df = _with_layers(df, targets, [cipher])

    updates = {}
    for target in targets:
        layers = column(layers_name(target))
        is_multilayered = layers["marker_layers"] + layers["aes_layers"] >= 2
        reencrypted = F.coalesce(
            new_value(layers["core"], cipher, never), layers["core"]
        )
        updates[target] = F.when(is_multilayered, reencrypted).otherwise(column(target))
        updates[layers_name(target)] = F.when(
            is_multilayered, layers.dropFields("core")
        )
    return unwrapped_df.withColumns(updates)


def list_repaired_cells(
    repaired_df: DataFrame, keys: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Return one row per cell changed by ``repair_layers``."""
    unpivoted_df = unpivot_columns(
        repaired_df,
        targets,
        lambda t: {"layers": column(layers_name(t)), "repaired_value": column(t)},
        keys,
    )
    return unpivoted_df.filter(F.col("layers").isNotNull()).select(
        *keys, "column_name", "layers.*", "repaired_value"
    )


def strip_all_layers(
    df: DataFrame, targets: Sequence[str], ciphers: Sequence[Aes]
) -> DataFrame:
    """Restore the targets to plaintext by removing all markers and all layers encrypted with ``ciphers``."""
    plaintexts = {
        target: F.coalesce(column(layers_name(target))["core"], column(target))
        for target in targets
    }
    return (
        _with_layers(df, targets, ciphers)
        .withColumns(plaintexts)
        .drop(*map(layers_name, targets))
    )


def _with_layers(
    df: DataFrame, targets: Sequence[str], ciphers: Sequence[Aes]
) -> DataFrame:
    # Stage the cipher keys as columns: the F.aggregate lambda can reference a column but not a key's subquery.
    key_cols = {f"_key_{i}": cipher.key for i, cipher in enumerate(ciphers)}
    bound_ciphers = [
        type(cipher)(F.col(name))
        for cipher, name in zip(ciphers, key_cols, strict=True)
    ]
    require_new_columns(df, *key_cols, *map(layers_name, targets))
    layer_cols = {
        layers_name(target): _unwrap_layers(column(target), bound_ciphers)
        for target in targets
    }
    return df.withColumns(key_cols).withColumns(layer_cols).drop(*key_cols)


def _unwrap_layers(cell: Column, ciphers: Sequence[Aes]) -> Column:
    """Return a struct of the innermost value (``core``) and layer counts, or null if the cell clearly has no layers.

    Each iteration strips all leading markers and then decrypts one AES layer. Base64 makes every AES layer
    at least a third longer than its content, so the cell's length bounds the number of iterations.
    """

    def build_state(
        inner: Column, core: Column, marker_layers: Column, aes_layers: Column
    ) -> Column:
        layer_counts = marker_layers.alias("marker_layers"), aes_layers.alias(
            "aes_layers"
        )
        return F.struct(inner.alias("inner"), core.alias("core"), *layer_counts)

    def unwrap_once(acc: Column, _: Column) -> Column:
        stripped = strip_markers(acc["inner"])
        marker_count = acc["marker_layers"] + _count_stripped_markers(
            acc["inner"], stripped
        )
        next_state = build_state(
            try_decrypt_any(stripped, *ciphers),
            stripped,
            marker_count,
            acc["aes_layers"] + 1,
        )
        return F.when(acc["inner"].isNull(), acc).otherwise(next_state)

    length_ratio = F.greatest(F.octet_length(cell) / MIN_CIPHERTEXT_LENGTH, F.lit(1.0))
    iterations = F.sequence(
        F.lit(0), F.ceil(F.log(_BASE64_EXPANSION_RATIO, length_ratio)) + 1
    )
    unwrapped = F.aggregate(
        iterations,
        build_state(cell, cell, F.lit(0), F.lit(-1)),
        unwrap_once,
        lambda acc: acc.dropFields("inner"),
    )
    return F.when(
        is_marked(cell) | any_of(cipher.resembles(cell) for cipher in ciphers),
        unwrapped,
    )


def strip_markers(cell: Column) -> Column:
    """Remove all leading placeholder markers from the cell."""
    return F.when(
        is_marked(cell), F.regexp_replace(cell, _LEADING_MARKERS_PATTERN, "")
    ).otherwise(cell)


def _count_stripped_markers(cell: Column, stripped: Column) -> Column:
    return ((F.octet_length(cell) - F.octet_length(stripped)) / len(MARKER)).cast("int")
