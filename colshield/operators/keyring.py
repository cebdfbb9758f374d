"""Identify which key encrypted each cell, and rotate cells to the current key.

AES-GCM is authenticated, so a successful decryption identifies the key. AES-ECB is not: about one short cell in a
million also decrypts, to garbage, under the wrong key. Large tables contain such cells, so every key is tried and a
cell that several keys decrypt is treated as ambiguous.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.cells import is_blank, is_marked
from colshield.functions.ciphers import AesEcb, AesGcm, try_decrypt_any
from colshield.functions.columns import column, count_true, require_new_columns
from colshield.operators.guard import could_be_encrypted
from colshield.operators.layout import cells, repartition_for_parallelism
from colshield.operators.recipher import strip_markers

ROTATION_COUNTS = (
    "cells_rotated",
    "cells_current",
    "cells_ambiguous",
    "cells_unopened",
    "cells_layered",
)


class _DecryptionAttempts(NamedTuple):
    """A cell and the result of decrypting it with each key in a keyring."""

    cell: Column
    opened: list[Column]

    @property
    def n_keys(self) -> Column:
        return count_true(plaintext.isNotNull() for plaintext in self.opened)

    @property
    def key_no(self) -> Column:
        """The index of the key that decrypts the cell, or null unless exactly one key does."""
        first_match = F.coalesce(
            *[
                F.when(plaintext.isNotNull(), index)
                for index, plaintext in enumerate(self.opened)
            ]
        )
        return F.when(self.n_keys == 1, first_match)

    @property
    def content(self) -> Column:
        return F.coalesce(*self.opened, self.cell)

    @property
    def state(self) -> Column:
        return (
            F.when(is_blank(self.cell), "BLANK")
            .when(self.n_keys == 1, "SEALED")
            .when(self.n_keys > 1, "AMBIGUOUS")
            .when(is_marked(self.cell), "MARKED")
            .when(could_be_encrypted(self.cell), "UNOPENED")
            .otherwise("PENDING")
        )

    @property
    def is_layered(self) -> Column:
        """Whether the value under the outer layer also looks like ciphertext, which could be under any key."""
        return ((self.n_keys > 0) | is_marked(self.cell)) & could_be_encrypted(
            strip_markers(self.content)
        )


class Keyring:
    """An ordered set of AES keys, with the current key at index 0. Each key is tried in both ECB and GCM mode."""

    def __init__(self, keys: Sequence[bytes]):
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("a keyring needs one key or more, and none twice")
        self._ciphers = [(AesEcb(key), AesGcm(key)) for key in keys]

    def content(self, cell: Column) -> Column:
        """Decrypt the outer layer with the first key that works, or return the cell unchanged.

        Key rotation does not change the result.
        """
        return F.coalesce(
            *[try_decrypt_any(cell, *ciphers) for ciphers in self._ciphers], cell
        )

    def usage(self, df: DataFrame, targets: Sequence[str]) -> DataFrame:
        """Count ``cells`` and ``layered_cells`` per ``column_name``, ``state``, ``cipher`` and ``key_no``.

        The states are those of ``KeyGuard``, plus ``AMBIGUOUS`` for a cell that several keys decrypt. Only the
        target columns are read.
        """
        unpivoted = cells(
            repartition_for_parallelism(df.select(*map(column, targets))), targets
        )
        decrypted, (attempts,), _ = self._read(unpivoted, ["cell"])
        cipher_name = F.when(_is_gcm(attempts.cell), AesGcm.name).otherwise(AesEcb.name)
        dimensions = {
            "state": attempts.state,
            "cipher": F.when(attempts.n_keys > 0, cipher_name),
            "key_no": attempts.key_no,
        }
        classified = decrypted.withColumns(
            dimensions | {"layered": attempts.is_layered}
        )
        counts = F.count("*").alias("cells"), F.count_if("layered").alias(
            "layered_cells"
        )
        return classified.groupBy("column_name", *dimensions).agg(*counts)

    def rotate(self, df: DataFrame, targets: Sequence[str]) -> DataFrame:
        """Rotate cells to the current key and add each row's ``ROTATION_COUNTS``.

        A cell is re-encrypted only if exactly one key decrypts it and that is a previous key; all other cells are
        unchanged. Only the outer layer is re-encrypted, in the same cipher mode, so the length is preserved.
        """
        require_new_columns(df, *ROTATION_COUNTS)
        decrypted, target_attempts, temp_columns = self._read(df, targets)
        ecb, gcm = self._ciphers[0]

        def needs_rotation(attempts: _DecryptionAttempts) -> Column:
            return (attempts.n_keys == 1) & attempts.opened[0].isNull()

        def rotate_cell(attempts: _DecryptionAttempts) -> Column:
            ciphertext = F.when(
                _is_gcm(attempts.cell), gcm.encrypt(attempts.content)
            ).otherwise(ecb.encrypt(attempts.content))
            return F.when(needs_rotation(attempts), ciphertext).otherwise(attempts.cell)

        counts = {
            "cells_rotated": count_true(map(needs_rotation, target_attempts)),
            "cells_current": count_true(
                attempts.key_no.eqNullSafe(0) for attempts in target_attempts
            ),
            "cells_ambiguous": count_true(
                attempts.n_keys > 1 for attempts in target_attempts
            ),
            "cells_unopened": count_true(
                (attempts.n_keys == 0) & could_be_encrypted(attempts.cell)
                for attempts in target_attempts
            ),
            "cells_layered": count_true(
                attempts.is_layered for attempts in target_attempts
            ),
        }
        return decrypted.withColumns(
            dict(zip(targets, map(rotate_cell, target_attempts), strict=True)) | counts
        ).drop(*temp_columns)

    def _read(
        self, df: DataFrame, targets: Sequence[str]
    ) -> tuple[DataFrame, list[_DecryptionAttempts], list[str]]:
        """Try every key on every target in a separate projection, so that each decryption is evaluated only once.

        Returns the extended DataFrame, the attempts for each target and the names of the temporary columns.
        """
        temp_exprs, target_attempts = {}, []
        for target_index, cell in enumerate(map(column, targets)):
            exprs = {
                f"_opened_{target_index}_{key_no}": try_decrypt_any(cell, *ciphers)
                for key_no, ciphers in enumerate(self._ciphers)
            }
            target_attempts.append(
                _DecryptionAttempts(cell, [F.col(name) for name in exprs])
            )
            temp_exprs |= exprs
        require_new_columns(df, *temp_exprs)
        return df.withColumns(temp_exprs), target_attempts, list(temp_exprs)


def _is_gcm(cell: Column) -> Column:
    return cell.startswith(AesGcm.prefix)
