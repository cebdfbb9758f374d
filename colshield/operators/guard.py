"""Validate, before a migration writes, that its keys can decrypt all existing ciphertext in a table.

An interrupted key rotation leaves ciphertext under several keys. A run with only one of them would treat the rest
as plaintext and double-encrypt it, or would encrypt cells with a key that the applications have retired.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.errors import WrongEncryptionKeyError
from colshield.functions.cells import CellPredicate, is_blank, is_marked, is_shaped
from colshield.functions.ciphers import AesEcb, AesGcm, Cipher
from colshield.functions.columns import any_of, column
from colshield.operators.layout import cells, repartition_for_parallelism
from colshield.spec import TableSpec

log = logging.getLogger(__name__)

CELL_STATES = ("BLANK", "SEALED", "MARKED", "UNOPENED", "PENDING")


def looks_encrypted(cell: Column) -> Column:
    """Return whether the cell has the AES-GCM prefix or matches the ``is_shaped`` ciphertext heuristic."""
    return cell.isNotNull() & (cell.startswith(AesGcm.prefix) | is_shaped(cell))


def could_be_encrypted(cell: Column) -> Column:
    """Return whether the cell looks encrypted or is the Base64 encoding of whole AES blocks.

    The second check catches the 1 in 35 ciphertexts that contain no digit.
    """
    return cell.isNotNull() & (looks_encrypted(cell) | AesEcb.resembles(cell))


@dataclass(frozen=True)
class KeyGuard:
    """Validates a table's ciphertext against the ``known`` ciphers, which cover the current and previous keys.

    A cell that matches ``suspect`` but that no known cipher can decrypt is ``UNOPENED``: it is corrupt, encrypted with
    a missing key, or plaintext that resembles ciphertext. ``tolerated_share`` is the maximum fraction of a column's
    non-blank cells allowed in that state, 0 by default. Such cells are never encrypted, so tolerating them leaves
    any plaintext among them unencrypted.
    """

    known: Sequence[Cipher]
    tolerated_share: float = 0
    suspect: CellPredicate = could_be_encrypted

    def __post_init__(self) -> None:
        if not 0 <= self.tolerated_share <= 1:
            raise ValueError("the tolerated share must lie between 0 and 1")

    def opens(self, cell: Column) -> Column:
        return any_of(cipher.open(cell).isNotNull() for cipher in self.known)

    def spares(self, cell: Column) -> Column:
        """Return whether encryption should skip the cell because it is decryptable or suspected ciphertext.

        The cheap check runs first, so very few cells are decrypted.
        """
        return self.suspect(cell) | self.opens(cell)

    def state(self, cell: Column) -> Column:
        """Classify the cell as the first matching state in ``CELL_STATES``."""
        return (
            F.when(is_blank(cell), "BLANK")
            .when(self.opens(cell), "SEALED")
            .when(is_marked(cell), "MARKED")
            .when(self.suspect(cell), "UNOPENED")
            .otherwise("PENDING")
        )

    def census(self, df: DataFrame, targets: Sequence[str]) -> DataFrame:
        """Count the cells in each state per ``column_name``, in a single scan of only the target columns."""
        unpivoted = cells(
            repartition_for_parallelism(df.select(*map(column, targets))), targets
        )
        state_counts = unpivoted.groupBy(
            "column_name", self.state(F.col("cell")).alias("state")
        ).count()
        count_exprs = {
            state.lower(): F.when(F.col("state") == state, F.col("count")).otherwise(0)
            for state in CELL_STATES
        }
        return state_counts.groupBy("column_name").agg(
            *[F.sum(count).alias(name) for name, count in count_exprs.items()]
        )

    def judge(self, df: DataFrame, spec: TableSpec) -> dict[str, int]:
        """Return the undecryptable cell count per target, raising if any single column exceeds ``tolerated_share``."""
        undecryptable_counts = dict.fromkeys(spec.targets, 0)
        violations = {}
        for row in sorted(self.census(df, spec.targets).collect()):
            non_blank_count = row.sealed + row.marked + row.unopened + row.pending
            message = f"{row.unopened} of the {non_blank_count} filled cells of {spec.name}.{row.column_name}"
            undecryptable_counts[row.column_name] = row.unopened
            if row.unopened > Fraction(str(self.tolerated_share)) * non_blank_count:
                violations[row.column_name] = message
            elif row.unopened:
                log.warning("no known key opens %s, which is tolerated", message)
        if violations:
            raise WrongEncryptionKeyError(
                f"no known key opens {' or '.join(violations.values())}",
                list(violations),
            )
        return undecryptable_counts
