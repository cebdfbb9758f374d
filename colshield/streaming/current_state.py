"""Merge-on-read tables that stay up to date without a full rewrite on every micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from colshield.operators.changes import latest_per_key
from colshield.sources.table import Table


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table's committed version plus the changes appended since.

    A micro-batch only appends its changes. ``fold(base_df, changes_df)`` merges them on read, and
    compacts them into a new version once they reach ``rewrite_share`` of the table's size. This keeps the
    bytes written proportional to the changes, regardless of table size. The merge must be
    idempotent because a stream replays a micro-batch after a crash.
    """

    table: Table
    fold: Callable[[DataFrame, DataFrame], DataFrame]
    notes: Sequence[str] = ()
    rewrite_share: float = 0.25

    def apply(self, changes_df: DataFrame) -> None:
        """Write the changes from one micro-batch, which must contain at most one row per key."""
        if not self.table.exists():
            self.table.publish(changes_df, notes=self.notes)
            return
        self.table.append(changes_df)
        if self.table.appendix().size() >= self.rewrite_share * self.table.size():
            self.settle()

    def read(self) -> DataFrame:
        """Read the table with all pending changes merged in."""
        base_df = self.table.read(notes=True)
        changes_df = self.table.appended()
        return base_df if changes_df is None else self.fold(base_df, changes_df)

    def settle(self) -> None:
        """Compact pending changes into a new version so that plain Parquet readers also see them."""
        if self.table.has_appended():
            self.table.publish(self.read(), notes=self.notes, shuffled=True)


def create_latest_row_state(
    table: Table, keys: Sequence[str], *order_by: str
) -> MergeOnReadTable:
    """Create a merge-on-read table that keeps the latest row per key, ordered by ``order_by``."""
    return MergeOnReadTable(
        table,
        lambda base, changes: latest_per_key(
            base.unionByName(changes), keys, *order_by
        ),
    )
