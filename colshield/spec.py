"""Table specifications used throughout the library."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered key columns and target columns (the columns to protect)."""

    name: str
    keys: tuple[str, ...]
    targets: tuple[str, ...]
