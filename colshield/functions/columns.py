"""Helpers for handling column names and combining per-column expressions."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from colshield.errors import UnknownColumnError

BACKUP_SUFFIX = "_bak"

_TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def column(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def backup_name(target: str) -> str:
    """Return the name of the backup column that stores a target column's original values."""
    return target.lower() + BACKUP_SUFFIX


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def resolve_columns(
    names: Iterable[str], table_columns: Sequence[str]
) -> tuple[str, ...]:
    """Resolve ``names`` against the table's columns and deduplicate. Prefer exact to case-insensitive matches."""
    resolved = []
    for name in names:
        matches = (
            [name]
            if name in table_columns
            else [c for c in table_columns if c.lower() == name.lower()]
        )
        if len(matches) != 1:
            raise UnknownColumnError(
                f"{name!r} is not one of the columns {', '.join(table_columns)}"
            )
        resolved += matches
    return tuple(dict.fromkeys(resolved))


def require_new_columns(df: DataFrame, *names: str) -> tuple[str, ...]:
    """Return ``names``, raising ``ValueError`` if any conflicts with an existing column (case-insensitive)."""
    if conflicts := {name.lower() for name in names} & {
        name.lower() for name in df.columns
    }:
        raise ValueError(
            f"the table already has a column named {', '.join(sorted(conflicts))}"
        )
    return names


def lower_case(names: Column) -> Column:
    """Lowercase a column, with an ASCII fast path that saves each JVM seconds of loading Unicode case tables."""
    is_ascii = F.octet_length(names) == F.length(names)
    return F.when(
        is_ascii, F.translate(names, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(names))


def split_names(names_csv: Column) -> Column:
    """Split a comma-separated string into an array of trimmed, non-empty, distinct names."""
    names = F.transform(
        F.split(names_csv, ","), lambda name: F.regexp_replace(name, _TRIM_PATTERN, "")
    )
    return F.array_distinct(F.array_remove(names, ""))


def row_key(key_columns: Sequence[str]) -> Column:
    """Format a row's key as a string, such as ``{order_id=5, product_id=null}``."""
    parts = [
        F.concat(
            F.lit(f"{key}="), F.coalesce(column(key).cast("string"), F.lit("null"))
        )
        for key in key_columns
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any of the conditions is true."""
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(names: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    return any_of(column(name).isNull() for name in names)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. The conditions must not be null."""
    return reduce(
        operator.add, (condition.cast("int") for condition in conditions), F.lit(0)
    )


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
