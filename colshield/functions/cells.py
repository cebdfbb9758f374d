"""Classify cells by their string value alone.

Every cell is in exactly one state:

``blank``    null, empty, or contains only characters up to U+0020
``marked``   starts with the placeholder prefix
``shaped``   looks like the Base64 encoding of at least one AES block
``pending``  anything else; will be encrypted by a migration

These predicates never return null, so they are safe to negate and count. Each runs a constant-time
check first and evaluates its regex only for the cells that pass.
"""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

CellPredicate = Callable[[Column], Column]

CELL_STATES = ("blank", "marked", "shaped", "pending")

# The placeholder cipher's prefix, and the Base64 length of one AES block.
MARKER = "[ENCRYPTED]"
MIN_CIPHERTEXT_LENGTH = 24

# List characters explicitly: Java regex matches them with a lookup table, which is much faster than a range.
BASE64_ALPHABET = f"{ascii_uppercase}{ascii_lowercase}{digits}+/"

_BLANK_PATTERN = r"\A[\x00-\x20]*+\z"
_CIPHERTEXT_SHAPE_PATTERN = (
    rf"\A(?=[{BASE64_ALPHABET}=]++\z)"
    rf"(?=[{ascii_lowercase}{digits}+/=]*+[{ascii_uppercase}])"
    rf"[{ascii_uppercase}{ascii_lowercase}+/=]*+[{digits}]"
)


def is_blank(cell: Column) -> Column:
    """Check whether the cell is null, empty or only characters up to U+0020. Unicode spaces are not blank."""
    return cell.isNull() | ((cell < "!") & cell.rlike(_BLANK_PATTERN))


def is_marked(cell: Column) -> Column:
    """Check whether the cell starts with the placeholder prefix (case-sensitive)."""
    return cell.isNotNull() & cell.startswith(MARKER)


def is_shaped(cell: Column) -> Column:
    """Check whether the cell looks like Base64-encoded ciphertext.

    It must have at least 24 Base64 characters, include an uppercase letter and a digit, and either have a length
    divisible by 4 or end in ``=``. This heuristic needs no key, but misses ciphertext that happens to lack a digit.
    """
    byte_length = F.octet_length(cell)
    return (
        cell.isNotNull()
        & (byte_length >= MIN_CIPHERTEXT_LENGTH)
        & ((byte_length % 4 == 0) | cell.endswith("="))
        & cell.rlike(_CIPHERTEXT_SHAPE_PATTERN)
    )


def looks_protected(cell: Column) -> Column:
    """Check whether the cell has the placeholder prefix or looks like ciphertext."""
    return is_marked(cell) | is_shaped(cell)


def never(cell: Column) -> Column:
    """Return false for every cell. Use this predicate when no value should be treated as ciphertext."""
    return F.lit(False)


def is_pending(cell: Column, protected: CellPredicate = looks_protected) -> Column:
    """Check whether the cell needs encryption, i.e. is neither blank nor already ``protected``."""
    return ~is_blank(cell) & ~protected(cell)


def cell_state(cell: Column, labels: Sequence[str] = CELL_STATES) -> Column:
    """Return the label for the cell's state. ``labels`` must follow the order of ``CELL_STATES``."""
    blank, marked, shaped, pending = labels
    return (
        F.when(is_blank(cell), blank)
        .when(is_marked(cell), marked)
        .when(is_shaped(cell), shaped)
        .otherwise(pending)
    )
