"""Exceptions raised by the library.

Messages include table names, column names and counts, but never cell values or encryption keys, so they
are safe to log and to store in the run ledger.
"""

from collections.abc import Sequence


class MigrationError(Exception):
    """Base class for migration errors. ``code`` is the error code shown in run reports."""

    code = "ERROR"


class MissingPrimaryKeyError(MigrationError):
    """The table has no primary key."""

    code = "NO_KEY"


class TableNotFoundError(MigrationError):
    """The table does not exist at the expected location."""

    code = "NO_DATA"


class InvalidTargetsError(MigrationError):
    """There are no target columns, or one is unknown, not a string column, or part of the primary key."""

    code = "BAD_TARGETS"


class UnknownColumnError(MigrationError):
    """A column name is not in the table's schema or is ambiguous."""

    code = "UNKNOWN_COLUMN"


class InvalidPrimaryKeyError(MigrationError):
    """The primary key contains null or duplicate values."""

    code = "BAD_KEY"


class ColumnTooNarrowError(MigrationError):
    """The ciphertext would exceed the column's maximum length."""

    code = "TOO_NARROW"


class WrongEncryptionKeyError(MigrationError):
    """Some ``columns`` of the table hold more ciphertext that no known key opens than is tolerated."""

    code = "WRONG_KEY"

    def __init__(self, message: str, columns: Sequence[str] = ()):
        super().__init__(message)
        self.columns = tuple(columns)


class VerificationError(MigrationError):
    """The written data does not decrypt to the source values."""

    code = "NOT_VERIFIED"


class StillPendingError(MigrationError):
    """The migration is not converging because applications write plaintext as fast as it is encrypted."""

    code = "STILL_PENDING"


class ConcurrentWriteError(MigrationError):
    """Another writer published a new version of the table after this writer read it."""

    code = "CONCURRENT_WRITE"


class NothingToMigrateError(MigrationError):
    """The control table has no active rows."""

    code = "NOTHING_ACTIVE"


class AlreadyCompletedError(MigrationError):
    """A run with the same job name and parameters has already completed."""

    code = "ALREADY_COMPLETED"
