"""Storage backends for the control table and the tables it references."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.errors import TableNotFoundError, MissingPrimaryKeyError
from colshield.operators import catalog
from colshield.operators.control import (
    CONTROL_TABLE,
    SetStatus,
    apply_commands,
    hit_column_name,
)
from colshield.plans import database as in_place
from colshield.plans.parts import migrate_in_parts
from colshield.plans.table import ProtectionConfig, migrate
from colshield.sources.database import EVERY_ROW, Database, quote
from colshield.sources.table import Version
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec


class Backend(Protocol):
    """The storage interface required by a migration run."""

    protection: ProtectionConfig

    def control(self) -> DataFrame:
        """Read the current control table."""

    def set_status(self, command: SetStatus) -> int:
        """Apply a command to the stored control table and return the number of affected rows."""

    def describe(self, table: str, targets: Sequence[str]) -> TableSpec:
        """Build a table's spec by looking up its primary key. A table without one cannot be migrated."""

    def rows(self, table: str) -> DataFrame:
        """Read the current contents of a table."""

    def migrate(self, spec: TableSpec) -> dict[str, int]:
        """Encrypt one table's pending target cells and return the step's counts."""


@dataclass
class FileBackend:
    """Backend for Parquet tables, including the control table and the key catalog.

    ``stored_tables`` restricts which tables may be migrated. Primary keys from the catalog are validated
    only if ``check_keys`` is set, since the source database already enforced them. With ``bytes_per_part``,
    tables are written in checkpointed parts that a later run can skip.
    """

    warehouse: Warehouse
    protection: ProtectionConfig
    schema: str = catalog.DEFAULT_SCHEMA
    check_keys: bool = False
    bytes_per_part: int | None = None
    stored_tables: Collection[str] | None = None

    def control(self) -> DataFrame:
        return self.warehouse.read(CONTROL_TABLE)

    def set_status(self, command: SetStatus) -> int:
        return save_statuses(self.warehouse, [command]).counts[hit_column_name(1)]

    def describe(self, table: str, targets: Sequence[str]) -> TableSpec:
        primary_key = catalog.fetch_primary_key(self._constraints, table)
        if not primary_key:
            raise MissingPrimaryKeyError(f"{table} has no primary key")
        if self.stored_tables is not None and table not in self.stored_tables:
            raise TableNotFoundError(f"there is no data for {table}")
        return TableSpec(table, primary_key, tuple(targets))

    def rows(self, table: str) -> DataFrame:
        return self.warehouse.read(table)

    def migrate(self, spec: TableSpec) -> dict[str, int]:
        if self.bytes_per_part:
            return migrate_in_parts(
                self.warehouse,
                spec,
                self.protection,
                self.check_keys,
                self.bytes_per_part,
            ).counts
        return migrate(self.warehouse, spec, self.protection, self.check_keys).counts

    @cached_property
    def _constraints(self) -> DataFrame:
        return catalog.filter_by_schema(
            self.warehouse.read(catalog.KEY_CATALOG), self.schema
        )


@dataclass
class DatabaseBackend:
    """Backend for tables in a database that also holds the control table.

    With ``live``, concurrent writes are allowed and ``stop`` determines when a table is done. With ``atomic``,
    each table is migrated in a single transaction.
    """

    database: Database
    protection: ProtectionConfig
    live: bool = False
    stop: in_place.StopRule = in_place.StopRule()
    atomic: bool = False

    def control(self) -> DataFrame:
        return self.database.read(CONTROL_TABLE)

    def set_status(self, command: SetStatus) -> int:
        return update_status(self.database, command)

    def describe(self, table: str, targets: Sequence[str]) -> TableSpec:
        return in_place.describe(self.database, table, targets)

    def rows(self, table: str) -> DataFrame:
        return self.database.scan(table)

    def migrate(self, spec: TableSpec) -> dict[str, int]:
        if self.live:
            return in_place.migrate_live(
                self.database, spec, self.protection, self.stop
            )
        return in_place.migrate(self.database, spec, self.protection, self.atomic)


def get_stored_primary_key(
    warehouse: Warehouse, table: str, schema: str = catalog.DEFAULT_SCHEMA
) -> tuple[str, ...]:
    """Return a stored table's primary key from the key catalog, raising if it has none."""
    if not (
        primary_key := catalog.fetch_primary_key(
            catalog.filter_by_schema(warehouse.read(catalog.KEY_CATALOG), schema), table
        )
    ):
        raise MissingPrimaryKeyError(f"{table} has no primary key")
    return primary_key


def update_status(database: Database, command: SetStatus) -> int:
    """Apply a command to a database's control table and return the number of affected rows."""
    return database.execute(*build_status_statement(database, command))


def build_status_statement(database: Database, command: SetStatus) -> tuple[str, ...]:
    """Return the SQL statement for a command, followed by its bind parameters."""
    filters = {"target_table_name": command.table, "status": command.only_if}
    filters = {name: value for name, value in filters.items() if value is not None}
    where_clause = " AND ".join(f"{quote(name)} = ?" for name in filters) or EVERY_ROW
    statement = f'UPDATE {database.qualified(CONTROL_TABLE)} SET "status" = ? WHERE {where_clause}'
    return statement, command.status, *filters.values()


def save_statuses(warehouse: Warehouse, commands: Sequence[SetStatus]) -> Version:
    """Apply ``commands`` and publish the control table with per-command match counts and a ``hits`` annotation."""
    hit_columns = [hit_column_name(number) for number in range(1, len(commands) + 1)]
    table = warehouse.table(CONTROL_TABLE)
    counts = {col_name: F.count_if(col_name) for col_name in hit_columns}
    return table.publish(
        apply_commands(table.read(), commands),
        counts=counts,
        notes=["hits"],
        omit=hit_columns,
    )
