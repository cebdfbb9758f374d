"""Operations on the control table, which configures the tables and columns to encrypt.

It has one row per table: ``target_table_name``, a comma-separated ``target_column_name``, ``status``
and ``priority``. Its size depends on the number of tables, not their data volume, so ranking it with
an unpartitioned window is safe.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colshield.functions.columns import count_true, lower_case, split_names

CONTROL_TABLE = "migration_config"

# Control row statuses, and the default priority for new rows.
ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"
COMPLETE = "COMPLETE"
DEFAULT_PRIORITY = 0


@dataclass(frozen=True)
class SetStatus:
    """Command that sets ``status`` on one ``table`` or on all. ``only_if`` restricts it to rows in that status."""

    status: str
    table: str | None = None
    only_if: str | None = None


def matches_control_row(table_name: str | None, status: str | None) -> Column:
    """Return whether a control row has exactly this table name and status. None matches any value."""
    condition = F.lit(True)
    if table_name is not None:
        condition &= F.col("target_table_name").eqNullSafe(table_name)
    if status is not None:
        condition &= F.col("status").eqNullSafe(status)
    return condition


def is_active() -> Column:
    """Return whether a control row is pending migration. A null status counts as active."""
    return F.col("status").isNull() | (F.col("status") == ACTIVE)


def target_names() -> Column:
    """Return a control row's target column names, lowercased as the database folds unquoted identifiers."""
    return split_names(lower_case(F.col("target_column_name")))


def get_active_rows(control: DataFrame) -> DataFrame:
    """Return the rows pending migration, with their ``run_order``."""
    return control.filter(is_active()).withColumn("run_order", _priority_rank())


def build_work_list(control: DataFrame) -> DataFrame:
    """Return the active tables with their ``run_order`` and their ``target_columns`` in the original case."""
    return get_active_rows(control).select(
        F.col("target_table_name").alias("table_name"),
        "run_order",
        split_names(F.col("target_column_name")).alias("target_columns"),
    )


def build_status_report(control: DataFrame) -> DataFrame:
    """Return all control rows ranked by priority, with ``is_active`` and ``is_complete`` flags."""
    return control.withColumns(
        {
            "list_position": _priority_rank(),
            "is_active": is_active(),
            "is_complete": F.col("status").eqNullSafe(COMPLETE),
        }
    )


def lookup_table_configs(tables: DataFrame, control: DataFrame) -> DataFrame:
    """Return whether each ``table_name`` has an active control row, along with that row's column list."""
    active = control.filter(is_active()).select(
        F.col("target_table_name").alias("table_name"), "target_column_name"
    )
    joined = tables.join(active.withColumn("found", F.lit(True)), "table_name", "left")
    return joined.select(
        "table_name", F.col("found").isNotNull().alias("found"), "target_column_name"
    )


def with_configured_flag(df: DataFrame, control: DataFrame) -> DataFrame:
    """Add ``configured``: whether the control row for ``table_name`` lists ``column_name``.

    The flag is null if the table has no control row.
    """
    table_targets = control.select(
        F.col("target_table_name").alias("table_name"), target_names().alias("_targets")
    )
    joined = df.join(table_targets, "table_name", "left")
    return joined.select(
        *df.columns,
        F.array_contains("_targets", F.col("column_name")).alias("configured"),
    )


def hit_column_name(command_number: int) -> str:
    """Return the name of the match flag that ``apply_commands`` adds for a command (1-based)."""
    return f"hit_by_command_{command_number}"


def apply_commands(control: DataFrame, commands: Sequence[SetStatus]) -> DataFrame:
    """Apply status commands in order, adding a ``hit_column_name`` flag for each and their sum as ``hits``."""
    hit_columns = [hit_column_name(number) for number in range(1, len(commands) + 1)]
    for hit_column, command in zip(hit_columns, commands, strict=True):
        is_match = matches_control_row(command.table, command.only_if)
        new_status = F.when(is_match, command.status).otherwise(F.col("status"))
        control = control.withColumns({hit_column: is_match, "status": new_status})
    return control.withColumn("hits", count_true(map(F.col, hit_columns)))


def register_tables(control: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append unregistered candidate tables as active rows, flagged in ``inserted``."""
    new_rows = candidates.join(control, "target_table_name", "left_anti").withColumns(
        {
            "status": F.lit(ACTIVE),
            "priority": F.lit(DEFAULT_PRIORITY),
            "inserted": F.lit(True),
        }
    )
    return control.withColumn("inserted", F.lit(False)).unionByName(
        new_rows, allowMissingColumns=True
    )


def mark_succeeded_complete(control: DataFrame, latest_steps: DataFrame) -> DataFrame:
    """Mark tables complete if their latest step succeeded, adding that step's columns and ``status_before``."""
    steps = latest_steps.withColumnRenamed("table_name", "target_table_name")
    new_status = F.when(F.col("exit_code") == "COMPLETED", COMPLETE).otherwise(
        F.col("status")
    )
    return control.join(steps, "target_table_name", "left").withColumns(
        {"status_before": F.col("status"), "status": new_status}
    )


def find_unregistered_successes(
    control: DataFrame, latest_steps: DataFrame
) -> DataFrame:
    """Return the tables whose latest step succeeded but that have no control row."""
    succeeded = latest_steps.filter(F.col("exit_code") == "COMPLETED").select(
        "table_name"
    )
    return succeeded.join(
        control, F.col("table_name") == F.col("target_table_name"), "left_anti"
    )


def _priority_rank() -> Column:
    return F.row_number().over(
        Window.orderBy(F.asc_nulls_last("priority"), "target_table_name")
    )
