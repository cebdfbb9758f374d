"""Jobs that read and update the control table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.jobs import sql
from colshield.jobs.shop import CUSTOMERS, ORDERS
from colshield.operators import catalog, control
from colshield.operators.control import (
    ACTIVE,
    COMPLETE,
    CONTROL_TABLE,
    INACTIVE,
    SetStatus,
)
from colshield.operators.steps import latest_step_per_table
from colshield.plans.sites import save_statuses
from colshield.sources.ledger import STEPS_TABLE, Ledger
from colshield.sources.storage import materialize
from colshield.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# One command of each kind: reset all, deactivate, complete, reactivate, and one for an unregistered table.
EXAMPLE_COMMANDS = (
    SetStatus(ACTIVE, only_if=COMPLETE),
    SetStatus(INACTIVE, CUSTOMERS.name),
    SetStatus(COMPLETE, ORDERS.name),
    SetStatus(ACTIVE, CUSTOMERS.name, only_if=COMPLETE),
    SetStatus(COMPLETE, "no_such_table"),
)


def config_active(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the active control rows with the order in which the next run will process them."""
    return control.get_active_rows(
        Warehouse(spark, data_dir, work_dir).read(CONTROL_TABLE)
    )


CONFIG_ACTIVE_SQL = f"SELECT *, {sql.PRIORITY_RANK} AS run_order FROM migration_config WHERE {sql.IS_ACTIVE}"


def config_target_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the ordered work list of tables and their target columns from the active control rows."""
    return control.build_work_list(
        Warehouse(spark, data_dir, work_dir).read(CONTROL_TABLE)
    )


CONFIG_TARGET_COLUMNS_SQL = f"""
SELECT target_table_name AS table_name, {sql.PRIORITY_RANK} AS run_order,
       list_filter(names, lambda name, place: list_position(names, name) = place) AS target_columns
FROM (SELECT *, {sql.LISTED_NAMES} AS names FROM migration_config WHERE {sql.IS_ACTIVE})"""


def config_lookup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Look up the active control row, if any, for each table in the database."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    tables = (
        catalog.filter_by_schema(warehouse.read(catalog.COLUMN_CATALOG))
        .select("table_name")
        .distinct()
    )
    return control.lookup_table_configs(tables, warehouse.read(CONTROL_TABLE))


CONFIG_LOOKUP_SQL = f"""
SELECT DISTINCT table_name, target_table_name IS NOT NULL AS found, target_column_name
FROM {sql.PUBLIC_COLUMNS} LEFT JOIN migration_config ON target_table_name = table_name AND {sql.IS_ACTIVE}"""


def migration_status_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Return the control rows ranked by priority, flagging which are active and which are complete.

    ``table`` and ``status`` are optional filters.
    """
    control_df = Warehouse(spark, data_dir, work_dir).read(CONTROL_TABLE)
    return control.build_status_report(
        control_df.filter(control.matches_control_row(table, status))
    )


MIGRATION_STATUS_REPORT_SQL = f"""
SELECT *, {sql.PRIORITY_RANK} AS list_position, {sql.IS_ACTIVE} AS is_active,
       status IS NOT DISTINCT FROM 'COMPLETE' AS is_complete
FROM migration_config"""


def config_set_status(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    commands: Sequence[SetStatus] = EXAMPLE_COMMANDS,
) -> DataFrame:
    """Apply status commands in order and save the control table; ``hits`` counts the commands matching each row."""
    return save_statuses(Warehouse(spark, data_dir, work_dir), commands).rows


CONFIG_SET_STATUS_SQL = """
SELECT * REPLACE (CASE WHEN target_table_name = 'tb_customer' THEN 'INACTIVE'
                       WHEN target_table_name IN ('tb_order', 'no_such_table') THEN 'COMPLETE'
                       WHEN status = 'COMPLETE' THEN 'ACTIVE' ELSE status END AS status),
       CAST(status IS NOT DISTINCT FROM 'COMPLETE' AS INTEGER)
       + CAST(target_table_name IN ('tb_customer', 'tb_order', 'no_such_table') AS INTEGER) AS hits
FROM migration_config"""


def config_register(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    suffixes: Sequence[str] = ("phone", "email"),
) -> DataFrame:
    """Insert and save control rows for tables with phone or email columns. Existing rows are left unchanged."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    candidates = catalog.find_candidates_by_suffix(
        catalog.filter_by_schema(warehouse.read(catalog.COLUMN_CATALOG)), suffixes
    )
    table = warehouse.table(CONTROL_TABLE)
    registered = control.register_tables(table.read(), candidates)
    return table.publish(
        registered, counts={"rows_inserted": F.count_if("inserted")}, notes=["inserted"]
    ).rows


CONFIG_REGISTER_SQL = f"""
SELECT *, false AS inserted FROM migration_config
UNION ALL
SELECT table_name, string_agg(column_name, ',' ORDER BY ordinal_position, column_name), 'ACTIVE', 0, true
FROM {sql.PUBLIC_COLUMNS}
WHERE data_type IN ('text', 'character varying') AND right(column_name, 5) IN ('phone', 'email')
  AND table_name NOT IN (SELECT target_table_name FROM migration_config)
GROUP BY table_name"""


def mark_completed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the control table with the ledger, marking a table complete if its latest step succeeded."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    table = warehouse.table(CONTROL_TABLE)
    control_df = table.read()
    latest_steps = materialize(
        latest_step_per_table(Ledger(warehouse).read(STEPS_TABLE))
    )

    if unregistered := sorted(
        row.table_name
        for row in control.find_unregistered_successes(
            control_df, latest_steps
        ).collect()
    ):
        log.warning(
            "%d tables succeeded that have no control row: %s",
            len(unregistered),
            ", ".join(unregistered),
        )

    audit_columns = ["step_execution_id", "exit_code", "status_before"]
    published_df = table.publish(
        control.mark_succeeded_complete(control_df, latest_steps), notes=audit_columns
    ).rows
    return published_df.select(
        "target_table_name", *audit_columns, F.col("status").alias("status_after")
    )


MARK_COMPLETED_SQL = """
SELECT target_table_name, step_execution_id, exit_code, c.status AS status_before,
       if(exit_code = 'COMPLETED', 'COMPLETE', c.status) AS status_after
FROM migration_config c LEFT JOIN (
    FROM batch_step_execution s ANTI JOIN batch_step_execution r
    ON r.step_name = 'rollback' || s.step_name[length('encryption') + 1:] AND r.step_execution_id > s.step_execution_id
) ON step_name = 'encryptionStep_' || target_table_name
QUALIFY row_number() OVER (PARTITION BY target_table_name ORDER BY step_execution_id DESC) = 1"""
