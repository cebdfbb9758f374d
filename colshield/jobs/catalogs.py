"""Jobs that validate the control table against the database catalogs."""

from pyspark.sql import DataFrame, SparkSession

from colshield.functions.ciphers import AesEcb, Cipher
from colshield.jobs import sql
from colshield.jobs.shop import SAMPLE_KEY
from colshield.operators import catalog
from colshield.operators.catalog import COLUMN_CATALOG, KEY_CATALOG, filter_by_schema
from colshield.operators.control import CONTROL_TABLE
from colshield.plans.table import ProtectionConfig
from colshield.plans.widths import compute_needed_widths
from colshield.sources.warehouse import Warehouse


def discover_primary_keys(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Return the ordered primary key columns of each configured table, flagging tables with no primary key."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    constraints = filter_by_schema(warehouse.read(KEY_CATALOG), schema)
    return catalog.get_configured_table_keys(warehouse.read(CONTROL_TABLE), constraints)


DISCOVER_PRIMARY_KEYS_SQL = f"""
SELECT target_table_name AS table_name,
       coalesce(list(column_name ORDER BY ordinal_position, column_name) FILTER (column_name IS NOT NULL), [])
           AS key_columns,
       count(column_name) > 0 AS has_key
FROM migration_config LEFT JOIN {sql.PUBLIC_KEYS} k ON k.table_name = target_table_name GROUP BY target_table_name"""


def config_preflight(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Validate control rows against the catalogs before a run and flag target columns that cannot be encrypted."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    constraints, columns = (
        filter_by_schema(warehouse.read(name), schema)
        for name in (KEY_CATALOG, COLUMN_CATALOG)
    )
    return catalog.run_preflight_checks(
        warehouse.read(CONTROL_TABLE), constraints, columns
    )


CONFIG_PREFLIGHT_SQL = f"""
SELECT target_table_name AS table_name, coalesce(t.column_name, '') AS column_name,
       CASE WHEN target_table_name NOT IN (SELECT table_name FROM {sql.PUBLIC_COLUMNS}) THEN 'NO_TABLE'
            WHEN target_table_name NOT IN (SELECT table_name FROM {sql.PUBLIC_KEYS}) THEN 'NO_KEY'
            WHEN t.column_name IS NULL THEN 'NO_TARGETS'
            WHEN c.column_name IS NULL THEN 'UNKNOWN_COLUMN'
            WHEN EXISTS (FROM {sql.PUBLIC_KEYS} k WHERE k.table_name = t.table_name AND k.column_name = t.column_name)
                THEN 'KEY_COLUMN'
            WHEN data_type NOT IN ('text', 'character varying') THEN 'NOT_TEXT'
            WHEN character_maximum_length < 24 THEN 'TOO_NARROW'
            ELSE 'OK' END AS verdict
FROM migration_config
LEFT JOIN {sql.TARGETS} t ON t.table_name = target_table_name
LEFT JOIN {sql.PUBLIC_COLUMNS} c ON c.table_name = t.table_name AND c.column_name = t.column_name"""


def missing_backup_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Return the active target columns that have no backup column, with the data type each backup requires."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return catalog.find_missing_backups(
        warehouse.read(CONTROL_TABLE),
        filter_by_schema(warehouse.read(COLUMN_CATALOG), schema),
    )


MISSING_BACKUP_COLUMNS_SQL = f"""
SELECT table_name, column_name, column_name || '_bak' AS backup_column, data_type, character_maximum_length
FROM {sql.TARGETS} t JOIN {sql.PUBLIC_COLUMNS} USING (table_name, column_name)
WHERE table_name IN (SELECT target_table_name FROM migration_config WHERE {sql.IS_ACTIVE})
  AND NOT EXISTS (FROM {sql.PUBLIC_COLUMNS} b
                  WHERE b.table_name = t.table_name AND b.column_name = t.column_name || '_bak')"""


def plan_schema_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Generate the DDL needed before a run to add backup columns and widen columns to fit the ciphertext.

    Each active target column is sized for ``cipher``, which defaults to deterministic AES with the sample key.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    control_df = warehouse.read(CONTROL_TABLE)
    columns = filter_by_schema(warehouse.read(COLUMN_CATALOG), schema)
    protection = ProtectionConfig(cipher or AesEcb(SAMPLE_KEY))
    needed_widths = compute_needed_widths(
        warehouse, catalog.find_width_limited_targets(control_df, columns), protection
    )
    return catalog.generate_schema_changes(
        catalog.find_missing_backups(control_df, columns), needed_widths, schema
    )


def foreign_key_closure(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Find groups of columns that are transitively linked by foreign keys and must be encrypted together."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return catalog.find_foreign_key_groups(
        filter_by_schema(warehouse.read(KEY_CATALOG), schema),
        warehouse.read(CONTROL_TABLE),
    )


FOREIGN_KEY_CLOSURE_SQL = f"""
WITH RECURSIVE declared AS (
    SELECT [table_name, column_name] AS child, [ref_table_name, ref_column_name] AS parent FROM key_catalog
    WHERE table_schema = 'public' AND constraint_type = 'FOREIGN KEY'
      AND ref_table_name IS NOT NULL AND ref_column_name IS NOT NULL),
links AS (SELECT child AS node, parent AS other FROM declared UNION SELECT parent, child FROM declared),
reach AS (
    SELECT node, node AS member FROM links
    UNION SELECT reach.node, links.other FROM reach JOIN links ON links.node = reach.member),
listed AS (SELECT [table_name, column_name] AS node FROM {sql.TARGETS}),
summary AS (
    SELECT node, min(array_to_string(member, '.')) AS group_name, count(*) AS group_size,
           bool_or(node IN (FROM listed)) AS configured, bool_or(member IN (FROM listed)) AS any_configured
    FROM reach GROUP BY node)
SELECT node[1] AS table_name, node[2] AS column_name, group_name, group_size, configured,
       any_configured AND NOT configured AS must_add
FROM summary"""
