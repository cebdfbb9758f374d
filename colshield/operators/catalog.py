"""Bulk queries against the database catalogs, covering all tables at once.

The key catalog has one row per constraint column, and the column catalog has one row per table
column. These functions expect both to be filtered to a single schema with ``filter_by_schema``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.cells import MIN_CIPHERTEXT_LENGTH
from colshield.functions.columns import BACKUP_SUFFIX, any_of
from colshield.operators.components import connected_components
from colshield.operators.control import is_active, target_names, with_configured_flag
from colshield.spec import TableSpec

KEY_CATALOG = "key_catalog"
COLUMN_CATALOG = "column_catalog"
DEFAULT_SCHEMA = "public"
TEXT_TYPES = ("text", "character varying")

_COLUMN_JOIN_KEYS = ["table_name", "column_name"]


def filter_by_schema(catalog: DataFrame, schema: str | None = None) -> DataFrame:
    """Filter a catalog to one schema, defaulting to ``public``."""
    return catalog.filter(F.col("table_schema") == (schema or DEFAULT_SCHEMA))


def is_text_column() -> Column:
    """Return whether a column catalog row describes a text column."""
    return F.col("data_type").isin(*TEXT_TYPES)


def get_primary_keys(constraints: DataFrame) -> DataFrame:
    """Return the ordered ``key_columns`` of each ``table_name`` that has a primary key."""
    return (
        _filter_primary_key_columns(constraints)
        .groupBy("table_name")
        .agg(_collect_ordered_names().alias("key_columns"))
    )


def fetch_primary_key(constraints: DataFrame, table_name: str) -> tuple[str, ...]:
    """Collect a table's primary key columns in order, or an empty tuple if it has no primary key."""
    key_columns = _filter_primary_key_columns(constraints).filter(
        F.col("table_name") == table_name
    )
    return tuple(
        name
        for _, name in sorted(
            key_columns.select("ordinal_position", "column_name").collect()
        )
    )


def get_configured_table_keys(control: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return the primary key of every table in the control table, or an empty array if it has none."""
    tables = control.select(F.col("target_table_name").alias("table_name"))
    return tables.join(get_primary_keys(constraints), "table_name", "left").select(
        "table_name",
        F.coalesce("key_columns", F.array()).alias("key_columns"),
        F.col("key_columns").isNotNull().alias("has_key"),
    )


def fetch_target_widths(columns: DataFrame, spec: TableSpec) -> dict[str, int | None]:
    """Collect each target column's declared width in characters. None or a missing entry means unlimited."""
    target_columns = columns.filter(
        (F.col("table_name") == spec.name) & F.col("column_name").isin(*spec.targets)
    )
    return dict(
        target_columns.select("column_name", "character_maximum_length").collect()
    )


def find_candidates_by_suffix(columns: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Return a candidate control row for each table with text columns whose names end in one of ``suffixes``."""
    matched = columns.filter(
        is_text_column()
        & any_of(F.col("column_name").endswith(suffix) for suffix in suffixes)
    )
    return matched.groupBy(F.col("table_name").alias("target_table_name")).agg(
        F.array_join(_collect_ordered_names(), ",").alias("target_column_name")
    )


def run_preflight_checks(
    control: DataFrame, constraints: DataFrame, columns: DataFrame
) -> DataFrame:
    """Validate each configured target for encryption. ``verdict`` is the first failed check, or ``OK``."""
    tables = columns.select("table_name", F.lit(True).alias("table_exists")).distinct()
    target_metadata = (
        _targets(control)
        .join(tables, "table_name", "left")
        .join(get_primary_keys(constraints), "table_name", "left")
        .join(columns, _COLUMN_JOIN_KEYS, "left")
    )
    verdict = (
        F.when(F.col("table_exists").isNull(), "NO_TABLE")
        .when(F.col("key_columns").isNull(), "NO_KEY")
        .when(F.col("column_name").isNull(), "NO_TARGETS")
        .when(F.col("data_type").isNull(), "UNKNOWN_COLUMN")
        .when(F.array_contains("key_columns", F.col("column_name")), "KEY_COLUMN")
        .when(~is_text_column(), "NOT_TEXT")
        .when(F.col("character_maximum_length") < MIN_CIPHERTEXT_LENGTH, "TOO_NARROW")
        .otherwise("OK")
    )
    return target_metadata.select(*_COLUMN_JOIN_KEYS, verdict.alias("verdict")).fillna(
        {"column_name": ""}
    )


def find_missing_backups(control: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the active targets that have no backup column, with the data type the backup requires."""
    required = _targets(control.filter(is_active())).join(columns, _COLUMN_JOIN_KEYS)
    required = required.withColumn(
        "backup_column", F.concat("column_name", F.lit(BACKUP_SUFFIX))
    )
    existing = columns.select("table_name", F.col("column_name").alias("backup_column"))
    missing = required.join(existing, ["table_name", "backup_column"], "left_anti")
    return missing.select(
        *_COLUMN_JOIN_KEYS, "backup_column", "data_type", "character_maximum_length"
    )


def find_width_limited_targets(control: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the active text targets that have a length limit, with that limit as ``declared_width``."""
    limited_columns = columns.filter(
        is_text_column() & F.col("character_maximum_length").isNotNull()
    )
    widths = limited_columns.select(
        *_COLUMN_JOIN_KEYS, F.col("character_maximum_length").alias("declared_width")
    )
    return _targets(control.filter(is_active())).join(widths, _COLUMN_JOIN_KEYS)


def generate_schema_changes(
    backups: DataFrame, required_widths: DataFrame, schema: str | None = None
) -> DataFrame:
    """Generate PostgreSQL DDL that adds missing backup columns and widens columns to their ``needed_width``.

    ``backups`` is the output of ``find_missing_backups``.
    """

    def quote_identifier(name: Column | str) -> Column:
        return F.concat(
            F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')
        )

    def build_ddl(
        df: DataFrame, change_type: str, template: str, *format_args: Column | str
    ) -> DataFrame:
        table_parts = quote_identifier(
            F.lit(schema or DEFAULT_SCHEMA)
        ), quote_identifier("table_name")
        statement = F.format_string(
            f"ALTER TABLE %s.%s {template}", *table_parts, *format_args
        )
        return df.select(
            *_COLUMN_JOIN_KEYS,
            F.lit(change_type).alias("change"),
            "width",
            "basis",
            statement.alias("statement"),
        )

    backups = backups.withColumns(
        {"width": F.col("character_maximum_length"), "basis": F.lit("CATALOG")}
    )
    sql_type = F.concat_ws(
        "", "data_type", F.concat(F.lit("("), F.col("width").cast("string"), F.lit(")"))
    )
    too_narrow = required_widths.filter(
        "needed_width > declared_width"
    ).withColumnRenamed("needed_width", "width")
    add_ddl = build_ddl(
        backups,
        "ADD_BACKUP",
        "ADD COLUMN IF NOT EXISTS %s %s",
        quote_identifier("backup_column"),
        sql_type,
    )
    widen_ddl = build_ddl(
        too_narrow,
        "WIDEN",
        "ALTER COLUMN %s TYPE varchar(%d)",
        quote_identifier("column_name"),
        "width",
    )
    return add_ddl.unionByName(widen_ddl)


def find_foreign_key_groups(constraints: DataFrame, control: DataFrame) -> DataFrame:
    """Group columns that are linked by foreign keys, directly or transitively.

    Encrypting only some columns of a group breaks its joins, so ``must_add`` flags the unconfigured
    columns of every group that has a configured one.
    """
    edges = constraints.filter(F.col("constraint_type") == "FOREIGN KEY")
    edges = edges.dropna(subset=["ref_table_name", "ref_column_name"]).select(
        F.to_json(F.array(*_COLUMN_JOIN_KEYS)).alias("child"),
        F.to_json(F.array("ref_table_name", "ref_column_name")).alias("parent"),
    )
    nodes = edges.select(F.explode(F.array("child", "parent")).alias("node")).distinct()
    name_parts = F.from_json("node", "array<string>")
    members = nodes.join(connected_components(edges), "node", "left").select(
        name_parts[0].alias("table_name"),
        name_parts[1].alias("column_name"),
        F.coalesce("component", "node").alias("group"),
    )
    members = with_configured_flag(members, control).fillna({"configured": False})

    groups = members.groupBy("group").agg(
        F.min(F.concat_ws(".", *_COLUMN_JOIN_KEYS)).alias("group_name"),
        F.count("*").alias("group_size"),
        F.bool_or("configured").alias("any_configured"),
    )
    must_add = F.col("any_configured") & ~F.col("configured")
    grouped = members.join(groups, "group")
    return grouped.select(
        *_COLUMN_JOIN_KEYS,
        "group_name",
        "group_size",
        "configured",
        must_add.alias("must_add"),
    )


def _filter_primary_key_columns(constraints: DataFrame) -> DataFrame:
    return constraints.filter(F.col("constraint_type") == "PRIMARY KEY")


def _collect_ordered_names() -> Column:
    """Aggregate column names in ordinal order. Group size is bounded by one table's column count."""
    return F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name")))[
        "column_name"
    ]


def _targets(control: DataFrame) -> DataFrame:
    """Explode to one row per configured target. A control row with no targets yields a null column name."""
    return control.select(
        F.col("target_table_name").alias("table_name"),
        F.explode_outer(target_names()).alias("column_name"),
    )
