"""DuckDB SQL fragments shared by the reference queries that specify each job's expected output."""

from collections.abc import Callable, Iterable, Sequence

from colshield.jobs.shop import TABLES
from colshield.spec import TableSpec

IS_ACTIVE = "(status IS NULL OR status = 'ACTIVE')"
PRIORITY_RANK = "CAST(row_number() OVER (ORDER BY priority NULLS LAST, target_table_name) AS INTEGER)"
PUBLIC_COLUMNS = "(SELECT * FROM column_catalog WHERE table_schema = 'public')"
PUBLIC_KEYS = "(SELECT * FROM key_catalog WHERE table_schema = 'public' AND constraint_type = 'PRIMARY KEY')"
LISTED_NAMES = r"""list_filter(
    list_transform(string_split(target_column_name, ','),
                   lambda name: regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
    lambda name: name <> '')"""
TARGETS = f"""(
    SELECT DISTINCT table_name, lower(name) AS column_name
    FROM (SELECT target_table_name AS table_name, unnest({LISTED_NAMES}) AS name FROM migration_config))"""


def blank(cell: str) -> str:
    return rf"({cell} IS NULL OR regexp_full_match({cell}, '[\x00-\x20]*'))"


def marked(cell: str) -> str:
    return f"coalesce(starts_with({cell}, '[ENCRYPTED]'), false)"


def shaped(cell: str) -> str:
    return (
        f"coalesce(regexp_full_match({cell}, '[A-Za-z0-9+/=]{{24,}}') "
        f"AND (length({cell}) % 4 = 0 OR ends_with({cell}, '=')) "
        f"AND regexp_matches({cell}, '[A-Z]') AND regexp_matches({cell}, '[0-9]'), false)"
    )


def pending(cell: str) -> str:
    return f"(NOT ({blank(cell)} OR {marked(cell)} OR {shaped(cell)}))"


def count_matching(predicate: Callable[[str], str], columns: Iterable[str]) -> str:
    """Build an expression that counts how many of a row's ``columns`` satisfy ``predicate``."""
    return (
        "("
        + " + ".join(f"CAST({predicate(column)} AS INTEGER)" for column in columns)
        + ")"
    )


def with_markers(
    targets: Iterable[str], predicate: Callable[[str], str] = pending
) -> str:
    """Build a select list of the target columns, adding the placeholder prefix to values matching ``predicate``."""
    return ", ".join(
        f"CASE WHEN {predicate(t)} THEN '[ENCRYPTED]' || {t} ELSE {t} END AS {t}"
        for t in targets
    )


def step_counts(targets: Iterable[str]) -> str:
    """Build a select list of a migration step's read, write, filter and encrypted cell counts."""
    pending_count = count_matching(pending, targets)
    return (
        f"count(*) AS read_count, count(*) FILTER ({pending_count} > 0) AS write_count, "
        f"count(*) FILTER ({pending_count} = 0) AS filter_count, CAST(coalesce(sum({pending_count}), 0) AS BIGINT) AS cells_encrypted"
    )


def row_key(key_columns: Sequence[str]) -> str:
    key_value_pairs = " || ', ' || ".join(
        f"'{key}=' || coalesce(CAST({key} AS VARCHAR), 'null')" for key in key_columns
    )
    return f"'{{' || {key_value_pairs} || '}}'"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def target_cells(specs: Iterable[TableSpec] = TABLES, also: str = "NULL") -> str:
    """Build a subquery that unpivots the target columns to ``table_name``, ``row_key``, ``column_name``, ``cell``."""
    queries = (
        f"SELECT '{spec.name}' AS table_name, {row_key(spec.keys)} AS row_key, '{target}' AS column_name, "
        f"{target} AS cell, {also} FROM {spec.name}"
        for spec in specs
        for target in spec.targets
    )
    return f"({union_all(queries)})"


TABLE_COUNTS = union_all(
    f"SELECT '{s.name}' AS table_name, {step_counts(s.targets)} FROM {s.name}"
    for s in TABLES
)

PATCH_ENTRIES = """(
    SELECT * EXCLUDE (entry), entry.column_name, entry.new_value
    FROM (SELECT * EXCLUDE (column_updates, issued_at), unnest(column_updates) AS entry,
                 CAST(generate_subscripts(column_updates, 1) AS INTEGER) AS entry_no
          FROM (SELECT DISTINCT * FROM row_patch)))"""


def latest_patch_entries(spec: TableSpec, target: str) -> str:
    """Build a subquery that selects each row's latest applicable patch entry for the ``target`` column."""
    key_columns = ", ".join(spec.keys)
    return f"""(
    SELECT {key_columns}, new_value, patch_id FROM {PATCH_ENTRIES}
    WHERE table_name = '{spec.name}' AND column_name = '{target}' AND new_value <> 'NULL_MARKED'
    QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY patch_id DESC, entry_no DESC) = 1)"""
