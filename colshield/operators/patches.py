"""Apply patches (keyed cell updates) to a table.

A patch has a ``patch_id`` (higher is later), a ``table_name``, the key columns of the row to update,
and ``column_updates``: a list of ``(column_name, new_value)``. Patches are aggregated to one row per
key before they are joined to the table. Map-side partial aggregation keeps a row with many patches
from becoming a hot key, and the subsequent join cannot fan out or be skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.columns import (
    any_null,
    any_of,
    column,
    require_new_columns,
    row_key,
)
from colshield.operators.layout import Tables, unpivot_columns, union_all
from colshield.operators.skew import salted_join
from colshield.spec import TableSpec

# Sentinel ``new_value`` that leaves the cell unchanged.
SKIP_UPDATE_SENTINEL = "NULL_MARKED"


def source_name(target: str) -> str:
    """Return the name of the lineage column that holds the ID of the patch that last updated ``target``."""
    return f"{target}_patch_id"


def explode_cell_writes(patches: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one deduplicated row per entry that writes a value, numbered by its position in ``column_updates``."""
    entries_df = patches.select(
        "*", F.posexplode("column_updates").alias("place", "entry")
    )
    writes_df = entries_df.filter(_is_update_value(F.col("entry.new_value")))
    entry_no = (F.col("place") + 1).alias("entry_no")
    return writes_df.select(
        "patch_id", entry_no, "table_name", *key_columns, "entry.*"
    ).distinct()


def extract_cell_updates(patches: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest patched value and its source patch ID for each key and target of one table."""
    values = {
        target: _last_update_value(target, values_only=True) for target in spec.targets
    }
    updates_df = _filter_table_patches(patches, spec).withColumns(values)
    source_cols = {
        source_name(t): F.when(column(t).isNotNull(), F.col("patch_id"))
        for t in spec.targets
    }
    return merge_cell_updates(updates_df.withColumns(source_cols), spec)


def merge_cell_updates(updates_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge ``extract_cell_updates`` results to one row per key, taking each cell from the highest patch ID."""
    agg_exprs = []
    for target in spec.targets:
        patch_id = column(source_name(target))
        agg_exprs += [
            F.max_by(column(target), patch_id).alias(target),
            F.max(patch_id).alias(source_name(target)),
        ]
    return updates_df.groupBy(*spec.keys).agg(*agg_exprs)


def apply_cell_updates(
    rows: DataFrame, updates_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Apply the cell updates and record each cell's source patch ID in its ``source_name`` column.

    If ``rows`` already has patch IDs from an earlier call, a cell is overwritten only by a later patch.
    """
    source_cols = {target: source_name(target) for target in spec.targets}
    rows = rows.withColumns(
        {
            s: F.lit(None).cast("bigint")
            for s in source_cols.values()
            if s not in rows.columns
        }
    )
    update_structs_df = updates_df.select(
        *spec.keys, F.struct(*spec.targets, *source_cols.values()).alias("_offer")
    )

    update, assignments = F.col("_offer"), {}
    for target, source_col in source_cols.items():
        is_newer = F.coalesce(
            update[source_col] > column(source_col), update[source_col].isNotNull()
        )
        assignments[target] = F.when(is_newer, update[target]).otherwise(column(target))
        assignments[source_col] = F.greatest(update[source_col], column(source_col))
    return (
        rows.join(update_structs_df, list(spec.keys), "left")
        .withColumns(assignments)
        .select(*map(column, rows.columns))
    )


def was_patched(spec: TableSpec) -> Column:
    """Return whether a row produced by ``apply_cell_updates`` has at least one patched cell."""
    return any_of(column(source_name(target)).isNotNull() for target in spec.targets)


def patched_cells(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per cell updated by ``apply_cell_updates``, with its final value and source patch ID."""
    cells_df = unpivot_columns(
        rows.filter(was_patched(spec)),
        spec.targets,
        lambda target: {
            "final_value": column(target),
            "patch_id": column(source_name(target)),
        },
        [row_key(spec.keys).alias("row_key")],
    )
    return cells_df.filter(F.col("patch_id").isNotNull())


def overwrite_targets(
    rows: DataFrame, patches: DataFrame, spec: TableSpec
) -> DataFrame:
    """Overwrite all targets with the values from each row's latest patch, and add a ``matched`` flag.

    Unlike ``apply_cell_updates``, this also writes nulls and the skip sentinel, and a target that the
    patch omits is set to null.
    """
    require_new_columns(rows, "matched")
    values = F.struct(
        *[
            _last_update_value(target, values_only=False).alias(target)
            for target in spec.targets
        ]
    )
    latest_df = (
        _filter_table_patches(patches, spec)
        .groupBy(*spec.keys)
        .agg(F.max_by(values, "patch_id").alias("_offer"))
    )

    is_matched = F.col("_offer").isNotNull()
    assignments = {
        t: F.when(is_matched, F.col("_offer")[t]).otherwise(column(t))
        for t in spec.targets
    }
    updated_df = rows.join(latest_df, list(spec.keys), "left").withColumns(assignments)
    return updated_df.select(*map(column, rows.columns), is_matched.alias("matched"))


def detect_conflicts(
    patches: DataFrame, tables: Tables, updated_at_col: str = "updated_at"
) -> DataFrame:
    """Validate each patch against the stored tables: ``UNKNOWN_TABLE``, ``NULL_KEY``, ``NO_ROW``, ``STALE`` or ``OK``.

    A patch is stale if its row's ``updated_at_col`` is later than the patch's ``issued_at``.
    """
    unknown_table_df = patches.filter(
        ~F.col("table_name").isin([spec.name for spec in tables])
    )
    result_dfs = [
        unknown_table_df.select(
            "patch_id", "table_name", F.lit("UNKNOWN_TABLE").alias("verdict")
        ).distinct()
    ]

    for spec, rows in tables.items():
        table_patches = patches.filter(F.col("table_name") == spec.name)
        table_patches = table_patches.select(
            "patch_id", "table_name", "issued_at", *spec.keys
        )
        updated_at = (
            column(updated_at_col) if updated_at_col in rows.columns else F.lit(None)
        )
        stored_df = rows.select(
            *spec.keys, updated_at.alias("_edited_at"), F.lit(True).alias("_found")
        )
        status = (
            F.when(any_null(spec.keys), "NULL_KEY")
            .when(F.col("_found").isNull(), "NO_ROW")
            .when(F.col("_edited_at") > F.col("issued_at"), "STALE")
            .otherwise("OK")
        )
        joined_df = salted_join(
            table_patches.distinct(),
            stored_df,
            spec.keys,
            spread_by=["patch_id"],
            sample_of=table_patches,
        )
        result_dfs.append(
            joined_df.select("patch_id", "table_name", status.alias("verdict"))
        )
    return union_all(result_dfs)


def _filter_table_patches(patches: DataFrame, spec: TableSpec) -> DataFrame:
    table_patches = patches.filter(
        (F.col("table_name") == spec.name) & ~any_null(spec.keys)
    )
    return table_patches.select(*spec.keys, "patch_id", "column_updates")


def _last_update_value(target: str, values_only: bool) -> Column:
    """Return the ``new_value`` of a patch's last entry for ``target``, or null if there is none."""

    def is_applicable(entry: Column) -> Column:
        matches_target = entry["column_name"] == target
        return (
            matches_target & _is_update_value(entry["new_value"])
            if values_only
            else matches_target
        )

    return F.try_element_at(F.filter("column_updates", is_applicable), F.lit(-1))[
        "new_value"
    ]


def _is_update_value(new_value: Column) -> Column:
    return new_value.isNotNull() & (new_value != SKIP_UPDATE_SENTINEL)
