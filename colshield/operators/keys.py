"""Primary and foreign key validation, and key range partitioning."""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colshield.errors import InvalidPrimaryKeyError
from colshield.functions.cells import is_blank, is_pending
from colshield.functions.columns import (
    any_null,
    any_of,
    column,
    resolve_columns,
    row_key,
)
from colshield.operators.ordering import with_position, with_rank, with_running_total
from colshield.sources.storage import materialize, create_small_dataframe
from colshield.spec import TableSpec

SKETCH_ACCURACY = 10_000
MAX_BINARY_SEARCH_RANGES = 2**16
MAX_PARTS = 2**20
_MAX_EXACT_DOUBLE = 2**53
# Tie-breaker for equal keys: range starts sort before data rows, and range ends sort after them.
_BOUND_OFFSETS = {"first": -1, "last": 1}


def key_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key value that contains a null (``NULL_KEY``) or is duplicated (``REPEATED_KEY``)."""
    key_counts = rows.groupBy(*map(column, spec.keys)).agg(
        F.count("*").alias("row_count")
    )
    has_null = any_null(spec.keys)
    return key_counts.filter(has_null | (F.col("row_count") > 1)).select(
        row_key(spec.keys).alias("row_key"),
        F.when(has_null, "NULL_KEY").otherwise("REPEATED_KEY").alias("problem"),
        "row_count",
    )


def validate_primary_key(rows: DataFrame, spec: TableSpec) -> None:
    """Raise an error if the primary key has nulls or duplicates. Only the key columns are read and shuffled."""
    if violation_count := key_violations(rows, spec).count():
        raise InvalidPrimaryKeyError(
            f"{violation_count} key values of {spec.name} are null or repeated"
        )


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the child rows whose foreign key matches a parent, contains a null, or has no matching parent.

    Rows are aggregated by key before the join, so a parent with many children does not cause skew.
    """
    key_counts = child_df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    joined_df = key_counts.join(
        parent_df.select(*keys, F.lit(True).alias("_found")), list(keys), "left"
    )
    is_orphan = F.col("_found").isNull() & ~any_null(keys)

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

    return joined_df.agg(
        count_rows_where(F.col("_found")).alias("matched_rows"),
        count_rows_where(any_null(keys)).alias("null_key_rows"),
        count_rows_where(is_orphan).alias("orphaned_rows"),
        F.count_if(is_orphan).alias("missing_parents"),
    )


def scan_in_key_order(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the keys (as ``pk_<name>``) and targets, and add the row number in key order as ``scan_position``."""
    key_cols = {
        f"pk_{key.lower()}": column(key)
        for key in resolve_columns(spec.keys, rows.columns)
    }
    target_cols = map(column, resolve_columns(spec.targets, rows.columns))
    projected_df = rows.select(
        *[key.alias(name) for name, key in key_cols.items()], *target_cols
    )
    return with_position(projected_df, "scan_position", list(key_cols))


def split_into_equal_ranges(
    rows: DataFrame, keys: Sequence[str], range_size: int
) -> DataFrame:
    """Split the sorted keys into ranges of exactly ``range_size`` rows. The last range may be smaller."""
    position = F.col("_position")
    offset = (position - 1) % range_size
    numbered_df = with_position(
        rows.select(*keys), "_position", keys, total_as="_total"
    )
    bounds_df = numbered_df.filter(
        (offset == 0) | (offset == range_size - 1) | (position == F.col("_total"))
    )
    range_no = ((position - 1 - offset) / range_size).cast("bigint") + 1
    return bounds_df.groupBy(range_no.alias("range_no")).agg(
        *[F.min_by(key, position).alias(f"first_{key}") for key in keys],
        *[F.max_by(key, position).alias(f"last_{key}") for key in keys],
        (F.max(position) - F.min(position) + 1).alias("row_count"),
    )


def get_fractional_range(
    rows: DataFrame, keys: Sequence[str], start: float, end: float
) -> DataFrame:
    """Return the key range covering the rows whose 0-based index in key order is ``start * n <= i < end * n``."""
    numbered_df = with_position(
        rows.select(*map(column, keys)), "_position", keys, total_as="_total"
    )
    index, (low, high) = F.col("_position") - 1, (
        F.col("_total") * Decimal(str(frac)) for frac in (start, end)
    )
    key = F.struct(*map(column, keys))
    bound_aggs = {"first": F.min, "last": F.max}
    bounds = [
        agg_fn(key)[name].alias(f"{bound}_{name}")
        for bound, agg_fn in bound_aggs.items()
        for name in keys
    ]
    return numbered_df.filter((low <= index) & (index < high)).agg(*bounds)


def find_pending_ranges(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the maximal contiguous key ranges of rows that have a pending target (gaps and islands).

    Only a protected row ends a range; rows whose targets are all blank are ignored. Pending rows are
    grouped into ranges by the running count of protected rows before them.
    """
    targets = [column(target) for target in spec.targets]
    # Flag blank rows as null instead of filtering them out, so that sampling reads only the key columns.
    pending = F.when(any_of(map(is_pending, targets)), True).when(
        any_of(~is_blank(cell) for cell in targets), False
    )
    flagged_df = rows.select(*spec.keys, pending.alias("_open"))
    islands_df = with_running_total(
        flagged_df, "_stretch", F.col("_open").eqNullSafe(False).cast("int"), spec.keys
    )

    key = F.struct(*spec.keys) if len(spec.keys) > 1 else column(spec.keys[0])
    pending_groups = islands_df.filter("_open").groupBy("_stretch")
    return pending_groups.agg(
        *[F.min_by(name, key).alias(f"first_{name}") for name in spec.keys],
        *[F.max_by(name, key).alias(f"last_{name}") for name in spec.keys],
        F.count("*").alias("row_count"),
    ).drop("_stretch")


class KeyRanges:
    """A collection of inclusive key ranges, each from ``first_<key>`` to ``last_<key>``.

    Ranges may overlap or repeat; a range that is reversed or has a null bound is empty. An interval overlaps a range
    if more ranges have started by its upper bound than have ended before its lower bound. Up to ``max_search_ranges``
    ranges are collected to the driver and binary searched without a shuffle. Above that limit, a sweep line over the
    union of range bounds and rows computes the same counts with running totals.
    """

    def __init__(
        self,
        ranges: DataFrame,
        key: StructType,
        max_search_ranges: int = MAX_BINARY_SEARCH_RANGES,
    ):
        def build_bound_struct(bound: str) -> Column:
            return F.struct(
                *[
                    column(f"{bound}_{f.name}").cast(f.dataType).alias(f.name)
                    for f in key
                ]
            ).alias(bound)

        self._keys = key.names
        non_null_df = ranges.filter(
            ~any_null(
                f"{bound}_{name}" for bound in _BOUND_OFFSETS for name in key.names
            )
        )
        self._proper = non_null_df.select(
            *map(build_bound_struct, _BOUND_OFFSETS)
        ).filter(F.col("first") <= F.col("last"))
        self._fetched = self._proper.limit(max_search_ranges + 1).toArrow()
        self.searchable = len(self._fetched) <= max_search_ranges

    def flag_rows(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether the row's key falls within any range."""
        if self.searchable:
            return self._searched(rows, output_col, self._keys, self._keys)
        events_df = rows.withColumn("_turn", F.lit(0))
        for bound, offset in _BOUND_OFFSETS.items():
            bounds_df = self._proper.select(f"{bound}.*", F.lit(offset).alias("_turn"))
            events_df = events_df.unionByName(bounds_df, allowMissingColumns=True)
        counts_df = with_running_total(
            events_df, "_open", -F.col("_turn"), [*self._keys, "_turn"]
        ).filter(F.col("_turn") == 0)
        return counts_df.withColumn(output_col, F.col("_open") > 0).drop(
            "_turn", "_open"
        )

    def flag_overlaps(self, intervals_df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether the interval ``first_<key>`` to ``last_<key>`` overlaps any range."""
        lower_cols, upper_cols = (
            [f"{bound}_{key}" for key in self._keys] for bound in _BOUND_OFFSETS
        )
        if self.searchable:
            return self._searched(intervals_df, output_col, lower_cols, upper_cols)
        for count_col, bound, sort_cols in ("_begun", "first", upper_cols), (
            "_ended",
            "last",
            lower_cols,
        ):
            bounds_df = (
                self._proper.select(f"{bound}.*")
                .toDF(*sort_cols)
                .withColumn("_turn", F.lit(_BOUND_OFFSETS[bound]))
            )
            events_df = intervals_df.withColumn("_turn", F.lit(0)).unionByName(
                bounds_df, allowMissingColumns=True
            )
            counts_df = with_running_total(
                events_df, count_col, F.abs("_turn"), [*sort_cols, "_turn"]
            )
            intervals_df = materialize(
                counts_df.filter(F.col("_turn") == 0).drop("_turn")
            )
        return _with_open_range_flag(intervals_df, output_col)

    def _searched(
        self,
        rows: DataFrame,
        output_col: str,
        lower_cols: Sequence[str],
        upper_cols: Sequence[str],
    ) -> DataFrame:
        bound_tables = (
            pa.Table.from_struct_array(bound.combine_chunks())
            for bound in self._fetched.columns
        )
        starts, ends = (
            table.sort_by([(i, "ascending") for i in range(len(lower_cols))])
            for table in bound_tables
        )
        ranked_df = with_rank(
            with_rank(rows, "_begun", upper_cols, starts),
            "_ended",
            lower_cols,
            ends,
            strictly=True,
        )
        return _with_open_range_flag(ranked_df, output_col)


def with_range_flag(
    rows: DataFrame,
    output_col: str,
    keys: Sequence[str],
    ranges: DataFrame,
    max_search_ranges: int = MAX_BINARY_SEARCH_RANGES,
) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in any of ``ranges`` (see ``KeyRanges``)."""
    return KeyRanges(
        ranges, rows.select(*map(column, keys)).schema, max_search_ranges
    ).flag_rows(rows, output_col)


def with_part_number(
    rows: DataFrame, output_col: str, keys: Sequence[str], num_parts: int
) -> DataFrame:
    """Split the rows into ``num_parts`` equal parts in key order and add each row's 1-based part number.

    With ``n`` rows, the row at 0-based index ``i`` is in part ``num_parts * i // n + 1``; rows with the same key stay
    together. Only the keys are shuffled, to find the exact boundaries. Rows are then assigned by binary search.
    """
    if not 0 < num_parts <= MAX_PARTS:
        raise ValueError(f"a table can be cut into 1 to {MAX_PARTS} parts")

    def get_part_index(row_index: Column) -> Column:
        return F.call_function(
            "div", row_index.cast("decimal(19,0)") * num_parts, F.col("_total")
        )

    numbered_df = with_position(
        rows.select(*map(column, keys)), "_position", keys, total_as="_total"
    )
    num_starts = get_part_index(F.col("_position") - 1) - get_part_index(
        F.greatest(F.col("_position") - 2, F.lit(0))
    )
    boundaries = numbered_df.withColumn(
        "_position", F.explode(F.array_repeat("_position", num_starts.cast("int")))
    ).toArrow()
    return with_rank(
        rows, output_col, keys, boundaries.sort_by("_position").select(list(keys))
    ).withColumn(output_col, F.col(output_col) + 1)


def approximate_boundaries(rows: DataFrame, key: str, ranges: int) -> DataFrame:
    """Return the ``ranges - 1`` values of an integer key that split the rows into roughly equal ranges.

    Uses a mergeable quantile sketch built in one scan. The sketch stores doubles, so this falls back to
    exact ranking when keys are too large to be represented without losing precision.
    """
    quantiles = [boundary / ranges for boundary in range(1, ranges)]
    row_count, min_key, max_key, upper_bounds = rows.agg(
        F.count(key),
        F.min(key),
        F.max(key),
        F.percentile_approx(key, quantiles, SKETCH_ACCURACY),
    ).first()
    if row_count and max(-min_key, max_key) > _MAX_EXACT_DOUBLE:
        positions = [
            -(-boundary * row_count // ranges) for boundary in range(1, ranges)
        ]
        numbered_df = with_position(rows.select(key).dropna(), "_position", [key])
        key_by_position = dict(
            numbered_df.filter(F.col("_position").isin(positions))
            .select("_position", key)
            .collect()
        )
        upper_bounds = [key_by_position[position] for position in positions]

    records = [
        {
            "boundary_no": boundary_no,
            f"upper_{key}": upper_bound,
            "total_rows": row_count,
        }
        for boundary_no, upper_bound in enumerate(upper_bounds or [], start=1)
    ]
    return create_small_dataframe(
        rows.sparkSession,
        records,
        f"boundary_no int, `upper_{key}` bigint, total_rows bigint",
    )


def _with_open_range_flag(rows: DataFrame, output_col: str) -> DataFrame:
    return rows.withColumn(output_col, F.col("_begun") > F.col("_ended")).drop(
        "_begun", "_ended"
    )
