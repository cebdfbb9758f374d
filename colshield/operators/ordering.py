"""Distributed row numbers and running totals for windows that are too large for one task.

A regular window processes an entire table, or an entire skewed group, in one task. This module range
partitions the rows into *slices* at sampled keys. Each slice runs its own window and adds the total of
the preceding slices. A row's slice depends only on its key, so task retries are deterministic and
nothing needs to be persisted. The sample affects only how balanced the slices are, never the result.
The rows are shuffled once.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from colshield.functions.columns import column
from colshield.session import get_shuffle_partitions

MAX_SLICES = 2**16
SLICES_PER_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 20


def with_running_total(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    total_as: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``amount``, including the current row, in ascending order within each group.

    ``total_as`` names an optional column for the group total. ``amount`` must not be null, and
    ``order_by`` should be unique within a group because tied rows cannot be split across slices.
    """
    group_cols = [column(group) for group in partition_by]
    sliced_df = _with_slice(
        rows.withColumn("_amount", amount), [*partition_by, *order_by]
    )
    join_key = F.struct("_slice", *group_cols)
    amount_sum = F.sum("_amount")

    # A group needs offsets from other slices only if it spans a boundary, and at most one group spans each boundary.
    # The broadcast table therefore has fewer than 2 * MAX_SLICES rows, regardless of the number of groups.
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        sliced_df.groupBy("_slice", *group_cols)
        .agg(amount_sum.alias("_amount"))
        .select(
            join_key.alias("_part"),
            (amount_sum.over(group_window.orderBy("_slice")) - F.col("_amount")).alias(
                "_before"
            ),
            (amount_sum.over(group_window) - F.col("_amount")).alias("_outside"),
            F.count("*").over(group_window).alias("_parts"),
        )
        .filter(F.col("_parts") > 1)
    )

    slice_window = Window.partitionBy("_slice", *group_cols)
    running_window = slice_window.orderBy(*map(column, order_by)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed_df = sliced_df.withColumns(
        {
            "_so_far": amount_sum.over(running_window),
            "_inside": amount_sum.over(slice_window),
        }
    )
    result_cols = [
        (F.col("_so_far") + F.coalesce("_before", F.lit(0))).alias(output_col)
    ]
    if total_as:
        result_cols.append(
            (F.col("_inside") + F.coalesce("_outside", F.lit(0))).alias(total_as)
        )
    joined_df = summed_df.join(
        F.broadcast(offsets_df), join_key == F.col("_part"), "left"
    )
    return joined_df.select(*map(column, rows.columns), *result_cols)


def with_position(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    total_as: str | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers per group. ``total_as`` names an optional column for the group size."""
    return with_running_total(
        rows, output_col, F.lit(1), order_by, partition_by, total_as
    )


def top(rows: DataFrame, limit: int, *order: Column) -> DataFrame:
    """Return the top ``limit`` rows, numbered in ``list_position``. Each task emits only its local top rows."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn("list_position", F.row_number().over(Window.orderBy(*order)))
    )


def with_rank(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    boundaries: pa.Table,
    strictly: bool = False,
) -> DataFrame:
    """Add the number of ``boundaries`` that are <= the row's key (< if ``strictly``), using a binary search.

    The boundaries must be in ascending order. They are embedded in the query plan, so the caller must limit
    their number.
    """
    if not boundaries.num_rows:
        return rows.withColumn(output_col, F.lit(0))
    key_cols = [column(key).alias(f"key_{i}") for i, key in enumerate(order_by)]
    key_type = rows.select(*key_cols).schema.toNullable()
    depth = boundaries.num_rows.bit_length()
    tree = boundaries.take(
        [min(i, boundaries.num_rows - 1) for i in range(2**depth - 1)]
    )
    tree = tree.rename_columns(key_type.names).to_struct_array().combine_chunks()

    schema = StructType().add("midpoints", ArrayType(key_type))
    ranked_df = rows.withColumns({"_key": F.struct(*key_cols), output_col: F.lit(0)})
    key, rank = F.col("_key"), F.col(output_col)
    for level in range(depth):
        stride = 2 ** (depth - level)
        midpoints = tree[stride // 2 - 1 :: stride]
        midpoint_array = pa.ListArray.from_arrays([0, len(midpoints)], midpoints)
        midpoint = rows.sparkSession.createDataFrame(
            pa.table({"midpoints": midpoint_array}), schema
        ).scalar()[rank]
        ranked_df = ranked_df.withColumn(
            output_col,
            2 * rank + (key > midpoint if strictly else key >= midpoint).cast("int"),
        )
    # Each level references the previous one twice, so a pushed-down predicate would double in size at every level.
    # The explode blocks predicate pushdown, because Spark never pushes a filter on a generator's output below it.
    return ranked_df.withColumn(
        output_col, F.explode(F.array(F.least(rank, F.lit(boundaries.num_rows))))
    ).drop("_key")


def _with_slice(rows: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add a ``_slice`` index that is monotonically non-decreasing in ``sort_cols`` order."""
    depth = (
        min(
            MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        )
        - 1
    ).bit_length()
    keys_df = rows.select(
        *[column(name).alias(f"key_{i}") for i, name in enumerate(sort_cols)]
    )
    return with_rank(
        rows, "_slice", sort_cols, _sample_slice_boundaries(keys_df, 2**depth)
    )


def _sample_slice_boundaries(keys_df: DataFrame, num_slices: int) -> pa.Table:
    """Return ``num_slices - 1`` ascending boundaries that split ``keys_df`` into roughly equal slices.

    They are drawn from a sample whose size depends only on ``num_slices``. An empty table has no boundaries.
    """
    fraction = min(1.0, num_slices * SAMPLED_ROWS_PER_SLICE / max(keys_df.count(), 1))
    sample = keys_df.sample(fraction, seed=0).toArrow()
    if not sample.num_rows:
        return sample
    sorted_sample = sample.sort_by(
        [(name, "ascending") for name in keys_df.columns], null_placement="at_start"
    )
    return sorted_sample.take(
        [i * sample.num_rows // num_slices for i in range(1, num_slices)]
    )
