"""Helpers to union, unpivot, aggregate and repartition DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.columns import column
from colshield.spec import TableSpec

Tables = Mapping[TableSpec, DataFrame]

_MAX_TASKS_PER_SPLIT = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_per_table(
    tables: Tables, transform: Callable[[DataFrame, TableSpec], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each table and union the results, with ``table_name`` as the first column."""
    return union_all(
        transform(rows, spec).select(F.lit(spec.name).alias("table_name"), "*")
        for spec, rows in tables.items()
    )


def unpivot_columns(
    rows: DataFrame,
    column_names: Sequence[str],
    build_fields: Callable[[str], Mapping[str, Column]],
    id_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot to one row per named column, with ``id_cols``, ``column_name`` and the fields from ``build_fields``."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[value.alias(f) for f, value in build_fields(name).items()]
        )
        for name in column_names
    ]
    return rows.select(*id_cols, F.inline(F.array(*structs)))


def cells(
    rows: DataFrame, column_names: Sequence[str], id_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot the named columns to one row per cell, with ``id_cols``, ``column_name`` and ``cell``."""
    return unpivot_columns(
        rows, column_names, lambda name: {"cell": column(name)}, id_cols
    )


def summarise_columns(
    rows: DataFrame,
    column_names: Sequence[str],
    build_aggs: Callable[[Column], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate every named column in one scan, returning one row per column and group.

    Aggregation runs in wide format, so only the results are unpivoted. Without ``by``, an empty table
    still returns one row per column.
    """
    agg_exprs = [
        F.struct(
            *[value.alias(f) for f, value in build_aggs(column(name)).items()]
        ).alias(name)
        for name in column_names
    ]
    aggregated_df = rows.groupBy(*by).agg(*agg_exprs)
    fields = aggregated_df.schema[column_names[0]].dataType.names
    return unpivot_columns(
        aggregated_df,
        column_names,
        lambda name: {f: column(name)[f] for f in fields},
        by,
    )


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use most of the cluster's cores.

    AES costs several times as much per cell as a shuffle, so this is worthwhile for a table stored in
    only a few files. A large table already has enough input splits and is returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = rows.rdd.getNumPartitions()
    return (
        rows.repartition(min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT))
        if 0 < 2 * num_splits <= num_cores
        else rows
    )
