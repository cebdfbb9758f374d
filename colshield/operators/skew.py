"""Salted joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.functions.columns import any_null
from colshield.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
SPLITS_PER_PARTITION = 8


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with few rows per key. Right and full joins are not supported.

    Rows with a hot or null key are salted across several tasks, and only the hot keys' rows in ``lookup_df``
    are replicated. Adaptive query execution cannot handle this skew when ``lookup_df`` is an aggregate. The
    salt is a hash of the ``spread_by`` columns, which should distinguish rows with the same key, so
    partitioning is deterministic across task retries.

    Hot keys are detected by sampling ``df``, or ``sample_of`` if given, which should have the same keys and be
    cheaper to compute. Keys missed by the sample are joined unsalted; the result is exact either way.
    """
    join_keys = list(join_keys)
    hot_keys_df = detect_hot_keys(df if sample_of is None else sample_of, join_keys)
    if hot_keys_df is None:
        return df.join(lookup_df, join_keys, how)

    hot_keys_df = F.broadcast(hot_keys_df)
    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(*spread_by)
    salt = F.when(any_null(join_keys), row_hash).otherwise(F.pmod(row_hash, num_salts))
    salted_df = df.join(hot_keys_df, join_keys, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def detect_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame | None:
    """Return the keys whose sampled size exceeds one split, with their salt count in ``_salts``, or None if none do.

    A split is a fixed fraction of the average shuffle partition, so there are fewer hot keys than splits
    regardless of data size. The keys are collected to the driver so that all tasks see the same list.
    """
    spark, row_count = df.sparkSession, F.col("_rows")
    num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
    key_counts_df = (
        df.select(*join_keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("_rows"))
    )
    num_salts = F.ceil(
        num_splits * row_count / key_counts_df.agg(F.sum(row_count)).scalar()
    )
    hot_keys_df = key_counts_df.filter(
        (row_count >= MIN_SAMPLED_ROWS) & (num_salts > 1)
    ).select(*join_keys, num_salts.alias("_salts"))
    arrow_table = hot_keys_df.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys_df.schema)
        if arrow_table.num_rows
        else None
    )
