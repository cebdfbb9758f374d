"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``text_key`` for the rows with a non-null id."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.filter(F.col("doc_id").isNotNull()).withColumn("text_key", text_key())


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes different texts with the same ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string"))


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of ``struct`` as columns, replacing columns of the same names."""
    temp_col = names[0]
    return df.withColumn(temp_col, struct).withColumns(
        {name: F.col(temp_col)[name] for name in names}
    )


def join_result_column(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Add or replace the column ``name`` from ``results``, which has one row per ``doc_id`` and ``text_key``."""
    docs, result_struct = docs.drop(name), F.col(name)
    packed = results.select(
        F.struct("doc_id", "text_key", F.col(name).alias("value")).alias(name)
    )
    join_condition = F.col("doc_id").eqNullSafe(result_struct["doc_id"]) & (
        text_key() == result_struct["text_key"]
    )
    return docs.join(packed, join_condition, "left").withColumn(
        name, result_struct["value"]
    )


def pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing the other columns into ``rest`` so results cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))


def unpack_extra_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse :func:`pack_extra_columns`, keeping the current ``text``."""
    return df.select(
        *[
            F.col("text") if name == "text" else F.col("rest")[name].alias(name)
            for name in columns
        ]
    )


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows of ``(key, count)`` with the highest counts, in descending order.

    The cutoff comes from a histogram of the counts, which avoids a sort on the cluster. Keys tied at
    the cutoff are all excluded. ``counts`` is evaluated twice.
    """
    total_keys, cutoff = 0, 0
    for count, n_keys in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        total_keys += n_keys
        if total_keys > limit:
            cutoff = count
            break
    top_counts = counts.filter(F.col("count") > cutoff).select("key", "count").toArrow()
    return top_counts.sort_by([("count", "descending"), ("key", "ascending")])
