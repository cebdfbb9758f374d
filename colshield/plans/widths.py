"""Compute the widths that target columns need before a migration can write ciphertext to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.columns import text_columns
from colshield.operators.layout import summarise_columns, union_all
from colshield.plans.table import ProtectionConfig
from colshield.sources.storage import create_small_dataframe
from colshield.sources.warehouse import Warehouse

_FOUR_BYTE_CHARACTER = "\U00010000"


def compute_needed_widths(
    warehouse: Warehouse, targets_df: DataFrame, protection: ProtectionConfig
) -> DataFrame:
    """Add ``needed_width`` and its ``basis`` to rows of ``table_name``, ``column_name`` and ``declared_width``.

    For columns in the warehouse, the width is ``MEASURED`` over exactly the cells that ``protection`` would
    encrypt, and is at least the ciphertext length of a one-character value. Other columns use the ``WORST_CASE``:
    the ciphertext length of a value that fills the column with four-byte characters.
    """
    encrypted_length = protection.cipher.encrypted_length

    def measure_max_length(cell: Column) -> dict[str, Column]:
        max_length = F.max(encrypted_length(F.when(protection.is_pending(cell), cell)))
        return {"measured": F.coalesce(max_length, F.lit(0))}

    stored_targets_df = targets_df.filter(
        F.col("table_name").isin(warehouse.table_names())
    )
    measurement_dfs = [
        create_small_dataframe(
            warehouse.spark, [], "table_name string, column_name string, measured int"
        )
    ]
    for table, target_columns in (
        stored_targets_df.groupBy("table_name")
        .agg(F.collect_list("column_name"))
        .collect()
    ):
        df = warehouse.read(table)
        if text_targets := [
            name for name in text_columns(df) if name in target_columns
        ]:
            measurement_dfs.append(
                summarise_columns(df, text_targets, measure_max_length).withColumn(
                    "table_name", F.lit(table)
                )
            )

    is_measured = F.col("measured").isNotNull()
    sample_value = F.when(is_measured, "x").otherwise(
        F.repeat(F.lit(_FOUR_BYTE_CHARACTER), "declared_width")
    )
    return targets_df.join(
        union_all(measurement_dfs), ["table_name", "column_name"], "left"
    ).withColumns(
        {
            "needed_width": F.greatest("measured", encrypted_length(sample_value)),
            "basis": F.when(is_measured, "MEASURED").otherwise("WORST_CASE"),
        }
    )
