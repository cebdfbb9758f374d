"""Profile target columns before, during and after a migration.

Each function profiles one table in a single scan and shuffles only aggregates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.cells import (
    CELL_STATES,
    CellPredicate,
    cell_state,
    is_blank,
    is_marked,
    is_pending,
    is_shaped,
    looks_protected,
)
from colshield.functions.ciphers import Aes, Cipher
from colshield.functions.columns import any_of, column, count_true, row_key
from colshield.operators.layout import unpivot_columns, summarise_columns
from colshield.operators.protect import step_counts
from colshield.operators.recipher import strip_all_layers
from colshield.spec import TableSpec

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_SKETCH_ACCURACY = 2_000


def flag_cells(
    rows: DataFrame, spec: TableSpec, predicate: CellPredicate, suffix: str
) -> DataFrame:
    """Return the keys and a ``<target>_<suffix>`` column with the result of ``predicate`` for each target."""
    return rows.select(
        *spec.keys,
        *[
            predicate(column(target)).alias(f"{target}_{suffix}")
            for target in spec.targets
        ],
    )


def audit_trail(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each target cell's migration outcome, including any skip reason. Contains keys but no cell values."""
    outcomes = ("SKIPPED_BLANK", "SKIPPED_MARKED", "SKIPPED_SHAPED", "ENCRYPTED")
    keyed_df = rows.select(
        row_key(spec.keys).alias("row_key"), *map(column, spec.targets)
    )
    return unpivot_columns(
        keyed_df,
        spec.targets,
        lambda t: {"outcome": cell_state(column(t), outcomes)},
        ["row_key"],
    )


def dry_run(
    rows: DataFrame, spec: TableSpec, protected: CellPredicate = looks_protected
) -> DataFrame:
    """Return the counts that a migration would report, without encrypting or writing anything."""
    targets = [column(target) for target in spec.targets]
    cell_counts = rows.select(
        count_true(is_pending(cell, protected) for cell in targets).alias(
            "cells_encrypted"
        ),
        count_true(map(is_blank, targets)).alias("cells_blank"),
    )
    totals_df = cell_counts.agg(
        *[value.alias(name) for name, value in step_counts().items()],
        F.coalesce(F.sum("cells_blank"), F.lit(0)).alias("cells_blank"),
    ).withColumnRenamed("cells_encrypted", "cells_pending")
    protected_count = (
        F.col("read_count") * len(targets)
        - F.col("cells_pending")
        - F.col("cells_blank")
    )
    return totals_df.select(
        *totals_df.columns[:-1], protected_count.alias("cells_protected"), "cells_blank"
    )


def target_totals(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return per-target control totals for verifying that a table was migrated completely and exactly once."""

    def build_aggs(cell: Column) -> dict[str, Column]:
        return {
            "row_count": F.count("*"),
            "marked_cells": F.count_if(is_marked(cell)),
            "pending_cells": F.count_if(is_pending(cell)),
            "total_chars": F.coalesce(F.sum(F.length(cell)), F.lit(0)),
        }

    return summarise_columns(rows, spec.targets, build_aggs)


def checksum(keys: Sequence[str], value: Column) -> Column:
    """Return an order-independent aggregate checksum that changes when any row's ``value`` changes."""
    return F.coalesce(F.bit_xor(F.xxhash64(*map(column, keys), value)), F.lit(0))


def compute_content_checksums(
    rows: DataFrame, spec: TableSpec, ciphers: Sequence[Aes]
) -> DataFrame:
    """Return counts and a checksum for each column, after removing all encryption layers from the targets."""

    def build_aggs(cell: Column) -> dict[str, Column]:
        return {
            "row_count": F.count("*"),
            "filled_cells": F.count(cell),
            "checksum": checksum(spec.keys, cell),
        }

    return summarise_columns(
        strip_all_layers(rows, spec.targets, ciphers), rows.columns, build_aggs
    )


def compute_width_requirements(
    rows: DataFrame,
    spec: TableSpec,
    widths: Mapping[str, int | None],
    length_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the pending cell count, required width and overflow count (``too_long``) per target and cipher.

    ``length_fns`` maps each cipher name to its ``encrypted_length``. A target with no declared width is unbounded.
    """
    pending_df = rows.select(
        *[F.when(is_pending(column(t)), column(t)).alias(t) for t in spec.targets]
    )

    def build_requirement(target: str, cipher: str) -> Column:
        length = length_fns[cipher](column(target))
        width = F.lit(widths.get(target)).cast("int")
        return F.struct(
            F.lit(target).alias("column_name"),
            F.lit(cipher).alias("cipher"),
            width.alias("declared_width"),
            F.count(column(target)).alias("pending_cells"),
            F.max(length).alias("max_new_length"),
            F.count_if(length > width).alias("too_long"),
        )

    requirements = F.array(
        *[
            build_requirement(target, cipher)
            for target in spec.targets
            for cipher in length_fns
        ]
    )
    return pending_df.agg(requirements.alias("needs")).select(F.inline("needs"))


def coverage(
    rows: DataFrame, spec: TableSpec, created_at: str = "created_at"
) -> DataFrame:
    """Count each target's cells by state and creation month, with an ``all`` rollup across months."""
    month = F.trunc(column(created_at).cast("date"), "month").alias("_month")
    states_df = rows.select(
        month, *[cell_state(column(target)).alias(target) for target in spec.targets]
    )
    monthly_df = summarise_columns(
        states_df,
        spec.targets,
        lambda state: {f"{s}_cells": F.count_if(state == s) for s in CELL_STATES},
        by=["_month"],
    )

    month_labels = F.array(
        F.coalesce(F.date_format("_month", "yyyy-MM"), F.lit("unknown")), F.lit("all")
    )
    totals_df = (
        monthly_df.withColumn("created_month", F.explode(month_labels))
        .groupBy("column_name", "created_month")
        .agg(
            *[F.sum(f"{state}_cells").alias(f"{state}_cells") for state in CELL_STATES]
        )
    )
    protected = F.col("marked_cells") + F.col("shaped_cells")
    return totals_df.withColumn(
        "protected_share", F.try_divide(protected, protected + F.col("pending_cells"))
    )


def evaluate_shape_test(rows: DataFrame, spec: TableSpec, cipher: Cipher) -> DataFrame:
    """Return a per-target confusion matrix for the ``is_shaped`` heuristic, using ``cipher`` as ground truth."""
    outcomes = ("plain_cells", "false_alarms", "missed", "detected")

    def encode_outcome(cell: Column) -> Column:
        return F.when(
            cell.isNotNull(),
            2 * cipher.protects(cell).cast("int") + is_shaped(cell).cast("int"),
        )

    def count_outcomes(outcome_code: Column) -> dict[str, Column]:
        return {
            name: F.count_if(outcome_code == outcomes.index(name))
            for name in reversed(outcomes)
        }

    outcomes_df = rows.select(
        *[encode_outcome(column(target)).alias(target) for target in spec.targets]
    )
    confusion_df = summarise_columns(outcomes_df, spec.targets, count_outcomes)
    return confusion_df.withColumns(
        {
            "miss_rate": F.try_divide("missed", F.col("missed") + F.col("detected")),
            "false_alarm_rate": F.try_divide(
                "false_alarms", F.col("false_alarms") + F.col("detected")
            ),
        }
    )


def approximate_profile(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile each target: exact non-null count and maximum size, approximate distinct count and size quantiles."""

    def build_aggs(cell: Column) -> dict[str, Column]:
        byte_length = F.octet_length(cell)
        quantiles = F.percentile_approx(
            byte_length, [0.5, 0.99], _QUANTILE_SKETCH_ACCURACY
        )
        # Hash the values first because the HLL sketch ignores empty strings.
        hll_sketch = F.hll_sketch_agg(
            F.when(cell.isNotNull(), F.xxhash64(cell)), _DISTINCT_SKETCH_BITS
        )
        return {
            "filled_cells": F.count(cell),
            "max_bytes": F.max(byte_length),
            "distinct_values": F.hll_sketch_estimate(hll_sketch),
            "median_bytes": quantiles[0],
            "p99_bytes": quantiles[1],
        }

    return summarise_columns(rows, spec.targets, build_aggs)


def estimate_pending(
    rows: DataFrame, spec: TableSpec, fraction: float, seed: int
) -> DataFrame:
    """Estimate the fraction of rows that a migration would write, checking only a random sample."""
    has_pending = any_of(is_pending(column(target)) for target in spec.targets)
    counts_df = rows.withColumn("_sampled", F.rand(seed) < fraction).agg(
        F.count("*").alias("total_rows"),
        F.count_if("_sampled").alias("sample_rows"),
        F.count_if(F.col("_sampled") & has_pending).alias("sample_pending"),
    )
    return counts_df.withColumn(
        "pending_share", F.try_divide("sample_pending", "sample_rows")
    )
