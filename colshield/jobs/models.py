"""Jobs that train models on the ledger, the column catalog and cell values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.functions.ciphers import AesEcb
from colshield.jobs.shop import ORDERS, SAMPLE_KEY, TABLES
from colshield.operators import catalog, learning
from colshield.operators.control import CONTROL_TABLE, with_configured_flag
from colshield.operators.layout import (
    cells,
    union_per_table,
    repartition_for_parallelism,
)
from colshield.operators.profiling import dry_run
from colshield.operators.steps import get_successful_step_durations
from colshield.sources.ledger import STEPS_TABLE, Ledger
from colshield.sources.storage import create_small_dataframe
from colshield.sources.warehouse import Warehouse

_DURATION_TERMS = (
    "base_seconds",
    "seconds_per_read",
    "seconds_per_write",
    "seconds_per_commit",
    "rmse",
)


def fit_step_duration(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression of step duration on the ledger's read, write and commit counts, for forecasting.

    The model terms are null if the step history does not determine the coefficients uniquely.
    """
    steps_df = get_successful_step_durations(
        Ledger(Warehouse(spark, data_dir, work_dir)).read(STEPS_TABLE)
    )
    fit = learning.fit_least_squares(
        steps_df, ["read_count", "write_count", "commit_count"], "microseconds"
    )
    model = {"step_count": fit.row_count}
    if fit.coefficients:
        model |= {
            term: value / 1e6
            for term, value in zip(
                _DURATION_TERMS, [*fit.coefficients, fit.rmse], strict=True
            )
        }
    return create_small_dataframe(
        spark,
        [model],
        "step_count bigint, " + ", ".join(f"{t} double" for t in _DURATION_TERMS),
    )


def forecast_migration(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    rows_per_commit: int = 1000,
) -> DataFrame:
    """Forecast the duration of each table's pending migration using the model fitted on past steps."""
    model = fit_step_duration(spark, data_dir, work_dir).first()
    intercept, per_read, per_write, per_commit, _ = (
        F.lit(model[term]).cast("double") for term in _DURATION_TERMS
    )
    dry_run_df = union_per_table(
        Warehouse(spark, data_dir, work_dir).read_each(TABLES), dry_run
    )
    commit_count = F.ceil(F.col("read_count") / rows_per_commit)
    seconds = (
        intercept
        + per_read * F.col("read_count")
        + per_write * F.col("write_count")
        + per_commit * commit_count
    )
    return dry_run_df.select(
        "table_name",
        "read_count",
        "write_count",
        commit_count.alias("commit_count"),
        seconds.alias("forecast_seconds"),
    )


def learn_sensitive_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score text columns by how likely they are to need encryption, using configured columns as positive labels."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    text_columns_df = catalog.filter_by_schema(
        warehouse.read(catalog.COLUMN_CATALOG)
    ).filter(catalog.is_text_column())
    labeled_df = with_configured_flag(
        text_columns_df, warehouse.read(CONTROL_TABLE)
    ).withColumn("label", F.col("configured").cast("int"))
    return learning.score_columns(labeled_df).select(
        "table_name", "column_name", "label", "score"
    )


def learn_ciphertext_detector(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Train a classifier to distinguish ciphertext from plaintext. The key is used only to label the examples."""
    orders_df = (
        Warehouse(spark, data_dir, work_dir)
        .read(ORDERS.name)
        .select(*ORDERS.keys, *ORDERS.targets)
    )
    non_null_df = cells(
        repartition_for_parallelism(orders_df), ORDERS.targets, ORDERS.keys
    ).filter(F.col("cell").isNotNull())
    labeled_df = non_null_df.withColumn(
        "label", AesEcb(key).protects(F.col("cell")).cast("int")
    )
    scored_df = learning.score_cells(labeled_df, group="order_id")
    return scored_df.withColumn(
        "predicted", (F.col("score") >= learning.NEUTRAL_SCORE).cast("int")
    )
