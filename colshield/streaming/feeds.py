"""Streaming ingestion of changed rows and patches. No watermark is set, so late rows are never dropped.

By default, a run ends by compacting its changes into a new table version. Frequent runs over a large table
should pass ``settle=False`` to write only their changes; the returned result still includes every change.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from colshield.functions.ciphers import Cipher
from colshield.operators import patches
from colshield.operators.changes import latest_per_key
from colshield.operators.protect import encrypt
from colshield.session import run_in_parallel
from colshield.sources.storage import Location
from colshield.sources.table import Table
from colshield.spec import TableSpec
from colshield.streaming.arrivals import run_available_now, run_batches
from colshield.streaming.current_state import MergeOnReadTable, create_latest_row_state


def append_encrypted(
    stream: DataFrame,
    targets: Sequence[str],
    cipher: Cipher,
    output: Location,
    checkpoint: str,
) -> DataFrame:
    """Encrypt incoming rows, append them to ``output`` exactly once, and return the output as a DataFrame."""
    encrypted_df = encrypt(stream, targets, cipher).drop("cells_encrypted")
    run_available_now(
        encrypted_df.writeStream.format("parquet").option("path", output.path),
        checkpoint,
    )
    return output.spark.read.schema(encrypted_df.schema).parquet(output.path)


def upsert_encrypted(
    stream: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str],
    cipher: Cipher,
    table: Table,
    checkpoint: str,
    settle: bool = True,
) -> DataFrame:
    """Upsert the latest row per key, ordered by ``order_by``, into ``table`` and return its contents.

    Each micro-batch is deduplicated before encryption, and rows are always encrypted before they are written.
    """
    state = create_latest_row_state(table, spec.keys, *order_by)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = latest_per_key(batch_df, spec.keys, *order_by)
        state.apply(encrypt(latest_df, spec.targets, cipher).drop("cells_encrypted"))

    run_batches(stream, upsert_batch, checkpoint)
    return _read_current_state(state, stream, settle)


def apply_patches(
    stream: DataFrame,
    tables: Mapping[TableSpec, Table],
    checkpoint: str,
    settle: bool = True,
) -> dict[TableSpec, DataFrame]:
    """Apply each patch to its target table and return the updated tables. Rows are never inserted.

    A metadata column records the patch ID of each updated cell, so a late, older patch cannot overwrite a newer one.
    """

    def create_state(spec: TableSpec) -> MergeOnReadTable:
        def merge_updates(base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return patches.apply_cell_updates(
                base_df, patches.merge_cell_updates(updates_df, spec), spec
            )

        return MergeOnReadTable(
            tables[spec].require(),
            merge_updates,
            [patches.source_name(target) for target in spec.targets],
        )

    spark = stream.sparkSession
    states = {spec: create_state(spec) for spec in tables}

    def route_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            run_in_parallel(
                spark,
                lambda spec: states[spec].apply(
                    patches.extract_cell_updates(batch_df, spec)
                ),
                states,
            )
        finally:
            batch_df.unpersist()

    run_batches(stream, route_batch, checkpoint)
    results = run_in_parallel(
        spark, lambda state: _read_current_state(state, stream, settle), states.values()
    )
    return dict(zip(states, results, strict=True))


def _read_current_state(
    state: MergeOnReadTable, stream: DataFrame, settle: bool
) -> DataFrame:
    """Read the table with all changes merged in, or return an empty DataFrame if it does not exist yet."""
    if not state.table.exists():
        return stream.sparkSession.createDataFrame([], stream.schema)
    if settle:
        state.settle()
    return state.read()
