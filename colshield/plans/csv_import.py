"""Import a CSV dump as a typed table with encrypted target columns."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from colshield.functions.cells import never
from colshield.functions.ciphers import Cipher
from colshield.functions.columns import any_null, column, require_new_columns
from colshield.operators.protect import encrypt, new_value, resolve_spec
from colshield.plans.quarantine import quarantine_table_name
from colshield.sources.csv_dump import MALFORMED_RECORD, read_dump
from colshield.sources.table import Version
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec


def import_dump(
    warehouse: Warehouse,
    path: str,
    schema: str,
    spec: TableSpec,
    cipher: Cipher,
    line_sep: str = "\n",
) -> Version:
    """Publish the dump at ``path`` as the table ``spec.name``, with its targets encrypted.

    Rows with a null key and malformed records go to the quarantine table with a ``reason``, also
    encrypted. The fields of a malformed record may have shifted into the wrong columns, so only its
    encrypted raw text is kept. The table is written in a single pass over the dump; a second pass
    runs only if the first found rows to quarantine.
    """
    df = read_dump(warehouse.spark, path, schema, line_sep)
    spec = resolve_spec(df, spec)
    require_new_columns(df, "reason")
    malformed_record = F.col(MALFORMED_RECORD)
    is_rejected = F.col("reason").isNotNull()
    updates = {
        name: F.when(malformed_record.isNull(), column(name)) for name in df.columns
    }
    updates[MALFORMED_RECORD] = new_value(malformed_record, cipher, never)
    updates["reason"] = F.when(malformed_record.isNotNull(), "MALFORMED").when(
        any_null(spec.keys), "NULL_KEY"
    )
    encrypted_df = encrypt(df.withColumns(updates), spec.targets, cipher).drop(
        "cells_encrypted"
    )

    observation = Observation()
    observed_df = encrypted_df.observe(
        observation,
        F.count("*").alias("rows_read"),
        F.count_if(is_rejected).alias("rows_rejected"),
    )

    def quarantine_rejected_rows(version: Version) -> None:
        version.counts.update(observation.get)
        rejected_df = (
            encrypted_df.filter(is_rejected)
            if version.counts["rows_rejected"]
            else encrypted_df.limit(0)
        )
        warehouse.table(quarantine_table_name(spec.name)).publish(rejected_df)

    return warehouse.table(spec.name).publish(
        observed_df.filter(~is_rejected),
        counts={"rows_accepted": F.count("*")},
        omit=["reason", MALFORMED_RECORD],
        before_commit=quarantine_rejected_rows,
    )
