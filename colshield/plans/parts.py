"""Migrate a very large table in parts, so that an interrupted migration can resume without losing progress.

Spark retries the tasks of a lost executor, but a killed job loses its entire write. Here, input files
are hash-partitioned into parts by path and each part is written separately. The table still switches
to its new version atomically, once the last part is complete.
"""

import json
from math import ceil

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from colshield.functions.ciphers import Cipher
from colshield.plans.table import (
    ProtectionConfig,
    read_validated_table,
    get_non_target_partition_columns,
    publish_encrypted,
)
from colshield.sources.table import Table, Version
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec

BYTES_PER_PART = 2**40

_PLAN_FILE = "_plan.json"


def migrate_in_parts(
    warehouse: Warehouse,
    spec: TableSpec,
    protection: ProtectionConfig,
    check_key: bool = True,
    bytes_per_part: int = BYTES_PER_PART,
) -> Version:
    """Like ``migrate``, but skip parts already completed by an interrupted attempt at the same migration."""
    table = warehouse.table(spec.name)
    _, spec, findings = read_validated_table(table, spec, protection, check_key)
    source = table.location()
    partition_by = get_non_target_partition_columns(table, spec)
    size_bytes = table.size()
    part_count = max(1, ceil(size_bytes / bytes_per_part))
    fingerprint = [
        source.path,
        size_bytes,
        source.modified(),
        part_count,
        list(spec.targets),
        protection.backup,
    ]
    version_no = _resume_or_begin_version(table, fingerprint, protection.cipher)

    parts = [
        Table(table.location(version_no) / f"part{part_no:05d}")
        for part_no in range(part_count)
    ]
    file_part_no = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(part_count))
    for part_no, part in enumerate(parts):
        if not part.exists():
            df = warehouse.table(spec.name).read(files=file_part_no == part_no)
            # Counts are summed across parts, so record the table-level findings only in the first part.
            publish_encrypted(
                part, df, spec, protection, partition_by, {} if part_no else findings
            )
    return table.publish_parts(version_no, parts)


def _resume_or_begin_version(table: Table, work: list, cipher: Cipher) -> int:
    """Return the unfinished version number with the same ``work`` fingerprint and encryption key, or reserve a new one.

    The key is verified against a key check value (a fixed string encrypted with it), so parts never mix keys.
    """
    for version_no in table.unfinished():
        plan_file = table.location(version_no) / _PLAN_FILE
        plan = json.loads(plan_file.read_text()) if plan_file.exists() else {}
        if plan.get("work") == work and _evaluate_scalar(
            table.spark, cipher.protects(F.lit(plan["key_check"]))
        ):
            return version_no

    version_no = table.reserve()
    plan = {
        "work": work,
        "key_check": _evaluate_scalar(
            table.spark, cipher.encrypt(F.lit("which key was this made with?"))
        ),
    }
    (table.location(version_no) / _PLAN_FILE).write_text(json.dumps(plan))
    return version_no


def _evaluate_scalar(spark: SparkSession, expression: Column) -> str | bool:
    return spark.range(1, numPartitions=1).select(expression).first()[0]
