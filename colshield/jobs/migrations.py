"""End-to-end migration jobs for stored tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.errors import WrongEncryptionKeyError
from colshield.functions.cells import is_marked, looks_protected
from colshield.functions.ciphers import PLACEHOLDER_CIPHER, AesEcb, Cipher, aes_ciphers
from colshield.jobs import sql
from colshield.jobs.keys import PENDING_KEY_RANGES_SQL
from colshield.jobs.shop import (
    CONTACTS,
    CUSTOMERS,
    ORDER_FEED,
    ORDER_FEED_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    SAMPLE_KEY,
    SAMPLE_KEYS,
    TABLE_NAMES,
    TABLES,
)
from colshield.operators import catalog, profiling, protect
from colshield.operators.guard import KeyGuard, looks_encrypted
from colshield.operators.keys import find_pending_ranges, get_fractional_range
from colshield.operators.layout import (
    unpivot_columns,
    union_per_table,
    repartition_for_parallelism,
    union_all,
)
from colshield.operators.ordering import with_position
from colshield.plans.csv_import import import_dump
from colshield.plans.nightly import NightlyRuns
from colshield.plans.partial import lay_out, compute_part_stats, migrate_ranges
from colshield.plans.parts import BYTES_PER_PART, migrate_in_parts
from colshield.plans.quarantine import (
    migrate_what_fits,
    quarantine_table_name,
    reprocess_quarantined,
)
from colshield.plans.rewrite import read_run_record
from colshield.plans.run import run_migration
from colshield.plans.sites import FileBackend
from colshield.plans.table import ProtectionConfig, migrate
from colshield.sources.ledger import Ledger
from colshield.sources.storage import materialize, create_small_dataframe
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec

log = logging.getLogger(__name__)

ORDER_DUMP = TableSpec(
    ORDER_FEED.name, ORDER_FEED.keys, (*ORDER_FEED.targets, "delivery_address")
)

_COUNT_COLUMNS = ("read_count", "write_count", "filter_count", "cells_encrypted")


def _run_report_sql(control_filter: str) -> str:
    """Build the run report subquery for the active control table rows matching ``control_filter``."""
    return f"""(
WITH text_columns AS (
    SELECT table_name, column_name FROM information_schema.columns WHERE data_type = 'VARCHAR'),
work AS (
    SELECT target_table_name AS table_name, status, {sql.PRIORITY_RANK} AS run_order,
           CASE WHEN target_table_name NOT IN (SELECT table_name FROM {sql.PUBLIC_KEYS}) THEN 'NO_KEY'
                WHEN target_table_name NOT IN {TABLE_NAMES} THEN 'NO_DATA'
                WHEN target_table_name NOT IN (SELECT table_name FROM {sql.TARGETS})
                  OR target_table_name IN (SELECT table_name FROM ({sql.TARGETS} EXCEPT FROM text_columns))
                THEN 'BAD_TARGETS' END AS fault
    FROM migration_config WHERE {sql.IS_ACTIVE} AND {control_filter}),
judged AS (
    SELECT *, CASE WHEN run_order > min(run_order) FILTER (fault IS NOT NULL) OVER () THEN 'NOT_RUN'
                   WHEN fault IS NOT NULL THEN 'FAILED' ELSE 'COMPLETED' END AS outcome
    FROM work)
SELECT j.table_name, run_order, outcome, CASE WHEN outcome = 'FAILED' THEN fault END AS error,
       c.* EXCLUDE (table_name), CASE WHEN outcome = 'COMPLETED' THEN 'COMPLETE' ELSE status END AS status_after
FROM judged j LEFT JOIN ({sql.TABLE_COUNTS}) c ON c.table_name = j.table_name AND outcome = 'COMPLETED')"""


def migrate_all_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Encrypt the configured columns of the shop's active tables in priority order, and mark them complete.

    The run and its steps go to the ledger. Returns each table's outcome and counts.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    report = run_migration(
        FileBackend(warehouse, ProtectionConfig(cipher)),
        Ledger(warehouse),
        tables=TABLE_NAMES,
    )
    return report.to_frame(spark).drop("error")


MIGRATE_ALL_TABLES_SQL = f"SELECT * EXCLUDE (error) FROM {_run_report_sql(f'target_table_name IN {TABLE_NAMES}')}"


def migrate_fail_fast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Migrate every active table in the control table, stopping at the first failure.

    Migrated tables stay complete and the rest stay active. The failed table's row gives the cause in ``error``.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    backend = FileBackend(
        warehouse, ProtectionConfig(cipher), stored_tables=TABLE_NAMES
    )
    report_df = run_migration(backend, Ledger(warehouse)).to_frame(spark)
    return report_df.select(
        "table_name", "run_order", "outcome", "error", "write_count", "status_after"
    )


MIGRATE_FAIL_FAST_SQL = f"""
SELECT table_name, run_order, outcome, error, write_count, status_after FROM {_run_report_sql("true")}"""


def migrate_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Validate the orders table's primary key, encrypt plaintext recipient values, and publish a new version."""
    return migrate(
        Warehouse(spark, data_dir, work_dir), ORDERS, ProtectionConfig(cipher)
    ).rows


MIGRATE_TABLE_SQL = (
    f"SELECT * REPLACE ({sql.with_markers(ORDERS.targets)}) FROM tb_order"
)


def migrate_table_in_parts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Migrate the order items one part at a time, so an interrupted run loses only the part in progress."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    protection = ProtectionConfig(cipher)
    return migrate_in_parts(
        warehouse,
        ORDER_ITEMS,
        protection,
        check_key=False,
        bytes_per_part=bytes_per_part,
    ).rows


MIGRATE_TABLE_IN_PARTS_SQL = (
    f"SELECT * REPLACE ({sql.with_markers(ORDER_ITEMS.targets)}) FROM tb_order_item"
)


def migrate_composite_key_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Migrate the order items, which have a composite primary key, saving original prices to a backup column."""
    return migrate(
        Warehouse(spark, data_dir, work_dir),
        ORDER_ITEMS,
        ProtectionConfig(cipher, backup=True),
    ).rows


MIGRATE_COMPOSITE_KEY_TABLE_SQL = f"""
SELECT * REPLACE ({sql.with_markers(["price"])}, if({sql.pending("price")}, price, price_bak) AS price_bak)
FROM tb_order_item"""


def migrate_with_backup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Migrate the customers, adding missing backup columns and saving the original values in the same write."""
    return migrate(
        Warehouse(spark, data_dir, work_dir),
        CUSTOMERS,
        ProtectionConfig(cipher, backup=True),
    ).rows


MIGRATE_WITH_BACKUP_SQL = f"""
SELECT * REPLACE ({sql.with_markers(CUSTOMERS.targets)},
                  if({sql.pending("phone")}, phone, phone_bak) AS phone_bak,
                  if({sql.pending("email")}, email, email_bak) AS email_bak),
       if({sql.pending("address")}, address, NULL) AS address_bak
FROM tb_customer"""


def migrate_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
) -> DataFrame:
    """Migrate the customers with AES, quarantining rows whose ciphertext would exceed the column width."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    widths = catalog.fetch_target_widths(
        catalog.filter_by_schema(warehouse.read(catalog.COLUMN_CATALOG)), CUSTOMERS
    )
    migrated_df = migrate_what_fits(
        warehouse, CUSTOMERS, ProtectionConfig(AesEcb(key), looks_protected), widths
    ).rows
    return migrated_df.select(
        *CUSTOMERS.keys, *CUSTOMERS.targets, "outcome", "overflow_columns"
    )


def reprocess_quarantine(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    key: bytes = SAMPLE_KEY,
    widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Reprocess quarantined customers with new column ``widths``, which default to the widths those rows require.

    If there is no quarantine table, ``migrate_with_quarantine`` runs first. Returns the table with a
    ``written_in_run`` column: 1 for rows written by the initial migration and 2 for reprocessed rows.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    quarantine_table = warehouse.table(quarantine_table_name(CUSTOMERS.name))
    if not quarantine_table.exists():
        migrate_with_quarantine(spark, data_dir, warehouse.work.path, key=key)
    if widths is None:
        widths = dict(
            quarantine_table.read().groupBy("column_name").max("needed_width").collect()
        )
    declared_widths = catalog.fetch_target_widths(
        catalog.filter_by_schema(warehouse.read(catalog.COLUMN_CATALOG)), CUSTOMERS
    )

    result_df = reprocess_quarantined(
        warehouse,
        CUSTOMERS,
        ProtectionConfig(AesEcb(key), looks_protected),
        {**declared_widths, **widths},
    ).rows
    run_number = F.when(F.col("outcome") == "WRITTEN", 1).when(
        F.col("outcome") == "REPROCESSED", 2
    )
    return result_df.withColumn("written_in_run", run_number).drop(
        "outcome", "overflow_columns"
    )


def migrate_key_ranges(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
    ranges: Sequence[tuple[int, int]] | None = None,
    trial_condition: str = "status = 'DELIVERED'",
) -> DataFrame:
    """Migrate the orders within the ID ``ranges`` (default: the pending ranges) in a trial run, then a full run.

    The trial run covers every other range and only the orders matching ``trial_condition``. Returns each
    order's recipient columns and the run that wrote it.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    protection = ProtectionConfig(cipher)
    if ranges is None:
        ranges_df = materialize(
            find_pending_ranges(warehouse.read(ORDERS.name), ORDERS)
        )
    else:
        range_records = [
            {"first_order_id": first, "last_order_id": last} for first, last in ranges
        ]
        ranges_df = create_small_dataframe(
            spark, range_records, "first_order_id bigint, last_order_id bigint"
        )
    trial_ranges_df = materialize(
        with_position(ranges_df, "range_no", ["first_order_id"]).filter(
            F.col("range_no") % 2 == 1
        )
    )

    migrate_ranges(
        warehouse, ORDERS, protection, trial_ranges_df, F.expr(trial_condition)
    )
    final_version = migrate_ranges(warehouse, ORDERS, protection, ranges_df)
    return final_version.rows.select(*ORDERS.keys, *ORDERS.targets, "written_in_run")


MIGRATE_KEY_RANGES_SQL = f"""
SELECT order_id, {sql.with_markers(ORDERS.targets)},
       CASE WHEN {sql.count_matching(sql.pending, ORDERS.targets)} = 0 THEN NULL
            WHEN range_no % 2 = 1 AND status = 'DELIVERED' THEN 1 ELSE 2 END AS written_in_run
FROM tb_order LEFT JOIN (SELECT *, row_number() OVER (ORDER BY first_order_id) AS range_no
                         FROM ({PENDING_KEY_RANGES_SQL})) ON order_id BETWEEN first_order_id AND last_order_id"""


def rewrite_changed_parts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
    parts: int = 100,
    shares: Sequence[tuple[float, float]] = ((0.405, 0.435), (0, 1)),
) -> DataFrame:
    """Range-partition the orders by key into ``parts`` parts, then migrate them, rewriting only changed parts.

    Each entry in ``shares`` defines one run as (start, end) fractions of the sorted keys. The default is a 3% trial
    followed by a full run. Returns one row per run and part, with the action taken and the resulting part statistics.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    orders_table = warehouse.table(ORDERS.name)
    keys_df = orders_table.read().select(*ORDERS.keys)
    lay_out(orders_table, ORDERS.keys, parts)

    def migrate_fraction(start: float, end: float) -> DataFrame:
        version = migrate_ranges(
            warehouse,
            ORDERS,
            ProtectionConfig(cipher),
            get_fractional_range(keys_df, ORDERS.keys, start, end),
        )
        run_record_df = read_run_record(orders_table, version.number).drop("read_count")
        part_report_df = run_record_df.join(
            compute_part_stats(orders_table, version.number, ORDERS), "part_no"
        )
        return part_report_df.select(
            F.lit(version.counts["run_no"]).alias("run_no"), "*"
        )

    return union_all(migrate_fraction(*bounds) for bounds in shares)


REWRITE_CHANGED_PARTS_SQL = f"""
WITH numbered AS (
    SELECT order_id, row_number() OVER (ORDER BY order_id) - 1 AS i, count(*) OVER () AS n,
           81 * n <= 200 * i AND 200 * i < 87 * n AS in_trial, {sql.count_matching(sql.pending, ORDERS.targets)} AS pending,
           coalesce(length(recipient_name), 0) + coalesce(length(recipient_phone), 0) AS chars
    FROM tb_order),
parts AS (
    SELECT run_no, CAST(100 * i // n + 1 AS INTEGER) AS part_no, bool_or(in_trial OR run_no = 2) AS was_read,
           count(*) FILTER (pending > 0 AND in_trial = (run_no = 1)) AS write_count,
           min(order_id) AS first_order_id, max(order_id) AS last_order_id, count(*) AS row_count,
           CAST(sum(chars + if(in_trial OR run_no = 2, length('[ENCRYPTED]') * pending, 0)) AS BIGINT) AS total_chars
    FROM numbered, (VALUES (1), (2)) runs(run_no) GROUP BY run_no, part_no)
SELECT run_no, part_no,
       CASE WHEN write_count > 0 THEN 'REWRITTEN' WHEN was_read THEN 'REUSED' ELSE 'UNREAD' END AS action,
       * EXCLUDE (run_no, part_no, was_read)
FROM parts"""


def migrate_with_key_guard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    keys: Sequence[bytes] = SAMPLE_KEYS,
    tolerated_share: float = 0.15,
) -> DataFrame:
    """Try to finish encrypting the contacts table with the first of ``keys``, then with the first two, and so on.

    Each attempt starts from the input data, uses its own work directory, and encrypts with its newest key. It is
    rejected if too many cells in a column cannot be decrypted. Returns each cell's ``state`` before the attempt
    and its value afterwards.
    """
    work_root = Warehouse(spark, data_dir, work_dir).work

    def run_attempt(attempt_number: int) -> DataFrame:
        warehouse = Warehouse(
            spark, data_dir, (work_root / f"attempt{attempt_number}").path
        )
        guard = KeyGuard(
            aes_ciphers(keys[:attempt_number]), tolerated_share, looks_encrypted
        )
        source_df, is_rejected = (
            repartition_for_parallelism(warehouse.read(CONTACTS.name)),
            False,
        )
        try:
            migrate(
                warehouse,
                CONTACTS,
                ProtectionConfig(
                    AesEcb(keys[attempt_number - 1]), is_marked, guard=guard
                ),
                check_key=False,
            )
        except WrongEncryptionKeyError as error:
            log.error("attempt %d is refused: %s", attempt_number, error)
            is_rejected = True

        def build_report_columns(target: str) -> dict[str, Column]:
            return {
                "state": F.col("before")[target],
                "refused": F.lit(is_rejected),
                "final_value": F.col(target),
            }

        before_df = source_df.select(
            *CONTACTS.keys, F.struct(*CONTACTS.targets).alias("before")
        )
        joined_df = before_df.join(warehouse.read(CONTACTS.name), list(CONTACTS.keys))
        unpivoted_df = unpivot_columns(
            joined_df,
            CONTACTS.targets,
            build_report_columns,
            [F.lit(attempt_number).alias("attempt"), *CONTACTS.keys],
        )
        return unpivoted_df.withColumn("state", guard.state(F.col("state")))

    return union_all(
        run_attempt(attempt_number) for attempt_number in range(1, len(keys) + 1)
    )


def import_order_dump(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
    line_end: str = "\n",
) -> DataFrame:
    """Import the order change CSV files in ``data_dir`` as a typed table with its sensitive columns encrypted.

    Malformed records and rows without an order ID are quarantined.
    """
    warehouse = Warehouse(spark, None, work_dir)
    return import_dump(
        warehouse, data_dir, ORDER_FEED_SCHEMA, ORDER_DUMP, cipher, line_end
    ).rows


def migrate_nightly(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Encrypt the order changes of every nightly batch since the last 02:00 run, and return counts per run date."""
    nightly_runs = NightlyRuns(
        Warehouse(spark, data_dir, work_dir),
        ORDER_FEED.name,
        ORDER_FEED.targets,
        cipher,
    )
    return nightly_runs.catch_up().select("run_date", *_COUNT_COLUMNS)


MIGRATE_NIGHTLY_SQL = f"""
SELECT CAST(captured_at AS DATE) + CAST(hour(captured_at) >= 2 AS INTEGER) AS run_date,
       {sql.step_counts(ORDER_FEED.targets)}
FROM (SELECT DISTINCT * FROM order_feed) GROUP BY run_date"""


def encrypt_dry_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report what a migration would read, write and leave unchanged in each table, without modifying any data."""
    return union_per_table(
        Warehouse(spark, data_dir, work_dir).read_each(TABLES), profiling.dry_run
    )


ENCRYPT_DRY_RUN_SQL = f"""
SELECT table_name, read_count, write_count, filter_count, CAST(0 AS BIGINT) AS skip_count,
       cells_encrypted AS cells_pending,
       count(column_name) FILTER ({sql.marked("cell")} OR {sql.shaped("cell")}) AS cells_protected,
       count(column_name) FILTER ({sql.blank("cell")}) AS cells_blank
FROM ({sql.TABLE_COUNTS}) LEFT JOIN {sql.target_cells()} USING (table_name) GROUP BY ALL"""


def migration_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cipher: Cipher = PLACEHOLDER_CIPHER,
) -> DataFrame:
    """Encrypt each table without writing it, and return the step counts that the ledger would record."""

    def compute_metrics(df: DataFrame, spec: TableSpec) -> DataFrame:
        encrypted_df = protect.encrypt(df, spec.targets, cipher)
        return encrypted_df.agg(
            *[agg_expr.alias(name) for name, agg_expr in protect.step_counts().items()]
        )

    return union_per_table(
        Warehouse(spark, data_dir, work_dir).read_each(TABLES), compute_metrics
    )


MIGRATION_METRICS_SQL = f"""
SELECT * EXCLUDE (cells_encrypted), CAST(0 AS BIGINT) AS skip_count, cells_encrypted FROM ({sql.TABLE_COUNTS})"""


def sink_table_snapshot(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table: str = CUSTOMERS.name,
) -> DataFrame:
    """Atomically publish a table, unchanged, as a snapshot that ``restore_snapshot`` can roll back to."""
    stored_table = Warehouse(spark, data_dir, work_dir).table(table)
    return stored_table.publish(
        stored_table.read(), counts={"row_count": F.count("*")}, snapshot=True
    ).rows


SINK_TABLE_SNAPSHOT_SQL = "SELECT * FROM tb_customer"
