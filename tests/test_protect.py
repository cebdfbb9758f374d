"""Tests for encryption operator invariants and the validation that runs before a table is modified."""

import pytest
from pyspark.sql import functions as F

from colshield.errors import (
    InvalidPrimaryKeyError,
    InvalidTargetsError,
    MissingPrimaryKeyError,
    UnknownColumnError,
)
from colshield.functions.ciphers import AesEcb, AesGcm, MarkerCipher
from colshield.jobs import (
    backups,
    catalogs,
    control,
    encryption,
    migrations,
    profiles,
    streams,
    updates,
)
from colshield.jobs.shop import CUSTOMERS, ORDERS, TABLES
from colshield.operators import keys, protect, recipher
from colshield.plans.quarantine import quarantine_table_name
from colshield.plans.table import ProtectionConfig, migrate
from colshield.sources.storage import materialize, create_small_dataframe
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec
from tests.support import model
from tests.support.compare import (
    assert_rows_equal,
    get_query_plan,
    collect_dicts,
    read_input_rows,
)
from tests.support.model import KEY, MARKER


@pytest.fixture(params=[AesEcb, AesGcm])
def aes(spark, request):
    return request.param(KEY)


def test_migration_encrypts_targets_and_adds_backup_columns(spark, warehouse):
    # The names and phone numbers are synthetic.
    users = [
        (1, "가람", "010-1111-2222"),
        (2, "나래", "010-3333-4444"),
        (3, "다온", "010-5555-6666"),
    ]
    warehouse.table("TB_USER").publish(
        spark.createDataFrame(users, "user_id int, NAME string, mobile_no string")
    )

    spec = TableSpec("TB_USER", ("USER_ID",), ("name", "mobile_no", "Name"))
    version = migrate(warehouse, spec, ProtectionConfig(MarkerCipher(), backup=True))

    assert version.rows.columns == [
        "user_id",
        "NAME",
        "mobile_no",
        "name_bak",
        "mobile_no_bak",
    ]
    assert_rows_equal(
        version.rows,
        [(n, MARKER + name, MARKER + phone, name, phone) for n, name, phone in users],
    )
    counts = {
        "read_count": 3,
        "write_count": 3,
        "filter_count": 0,
        "skip_count": 0,
        "cells_encrypted": 6,
    }
    assert version.counts == warehouse.table("TB_USER").counts() == counts


def test_migration_is_idempotent(warehouse, aes):
    first, second = (
        migrate(warehouse, CUSTOMERS, ProtectionConfig(aes, backup=True, verify=True))
        for _ in range(2)
    )
    assert (
        first.counts["write_count"] + first.counts["filter_count"]
        == first.counts["read_count"]
    )
    assert first.counts["write_count"] > 0 == second.counts["write_count"]
    assert_rows_equal(second.rows, collect_dicts(first.rows))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (migrations.migrate_table, "tb_order"),
        (streams.migrate_incremental, "order_feed"),
    ],
)
def test_batch_and_streaming_jobs_support_aes_gcm(spark, odd_dir, job, table):
    cipher = AesGcm(KEY)
    encrypted_df = job(spark, odd_dir, cipher=cipher)
    assert all(
        model.blank(cell) or cell.startswith("enc:")
        for (cell,) in encrypted_df.select("recipient_name").collect()
    )
    assert_rows_equal(
        protect.decrypt(encrypted_df, ORDERS.targets, cipher).drop("cells_decrypted"),
        read_input_rows(odd_dir, table),
    )


def test_applying_patch_matches_direct_encryption(warehouse):
    orders_df = warehouse.read("tb_order")
    patch = {
        row["order_id"]: row
        for row in collect_dicts(protect.build_patch(orders_df, ORDERS, MarkerCipher()))
    }
    patched_rows = [
        row
        | {
            name: value
            for name, value in patch.get(row["order_id"], {}).items()
            if value is not None
        }
        for row in collect_dicts(orders_df)
    ]
    assert_rows_equal(
        protect.encrypt(orders_df, ORDERS.targets, MarkerCipher()).drop(
            "cells_encrypted"
        ),
        patched_rows,
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (encryption.upgrade_marker_to_aes, "tb_order_item"),
        (encryption.repair_double_encryption, "tb_order"),
        (backups.restore_from_backup, "tb_customer"),
        (backups.clear_verified_backups, "tb_order_item"),
        (updates.apply_sparse_update, "tb_customer"),
        (updates.apply_bulk_update, "tb_order"),
        (updates.merge_order_changes, "tb_order"),
        (control.config_register, "migration_config"),
    ],
)
def test_job_preserves_schema_and_is_idempotent(
    spark, warehouse, odd_dir, work_dir, job, table
):
    before = read_input_rows(odd_dir, table)
    job(spark, odd_dir, work_dir)
    after = collect_dicts(warehouse.read(table))
    assert list(after[0]) == list(before[0])
    assert any(row not in before for row in after)

    job(spark, odd_dir, work_dir)
    assert warehouse.table(table).version() == 2
    assert_rows_equal(warehouse.read(table), after)


@pytest.mark.parametrize(
    ("spec", "error"),
    [
        (TableSpec("tb_order", (), ("recipient_name",)), MissingPrimaryKeyError),
        (
            TableSpec("tb_order", ("no_such_key",), ("recipient_name",)),
            UnknownColumnError,
        ),
        (TableSpec("tb_order", ("order_id",), ()), InvalidTargetsError),
        (
            TableSpec("tb_order", ("order_id",), ("recipient_name", "no_such_target")),
            InvalidTargetsError,
        ),
        (TableSpec("tb_order", ("order_id",), ("total_amount",)), InvalidTargetsError),
        (
            TableSpec("tb_order", ("order_id", "status"), ("status",)),
            InvalidTargetsError,
        ),
        (
            TableSpec("tb_order", ("order_id", "customer_id"), ("recipient_name",)),
            InvalidPrimaryKeyError,
        ),
        (TableSpec("tb_order_item", ("order_id",), ("price",)), InvalidPrimaryKeyError),
    ],
)
def test_invalid_primary_key_or_target_fails_before_writing(warehouse, spec, error):
    with pytest.raises(error):
        migrate(warehouse, spec, ProtectionConfig(MarkerCipher()))
    assert not warehouse.work.exists()


def test_scanning_an_unknown_column_fails(warehouse):
    with pytest.raises(UnknownColumnError):
        keys.scan_in_key_order(
            warehouse.read("tb_order"),
            TableSpec("tb_order", ("order_id",), ("nothing",)),
        )


def test_column_names_may_contain_dots_spaces_and_backticks(spark, warehouse):
    warehouse.table("order").publish(
        spark.createDataFrame([(1, "x", "y")], ["the.id", "a.b c", "d`e"])
    )
    spec = TableSpec("order", ("the.id",), ("A.B C", "d`e"))
    version = migrate(
        warehouse, spec, ProtectionConfig(MarkerCipher(), backup=True, verify=True)
    )
    assert_rows_equal(version.rows, [(1, MARKER + "x", MARKER + "y", "x", "y")])


def test_encrypt_rejects_count_column_name_collision(spark):
    with pytest.raises(ValueError, match="already has a column named cells_encrypted"):
        protect.encrypt(
            spark.createDataFrame([("x", 9)], ["cell", "Cells_Encrypted"]),
            ["cell"],
            MarkerCipher(),
        )


def test_checksums_ignore_encryption_changes_but_detect_content_changes(
    spark, warehouse, odd_dir, work_dir
):
    def collect_checksums():
        return {
            row[:2]: row[2:]
            for row in profiles.content_checksums(spark, odd_dir, work_dir).collect()
        }

    before = collect_checksums()
    orders = read_input_rows(odd_dir, "tb_order")
    assert before["tb_order", "status"][:2] == (
        len(orders),
        sum(row["status"] is not None for row in orders),
    )

    migrate(warehouse, CUSTOMERS, ProtectionConfig(AesEcb(KEY)))
    for job in (
        migrations.migrate_table,
        encryption.repair_double_encryption,
        encryption.upgrade_marker_to_aes,
    ):
        job(spark, odd_dir, work_dir)
    assert collect_checksums() == before

    migrations.migrate_table(spark, odd_dir, work_dir, cipher=AesGcm(KEY))
    for job in (encryption.upgrade_aes_to_gcm, encryption.rotate_encryption_key):
        job(spark, odd_dir, work_dir)
    assert collect_checksums() == before

    updates.apply_composite_key_update(spark, odd_dir, work_dir)
    assert [
        name for name, actual in collect_checksums().items() if actual != before[name]
    ] == [("tb_order_item", "price")]


def test_gcm_upgrade_preserves_plaintext_and_produces_unique_ciphertexts(
    spark, odd_dir
):
    upgraded_df = encryption.upgrade_aes_to_gcm(spark, odd_dir)
    decrypted_df = upgraded_df.select(
        "customer_id", AesGcm(model.OTHER_KEY).decrypt(F.col("email"))
    )
    customers = read_input_rows(odd_dir, "tb_customer")
    assert_rows_equal(
        decrypted_df,
        [
            (c["customer_id"], model.coalesce(model.unseal(c["email"]), c["email"]))
            for c in customers
        ],
    )

    ciphertexts = {
        row["email"]
        for row in collect_dicts(
            upgraded_df.filter(F.col("email").startswith("enc:v1:"))
        )
    }
    assert len(ciphertexts) == sum(
        model.sealed(customer["email"]) for customer in customers
    )


def test_cast_to_string_rejects_nested_and_binary_columns(spark):
    df = spark.range(1).select(F.array("id").alias("list"), F.lit(b"x").alias("bytes"))
    for name in df.columns:
        with pytest.raises(InvalidTargetsError):
            protect.cast_targets_to_string(df, [name])


def test_quarantine_records_keys_and_widths_but_no_values(
    spark, warehouse, odd_dir, work_dir
):
    outcomes = collect_dicts(
        migrations.migrate_with_quarantine(spark, odd_dir, work_dir)
    )
    widths = {"phone": 24, "email": 44}
    expected = [
        (row["customer_id"], name, widths[name], len(model.seal(row[name])))
        for row in outcomes
        for name in row["overflow_columns"]
    ]
    assert expected
    assert_rows_equal(warehouse.read(quarantine_table_name("tb_customer")), expected)
    for outcome, count in warehouse.table("tb_customer").counts().items():
        assert count == sum(row["outcome"] == outcome.upper() for row in outcomes)


def test_repair_handles_deeply_nested_encryption_layers(spark):
    nested_value = "core"
    for _ in range(20):
        nested_value = model.seal(nested_value)
    values = [nested_value, MARKER * 5000 + model.seal(MARKER * 70 + "core")]
    df = materialize(
        create_small_dataframe(
            spark,
            [{"id": n, "cell": v} for n, v in enumerate(values)],
            "id int, cell string",
        )
    )
    repaired_df = recipher.list_repaired_cells(
        recipher.repair_layers(df, ["cell"], AesEcb(KEY)), ["id"], ["cell"]
    )
    assert_rows_equal(
        repaired_df,
        [
            (0, "cell", 0, 20, model.seal("core")),
            (1, "cell", 5070, 1, model.seal("core")),
        ],
    )


def test_encrypt_runs_in_single_stage_and_evaluates_cipher_once_per_target(
    warehouse, aes
):
    plan = get_query_plan(
        protect.encrypt(warehouse.read("tb_customer"), CUSTOMERS.targets, aes)
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert (
        plan.count("aesEncrypt") == plan.count("aesDecrypt") == len(CUSTOMERS.targets)
    )


def test_schema_plan_widens_every_narrow_target_to_fit_ciphertext(
    spark, sample_dir, aes
):
    declared_widths = {
        (row["table_name"], row["column_name"]): row["character_maximum_length"]
        for row in read_input_rows(sample_dir, "column_catalog")
        if row["table_schema"] == "public"
    }
    plan = collect_dicts(catalogs.plan_schema_changes(spark, sample_dir, cipher=aes))
    planned_widths = {
        (row["table_name"], row["column_name"]): row["width"]
        for row in plan
        if row["change"] == "WIDEN"
    }
    for spec, df in Warehouse(spark, sample_dir).read_each(TABLES).items():
        max_lengths = df.agg(
            *[
                F.max(F.length(protect.new_value(F.col(target), aes)))
                for target in spec.targets
            ]
        ).first()
        for target, length in zip(spec.targets, max_lengths, strict=True):
            assert planned_widths.get((spec.name, target)) == (
                length if length > declared_widths[spec.name, target] else None
            )

    active_tables = {
        row["target_table_name"]
        for row in collect_dicts(control.config_active(spark, sample_dir))
    }
    narrow_columns = (
        catalogs.config_preflight(spark, sample_dir)
        .filter("verdict = 'TOO_NARROW'")
        .collect()
    )
    assert (
        set()
        < {row[:2] for row in narrow_columns if row.table_name in active_tables}
        <= planned_widths.keys()
    )


def test_schema_plan_uses_worst_case_width_for_table_without_data(spark, odd_dir):
    plan_df = catalogs.plan_schema_changes(spark, odd_dir).filter(
        "table_name = 'member' AND column_name = 'pin'"
    )
    assert_rows_equal(
        plan_df.select("basis", "statement"),
        [
            (
                "CATALOG",
                'ALTER TABLE "public"."member" ADD COLUMN IF NOT EXISTS "pin_bak" character varying(23)',
            ),
            (
                "WORST_CASE",
                'ALTER TABLE "public"."member" ALTER COLUMN "pin" TYPE varchar(128)',
            ),
        ],
    )
