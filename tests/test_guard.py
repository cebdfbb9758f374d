"""Tests for KeyGuard's detection of missing encryption keys. All keys and corrupted cells are synthetic."""

import pytest
from pyspark.sql import functions as F

from colshield.errors import WrongEncryptionKeyError
from colshield.functions.ciphers import AesEcb, AesGcm, aes_ciphers
from colshield.jobs import migrations
from colshield.jobs.shop import CONTACTS, CUSTOMERS
from colshield.operators.guard import KeyGuard
from colshield.plans.table import ProtectionConfig, migrate
from colshield.sources.storage import create_small_dataframe
from colshield.sources.warehouse import Warehouse
from colshield.spec import TableSpec
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts, read_input_rows
from tests.support.model import KEY, OTHER_KEY
from tests.support.odd_shop import CELLS, GCM_CELLS

TWO_TARGET_SPEC = TableSpec("t", ("id",), ("a", "b"))


def opens(cell, keys):
    return any(
        decrypt(cell, key) is not None
        for key in keys
        for decrypt in (model.unseal, model.unseal_gcm)
    )


def state(cell, keys):
    if model.blank(cell):
        return "BLANK"
    if opens(cell, keys):
        return "SEALED"
    if model.marked(cell):
        return "MARKED"
    return (
        "UNOPENED"
        if cell.startswith(model.GCM_PREFIX) or model.shaped(cell)
        else "PENDING"
    )


def make_pairs_df(spark, rows):
    return create_small_dataframe(
        spark, [{"a": a, "b": b} for a, b in rows], "a string, b string"
    )


def test_guarded_migration_attempts_match_reference_model(spark, data_dir):
    contacts = read_input_rows(data_dir, CONTACTS.name)
    expected = []
    for attempt, keys in enumerate([[KEY], [KEY, OTHER_KEY]], start=1):
        states_by_column = {
            name: [state(row[name], keys) for row in contacts]
            for name in CONTACTS.targets
        }
        rejected = any(
            100 * states.count("UNOPENED") > 15 * (len(states) - states.count("BLANK"))
            for states in states_by_column.values()
        )
        for name, states in states_by_column.items():
            for row, cell_state in zip(contacts, states, strict=True):
                final_value = (
                    model.seal(row[name], keys[-1])
                    if cell_state == "PENDING" and not rejected
                    else row[name]
                )
                expected.append(
                    (
                        attempt,
                        row["contact_id"],
                        name,
                        cell_state,
                        rejected,
                        final_value,
                    )
                )
    assert_rows_equal(migrations.migrate_with_key_guard(spark, data_dir), expected)


def test_migration_after_interrupted_rotation_requires_both_keys(
    spark, sample_dir, work_dir, caplog
):
    warehouse = Warehouse(spark, sample_dir, work_dir)
    phone_spec = TableSpec(CONTACTS.name, CONTACTS.keys, ("phone",))
    for key in KEY, OTHER_KEY:
        with pytest.raises(WrongEncryptionKeyError, match="tb_contact.phone"):
            migrate(
                warehouse,
                phone_spec,
                ProtectionConfig(AesEcb(key), guard=KeyGuard(aes_ciphers([key]), 0.15)),
            )
    assert not warehouse.work.exists()

    guard = KeyGuard(aes_ciphers([KEY, OTHER_KEY]), 0.15)
    version = migrate(
        warehouse,
        phone_spec,
        ProtectionConfig(AesEcb(OTHER_KEY), verify=True, guard=guard),
    )
    original_phones = {
        row["contact_id"]: row["phone"]
        for row in read_input_rows(sample_dir, CONTACTS.name)
    }
    changed = {
        row["phone"]: original_phones[row["contact_id"]]
        for row in collect_dicts(version.rows)
    }
    changed = {new: old for new, old in changed.items() if new != old}
    assert changed and all(
        model.unseal(new, OTHER_KEY) == old for new, old in changed.items()
    )
    assert {state(old, [KEY, OTHER_KEY]) for old in changed.values()} <= {
        "PENDING",
        "MARKED",
    }
    assert (
        f"no known key opens {version.counts['phone cells_unopened']} of the"
        in caplog.text
    )
    assert not any(
        secret in caplog.text for secret in (KEY.decode(), OTHER_KEY.decode(), *changed)
    )


def test_tolerance_is_exact_and_applied_per_column(spark):
    unknown_key_ciphertext = model.seal_gcm("x", OTHER_KEY)
    guard = KeyGuard([AesGcm(KEY)], 0.29)
    rows = (
        [(unknown_key_ciphertext, "plain")] * 29
        + [("plain", "plain")] * 71
        + [(" ", "plain")] * 900
    )
    assert guard.judge(make_pairs_df(spark, rows), TWO_TARGET_SPEC) == {"a": 29, "b": 0}
    with pytest.raises(
        WrongEncryptionKeyError, match="29 of the 99 filled cells of t.a"
    ) as exc_info:
        guard.judge(make_pairs_df(spark, rows[:99] + rows[100:]), TWO_TARGET_SPEC)
    assert exc_info.value.columns == ("a",)
    assert guard.judge(make_pairs_df(spark, []), TWO_TARGET_SPEC) == {"a": 0, "b": 0}


@pytest.mark.parametrize("stray", [0, 2_999])
@pytest.mark.parametrize(
    ("mode", "seal"), [(AesGcm, model.seal_gcm), (AesEcb, model.seal)]
)
def test_detects_single_unknown_key_cell_at_any_position(spark, stray, mode, seal):
    cell = F.when(F.col("id") == stray, seal("x", OTHER_KEY)).otherwise(seal("x"))
    with pytest.raises(WrongEncryptionKeyError, match="1 of the 3000"):
        KeyGuard([mode(KEY)]).judge(
            spark.range(3_000).withColumn("cell", cell),
            TableSpec("t", ("id",), ("cell",)),
        )


def test_detects_unknown_key_ciphertext_without_digits(spark):
    digitless_ciphertext = model.seal("010-0000-0034")
    assert not model.shaped(digitless_ciphertext)
    with pytest.raises(WrongEncryptionKeyError):
        KeyGuard([AesEcb(OTHER_KEY)]).judge(
            make_pairs_df(spark, [(digitless_ciphertext, None)]), TWO_TARGET_SPEC
        )


def test_skips_only_encrypted_and_undecryptable_cells(spark):
    guard = KeyGuard(aes_ciphers([KEY]))
    cells_df = make_pairs_df(spark, [(cell, None) for cell in CELLS + GCM_CELLS])
    expected = [
        ("BLANK", False),
        ("SEALED", True),
        ("MARKED", False),
        ("UNOPENED", True),
        ("PENDING", False),
    ]
    assert_rows_equal(
        cells_df.select(guard.state(F.col("a")), guard.spares(F.col("a"))).distinct(),
        expected,
    )


def test_ecb_migration_tolerates_corruption_but_rejects_rerun_with_different_key(
    warehouse,
):
    migrate(
        warehouse,
        CUSTOMERS,
        ProtectionConfig(AesEcb(KEY), guard=KeyGuard([AesEcb(KEY)], 0.3)),
    )
    with pytest.raises(WrongEncryptionKeyError):
        migrate(
            warehouse,
            CUSTOMERS,
            ProtectionConfig(
                AesEcb(OTHER_KEY), guard=KeyGuard([AesEcb(OTHER_KEY)], 0.3)
            ),
        )
