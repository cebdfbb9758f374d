"""Tests for key usage reporting and key rotation. All rows, keys and corrupted cells are synthetic."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from colshield.cli import main
from colshield.errors import MissingPrimaryKeyError, VerificationError
from colshield.functions.ciphers import AesEcb
from colshield.jobs.rotation import key_usage, rotate_all_tables
from colshield.jobs.shop import CONTACTS, ORDERS, TABLES
from colshield.operators.control import CONTROL_TABLE
from colshield.operators.keyring import Keyring
from colshield.plans.rewrite import read_run_record
from colshield.plans.rotation import rotate_table
from colshield.sources.ledger import STEPS_TABLE, Ledger
from colshield.sources.storage import create_small_dataframe
from colshield.sources.warehouse import Warehouse
from tests.support import model
from tests.support.compare import (
    assert_rows_equal,
    get_query_plan,
    collect_dicts,
    read_input_rows,
)
from tests.support.model import KEY, MARKER, OTHER_KEY, seal, seal_gcm
from tests.support.notes import NOTES_SPEC, get_input_files, ranges, store

THIRD_KEY = b"a third test key"
# Found by brute-force search: this ciphertext also decrypts under OTHER_KEY, producing garbage.
AMBIGUOUS_KEY_CIPHERTEXT = seal("note0425892")


@pytest.fixture
def ring(spark):
    return Keyring([OTHER_KEY, KEY])


@pytest.fixture
def notes(spark, tmp_path):
    return Warehouse(spark, tmp_path / "input", tmp_path / "work")


@pytest.fixture
def passes(monkeypatch):
    """Record the input row count and task count of each ``Keyring.rotate`` call."""
    original_rotate, calls = Keyring.rotate, []

    def rotate_spy(keyring, df, targets):
        calls.append({"rows": df.count(), "tasks": df.rdd.getNumPartitions()})
        return original_rotate(keyring, df, targets)

    monkeypatch.setattr(Keyring, "rotate", rotate_spy)
    return calls


def opened(cell, key):
    return model.coalesce(model.unseal(cell, key), model.unseal_gcm(cell, key))


def suspect(cell):
    return (
        cell.startswith(model.GCM_PREFIX)
        or model.shaped(cell)
        or model.is_base64_aes_blocks(cell)
    )


def classify_cell(cell):
    """Return ``((state, mode, key_index), is_layered)`` for a cell."""
    if model.blank(cell):
        return ("BLANK", None, None), False
    decrypted = {
        index: text
        for index, key in enumerate((KEY, OTHER_KEY))
        if (text := opened(cell, key)) is not None
    }
    payload = next(iter(decrypted.values()), cell)
    while model.marked(payload):
        payload = payload.removeprefix(MARKER)
    mode = "GCM" if cell.startswith(model.GCM_PREFIX) else "ECB"
    if decrypted:
        return (
            ("SEALED", mode, *decrypted)
            if len(decrypted) == 1
            else ("AMBIGUOUS", mode, None)
        ), suspect(payload)
    if model.marked(cell):
        return ("MARKED", None, None), suspect(payload)
    return ("UNOPENED" if suspect(cell) else "PENDING", None, None), False


def protected_columns(row, spec):
    return [name for name in row if name.removesuffix("_bak") in spec.targets]


def test_rotation_preserves_mode_and_only_reencrypts_unambiguous_old_key_cells(spark):
    assert opened(AMBIGUOUS_KEY_CIPHERTEXT, OTHER_KEY) is not None
    cases = [
        (seal("서울"), seal("서울", THIRD_KEY), (1, 0, 0, 0, 0)),
        (seal("", OTHER_KEY), seal("", THIRD_KEY), (1, 0, 0, 0, 0)),
        (seal(seal("x")), seal(seal("x"), THIRD_KEY), (1, 0, 0, 0, 1)),
        (seal("x", THIRD_KEY), None, (0, 1, 0, 0, 0)),
        (seal_gcm("x", THIRD_KEY), None, (0, 1, 0, 0, 0)),
        (AMBIGUOUS_KEY_CIPHERTEXT, None, (0, 0, 1, 0, 0)),
        (seal_gcm("x")[:-4], None, (0, 0, 0, 1, 0)),
        (MARKER + seal("x"), None, (0, 0, 0, 0, 1)),
        *[
            (cell, None, (0, 0, 0, 0, 0))
            for cell in (None, "", " ", "plain", MARKER + "x")
        ],
    ]
    keyring = Keyring([THIRD_KEY, KEY, OTHER_KEY])
    cells = [seal_gcm("긴" * 500), *[case[0] for case in cases]]
    df = create_small_dataframe(
        spark, [{"a.b": cell} for cell in cells], "`a.b` string"
    )
    gcm_row, *other_rows = keyring.rotate(df, ["a.b"]).collect()
    assert (model.unseal_gcm(gcm_row[0], THIRD_KEY), *gcm_row[1:]) == (
        "긴" * 500,
        1,
        0,
        0,
        0,
        0,
    )
    assert other_rows == [(after or before, *counts) for before, after, counts in cases]


def test_plan_decrypts_once_per_key_and_mode_without_shuffle_or_key_leak(spark, ring):
    plan = get_query_plan(
        ring.rotate(
            spark.range(9).select(F.col("id").cast("string").alias("note")), ["note"]
        )
    )
    assert plan.count("aesDecrypt") == 4
    assert not any(
        text in plan for text in ("Exchange", KEY.decode(), KEY.hex().upper())
    )


@pytest.mark.parametrize("keys", [[], [KEY, KEY]])
def test_keyring_rejects_missing_or_duplicate_keys(keys):
    with pytest.raises(ValueError, match="keyring"):
        Keyring(keys)


def test_incremental_rotation_rewrites_only_files_with_old_key(spark, notes, ring):
    files = [
        [(1, seal("a", OTHER_KEY)), (2, "plain")],
        [(3, seal("b")), (4, seal("c"))],
        [(None, seal("d"))],
    ]
    paths = store(notes, files)
    table = notes.table("notes")
    first = rotate_table(table, NOTES_SPEC, ring, ranges(spark, (2, 3)), verify=True)
    assert get_input_files(first.rows) & set(paths) == {paths[0], paths[2]}
    assert [
        first.counts[name] for name in ("read_count", "cells_rotated", "cells_current")
    ] == [4, 1, 0]

    second = rotate_table(table, NOTES_SPEC, ring)
    assert get_input_files(second.rows) & set(paths) == {paths[0]}
    rotated_rows = [
        (key, seal(text, OTHER_KEY))
        for key, text in ((1, "a"), (3, "b"), (4, "c"), (None, "d"))
    ]
    assert_rows_equal(table.read(notes=True), [(2, "plain"), *rotated_rows])

    third = rotate_table(table, NOTES_SPEC, ring, verify=True)
    assert get_input_files(third.rows) == get_input_files(second.rows)
    assert (third.counts["cells_rotated"], third.counts["cells_current"]) == (0, 4)


def test_rotation_decrypts_clearly_stale_files_once_and_finds_rare_old_key_cells(
    notes, ring, passes
):
    old, new = seal("a"), seal("a", OTHER_KEY)
    cells_by_file = [
        [old, new, "plain"] * 10_000,
        [new] * 1_999 + [old],
        [new] * 1_999 + [AMBIGUOUS_KEY_CIPHERTEXT],
    ]
    files = [
        list(enumerate(cells, 100_000 * index))
        for index, cells in enumerate(cells_by_file)
    ]
    store(notes, files)
    table = notes.table("notes")
    version = rotate_table(table, NOTES_SPEC, ring)

    assert_rows_equal(
        table.read(notes=True),
        [(key, new if cell == old else cell) for file in files for key, cell in file],
    )
    metric_names = (
        "read_count",
        "write_count",
        "filter_count",
        "cells_rotated",
        "cells_current",
        "cells_ambiguous",
    )
    assert [version.counts[name] for name in metric_names] == [
        34_000,
        10_001,
        23_999,
        10_001,
        13_998,
        1,
    ]
    expected_run_record = [
        (1, "REWRITTEN", 30_000, 10_000),
        (2, "REWRITTEN", 2_000, 1),
        (3, "REUSED", 2_000, 0),
    ]
    assert_rows_equal(read_run_record(table, version.number), expected_run_record)
    assert sum(scan["rows"] for scan in passes) < 40_000


def test_consecutive_encrypted_files_are_distributed_across_tasks(
    spark, notes, ring, passes
):
    n_files = 3 * spark.sparkContext.defaultParallelism
    store(notes, [[(key, seal("a") if key < 3 else "plain")] for key in range(n_files)])
    assert (
        rotate_table(notes.table("notes"), replace(NOTES_SPEC, keys=()), ring).counts[
            "cells_rotated"
        ]
        == 3
    )
    assert passes == [{"rows": n_files, "tasks": n_files}]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_table_without_primary_key_supports_full_but_not_range_rotation(
    spark, notes, ring
):
    store(notes, [[(1, seal("a"))] * 2, [(None, "plain")]])
    table = notes.table("notes")
    keyless_spec = replace(NOTES_SPEC, keys=())
    with pytest.raises(MissingPrimaryKeyError):
        rotate_table(table, keyless_spec, ring, ranges(spark, (0, 1)))
    assert (
        rotate_table(table, keyless_spec, ring, verify=True).counts["cells_rotated"]
        == 2
    )
    assert_rows_equal(table.read(), [*[(1, seal("a", OTHER_KEY))] * 2, (None, "plain")])


@pytest.mark.parametrize("keys", [NOTES_SPEC.keys, ()])
def test_rotation_that_corrupts_plaintext_is_not_published(
    notes, ring, monkeypatch, keys
):
    store(notes, [[(1, seal("a"))] * 2])
    original_encrypt = AesEcb.encrypt
    table = notes.table("notes")
    monkeypatch.setattr(
        AesEcb,
        "encrypt",
        lambda cipher, cell: original_encrypt(cipher, F.repeat(cell, 2)),
    )
    with pytest.raises(VerificationError):
        rotate_table(table, replace(NOTES_SPEC, keys=keys), ring, verify=True)
    assert table.version() == 0


def test_key_usage_matches_brute_force_decryption(spark, data_dir):
    cell_counts, layered_counts = Counter(), Counter()
    for spec in (*TABLES, CONTACTS):
        for row in read_input_rows(data_dir, spec.name):
            for name in protected_columns(row, spec):
                category, is_layered = classify_cell(row[name])
                cell_counts[spec.name, name, *category] += 1
                layered_counts[spec.name, name, *category] += is_layered
    assert_rows_equal(
        key_usage(spark, data_dir),
        [
            (*group, count, layered_counts[group])
            for group, count in cell_counts.items()
        ],
    )


def test_rotate_all_tables_changes_only_target_and_backup_columns(
    spark, data_dir, work_dir
):
    report = {
        row["table_name"]: row
        for row in collect_dicts(rotate_all_tables(spark, data_dir, work_dir))
    }
    warehouse = Warehouse(spark, data_dir, work_dir)
    for spec in (spec for spec in TABLES if read_input_rows(data_dir, spec.name)):
        output_by_key = {
            tuple(row[key] for key in spec.keys): row
            for row in collect_dicts(warehouse.read(spec.name))
        }
        rotated_counts = []
        for row in read_input_rows(data_dir, spec.name):
            rotated_columns = [
                name
                for name in protected_columns(row, spec)
                if classify_cell(row[name])[0][2] == 0
            ]
            output_row = output_by_key.pop(tuple(row[key] for key in spec.keys))
            expected = row | {name: opened(row[name], KEY) for name in rotated_columns}
            assert (
                output_row
                | {
                    name: opened(output_row[name], OTHER_KEY)
                    for name in rotated_columns
                }
                == expected
            )
            rotated_counts.append(len(rotated_columns))
        counts = [
            report[spec.name][name]
            for name in ("read_count", "write_count", "cells_rotated")
        ]
        assert (counts, output_by_key) == (
            [len(rotated_counts), sum(map(bool, rotated_counts)), sum(rotated_counts)],
            {},
        )
    assert warehouse.table(CONTROL_TABLE).version() == 0


def test_rotate_command_records_run_in_ledger(
    spark, warehouse, odd_dir, work_dir, tmp_path
):
    (tmp_path / "old").write_bytes(KEY)
    (tmp_path / "new").write_bytes(OTHER_KEY)
    argv = [
        "rotate",
        "--data",
        odd_dir,
        "--work",
        work_dir,
        "--table",
        ORDERS.name,
        f"--key-file={tmp_path / 'new'}",
    ]
    with pytest.raises(SystemExit, match="2"):
        main(argv, spark)
    assert (
        main([*argv, f"--earlier-key-file={tmp_path / 'old'}", "--verify"], spark) == 0
    )

    def count_old_key_rows(rows):
        return sum(
            any(opened(row[name], KEY) is not None for name in ORDERS.targets)
            for row in rows
        )

    count_before = count_old_key_rows(read_input_rows(odd_dir, ORDERS.name))
    assert (
        count_before
        > 0
        == count_old_key_rows(collect_dicts(warehouse.read(ORDERS.name)))
    )
    steps_df = (
        Ledger(warehouse)
        .read_recent(STEPS_TABLE)
        .select("step_name", "status", "write_count")
    )
    assert_rows_equal(steps_df, [("rotationStep_tb_order", "COMPLETED", count_before)])
