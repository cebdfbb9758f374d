"""Tests for the command-line interface."""

import json

import pytest

from colshield.cli import main
from colshield.functions.ciphers import AesGcm
from colshield.jobs.shop import ORDERS
from colshield.operators.protect import decrypt
from tests.support.compare import assert_rows_equal, read_input_rows
from tests.support.model import (
    KEY,
    OTHER_KEY,
    pending,
    is_base64_aes_blocks,
    add_marker,
)

# The synthetic tables contain corrupted ciphertext and values encrypted with a previous key.
TOLERATE_CORRUPTION_ARGS = "--tolerate-unopened", 0.5


@pytest.fixture
def run(spark, odd_dir, work_dir):
    return lambda *args: main(
        [*map(str, args), "--data", odd_dir, "--work", work_dir], spark
    )


@pytest.fixture
def key_file(tmp_path):
    (tmp_path / "key").write_bytes(OTHER_KEY)
    return tmp_path / "key"


def test_jobs_command_lists_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "migrate_all_tables             Encrypt the configured columns"
        in capsys.readouterr().out
    )


def test_migrate_with_key_file_and_rerun(run, warehouse, odd_dir, key_file, capsys):
    cipher_args = "--cipher", "aes-gcm", "--key-file", key_file
    assert run("migrate", "--table", "tb_order", *cipher_args) == 1
    migrate_args = (
        "migrate",
        "--table",
        "tb_order",
        *cipher_args,
        *TOLERATE_CORRUPTION_ARGS,
        "--verify",
        "--check-keys",
    )
    assert run(*migrate_args) == 0
    assert run(*migrate_args) == 1
    assert run(*migrate_args, "--rerun", "--bytes-per-part", 10**6) == 0

    decrypted_df = decrypt(
        warehouse.read("tb_order"), ORDERS.targets, AesGcm(OTHER_KEY)
    )
    assert decrypted_df.filter("cells_decrypted > 0").count() > 0
    assert_rows_equal(
        decrypted_df.drop("cells_decrypted"), read_input_rows(odd_dir, "tb_order")
    )

    capsys.readouterr()
    assert run("superseded", "tb_order") == 0
    assert (
        capsys.readouterr().out.splitlines() == warehouse.table("tb_order").superseded()
    )


def test_rerun_with_different_key_requires_previous_key_or_override(
    run, warehouse, key_file, tmp_path, capsys
):
    migrate_args = (
        "migrate",
        "--table",
        "tb_order",
        "--rerun",
        "--cipher",
        "aes-gcm",
        "--key-file",
        key_file,
        *TOLERATE_CORRUPTION_ARGS,
    )
    assert run(*migrate_args) == 0
    (tmp_path / "old key").write_bytes(OTHER_KEY)
    key_file.write_bytes(KEY)
    assert run(*migrate_args) == 1
    assert "WRONG_KEY" in capsys.readouterr().out
    assert run(*migrate_args, "--earlier-key-file", tmp_path / "old key") == 0
    assert warehouse.table("tb_order").counts()["write_count"] == 0
    assert run(*migrate_args, "--any-key") == 0


def test_layout_then_partial_migration_full_migration_and_rollback(
    run, warehouse, odd_dir, tmp_path, capsys
):
    (tmp_path / "ranges.csv").write_text("first_order_id,last_order_id\n90,200\n")
    common_args = ("--table", "tb_order", "--cipher", "marker")
    table = warehouse.table("tb_order")
    assert run("lay-out", "tb_order", "--parts", 10) == 0
    assert (
        run(
            "migrate",
            *common_args,
            "--ranges",
            tmp_path / "ranges.csv",
            "--where",
            "status = 'PENDING'",
        )
        == 0
    )
    selected_rows = [
        row
        for row in read_input_rows(odd_dir, "tb_order")
        if 90 <= row["order_id"] <= 200 and row["status"] == "PENDING"
    ]
    expected = [
        row
        | {
            name: add_marker(row[name])
            for name in ORDERS.targets
            if row in selected_rows
        }
        for row in read_input_rows(odd_dir, "tb_order")
    ]
    assert_rows_equal(table.read(), expected)
    assert table.counts()["read_count"] == 60

    for command, status in ("migrate", "COMPLETE"), ("rollback", "ACTIVE"):
        capsys.readouterr()
        assert run(command, *common_args) == 0
        assert f"|{status}|" in capsys.readouterr().out.replace(" ", "")


def test_rotated_gcm_table_decrypts_with_new_key(
    run, warehouse, odd_dir, key_file, tmp_path
):
    new_key_file = tmp_path / "next key"
    new_key_file.write_bytes(bytes(range(32)))
    assert (
        run(
            "migrate",
            "--table",
            "tb_order",
            "--cipher",
            "aes-gcm",
            "--key-file",
            key_file,
            *TOLERATE_CORRUPTION_ARGS,
        )
        == 0
    )

    table_options = {
        "table": ORDERS.name,
        "key_columns": ORDERS.keys,
        "targets": ORDERS.targets,
    }
    option_args = [
        f"--option={name}={json.dumps(value)}" for name, value in table_options.items()
    ]
    assert (
        run(
            "job",
            "rotate_gcm_key",
            "--key-file",
            key_file,
            "--new-key-file",
            new_key_file,
            *option_args,
        )
        == 0
    )
    assert (
        run(
            "job",
            "decrypt_tables",
            "--key-file",
            new_key_file,
            "--option",
            'tables=["tb_order"]',
        )
        == 0
    )
    assert_rows_equal(warehouse.read("tb_order"), read_input_rows(odd_dir, "tb_order"))


def test_snapshot_is_listed_as_superseded_only_after_release(run, capsys):
    assert (
        run("job", "sink_table_snapshot", "--option", "table=tb_order", "--show", 0)
        == 0
    )
    assert run("migrate", "--table", "tb_order", "--cipher", "marker") == 0
    for release_args, expect_listed in ([], False), (["--release", 1], True):
        capsys.readouterr()
        assert run("superseded", "tb_order", *release_args) == 0
        assert ("v000001" in capsys.readouterr().out) == expect_listed


def test_dry_run_reports_counts_without_writing(
    run, warehouse, odd_dir, key_file, capsys
):
    cipher_args = "--cipher", "aes-gcm", "--key-file", key_file, "--trust-shape"
    assert run("migrate", "--table", "tb_order_item", "--dry-run", *cipher_args) == 1
    assert "WRONG_KEY" in capsys.readouterr().out
    assert (
        run(
            "migrate",
            "--table",
            "tb_order_item",
            "--dry-run",
            *cipher_args,
            *TOLERATE_CORRUPTION_ARGS,
        )
        == 0
    )
    prices = [row["price"] for row in read_input_rows(odd_dir, "tb_order_item")]
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        f"|READY|NULL|{len(prices)}|{sum(pending(price) and not is_base64_aes_blocks(price) for price in prices)}|"
        in output
    )
    assert not warehouse.work.exists()


def test_failed_run_prints_report_and_exits_with_code_1(run, capsys):
    assert run("migrate", "--table", "keyless", "--cipher", "marker") == 1
    assert "NO_KEY" in capsys.readouterr().out


def test_set_status_reports_matched_row_count(run, capsys):
    assert run("set-status", "ACTIVE", "--all", "--only-if", "COMPLETE") == 0
    assert capsys.readouterr().out == "1 control rows hit\n"


def test_job_accepts_options_and_writes_output(spark, run, tmp_path):
    assert (
        run(
            "job", "recent_runs", "--option", "limit=2", "--output", tmp_path / "result"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_cipher_plugin_loads_from_factory_path(run, tmp_path, capsys):
    (tmp_path / "settings").write_text(json.dumps({"pad": "x"}))
    plugin_args = (
        "--cipher",
        "colshield.functions.plugin:XorClient",
        "--plugin-settings",
        tmp_path / "settings",
    )
    assert run("job", "encrypt_columns_custom", *plugin_args) == 0
    assert "ext:" in capsys.readouterr().out


@pytest.mark.parametrize(
    "words",
    [
        "job encrypt_columns_aes",
        "job encrypt_through_service",
        "job migrate_table",
        "job migrate_table --cipher aes-gcm",
        "job recent_runs --cipher marker",
        "job recent_runs --option colour=red",
        "migrate",
        "migrate --cipher aes-ecb",
        "migrate --cipher marker --rerun",
        "migrate --cipher marker --live",
        "migrate --cipher marker --ranges ranges.csv",
        "migrate --cipher marker --table tb_order --where true",
        "rollback --table tb_order",
        "rollback --cipher marker",
        "rollback --cipher marker --table tb_order --table tb_customer --ranges ranges.csv",
        "rollback --cipher marker --table tb_order --where true",
        "rotate --table tb_order",
    ],
)
def test_missing_or_invalid_arguments_exit_with_usage_error(run, warehouse, words):
    with pytest.raises(SystemExit, match="2"):
        run(*words.split())
    assert not warehouse.work.exists()
