"""Tests for importing and encrypting CSV dumps. All records are synthetic, some deliberately malformed."""

import itertools

import pytest
from py4j.protocol import Py4JJavaError

from colshield.functions.ciphers import AesEcb
from colshield.jobs.migrations import ORDER_DUMP, import_order_dump
from colshield.plans.csv_import import import_dump
from colshield.plans.quarantine import quarantine_table_name
from colshield.sources.csv_dump import MALFORMED_RECORD, read_dump, write_dump
from colshield.sources.storage import create_small_dataframe
from colshield.spec import TableSpec
from tests.support import model
from tests.support.compare import assert_rows_equal, read_input_rows
from tests.support.odd_shop import CELLS

NOTES_SPEC = TableSpec("notes", ("id",), ("note",))


def import_csv_text(warehouse, tmp_path, text):
    (tmp_path / "notes.csv").write_bytes(text.encode())
    return import_dump(
        warehouse,
        str(tmp_path / "notes.csv"),
        "id int, note string",
        NOTES_SPEC,
        AesEcb(model.KEY),
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    special_chars = [
        '"',
        "\\",
        ",",
        "\r",
        "\n",
        " ",
        "\0",
        "#",
        "\N{BYTE ORDER MARK}",
        "a",
    ]
    texts = CELLS + [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    rows = [
        {"first": text, "number": number, "last": text}
        for number, text in enumerate([*texts, "x" * 3_000_000])
    ]
    rows.append(dict.fromkeys(rows[0]))
    schema = "first string, number int, last string"

    write_dump(create_small_dataframe(spark, rows, schema), str(tmp_path / "dump"))
    assert_rows_equal(
        read_dump(spark, str(tmp_path / "dump"), schema),
        [row | {MALFORMED_RECORD: None} for row in rows],
    )


def test_null_key_orders_are_protected_and_quarantined(
    spark, warehouse, odd_dir, work_dir, tmp_path
):
    write_dump(warehouse.read("order_feed"), str(tmp_path / "dump"))
    accepted_df = import_order_dump(spark, str(tmp_path / "dump"), work_dir)

    rows = model.add_markers_to_rows(
        read_input_rows(odd_dir, "order_feed"), ORDER_DUMP.targets
    )
    null_key_rows = [
        row | {MALFORMED_RECORD: None, "reason": "NULL_KEY"}
        for row in rows
        if row["order_id"] is None
    ]
    assert_rows_equal(accepted_df, [row for row in rows if row["order_id"] is not None])
    assert_rows_equal(
        warehouse.read(quarantine_table_name("order_feed")), null_key_rows
    )
    expected_counts = {
        "rows_read": len(rows),
        "rows_accepted": len(rows) - len(null_key_rows),
        "rows_rejected": len(null_key_rows),
    }
    assert warehouse.table("order_feed").counts() == expected_counts


def test_malformed_records_are_quarantined_as_encrypted_raw_text(warehouse, tmp_path):
    version = import_csv_text(
        warehouse, tmp_path, "id,note\n1,fine\ntwo,secret\n3,slipped,secret\n"
    )
    assert_rows_equal(version.rows, [(1, model.seal("fine"))])

    quarantined_rows = warehouse.read(quarantine_table_name("notes")).collect()
    assert {(row.id, row.note, row.reason) for row in quarantined_rows} == {
        (None, None, "MALFORMED")
    }
    assert {
        model.unseal(row[MALFORMED_RECORD]).strip() for row in quarantined_rows
    } == {"two,secret", "3,slipped,secret"}


@pytest.mark.parametrize("header", ["note,id", "id,remark", "id", "id,note,more"])
def test_header_mismatch_fails_import(warehouse, tmp_path, header):
    with pytest.raises(Py4JJavaError, match="header"):
        import_csv_text(warehouse, tmp_path, f"{header}\n1,2\n")
    assert not warehouse.table("notes").exists()


def test_crlf_dump_preserves_embedded_line_breaks(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(
        b'id,note\r\n1,plain\r\n2,"a\r\nb\nc\r"\r\n3,\r\n'
    )
    df = read_dump(
        spark, str(tmp_path / "notes.csv"), "id int, note string", line_end="\r\n"
    )
    assert_rows_equal(
        df, [(1, "plain", None), (2, "a\r\nb\nc\r", None), (3, None, None)]
    )
