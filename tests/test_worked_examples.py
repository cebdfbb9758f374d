"""Run jobs on small synthetic datasets and compare with manually calculated results."""

from datetime import date, datetime

import pytest

from colshield.jobs.registry import all_jobs
from tests.support import odd_shop
from tests.support.compare import assert_rows_equal

TEXT = "character varying"
USERS = "encryptionStep_users"
CARDS = "encryptionStep_cards"


def at(day, minute, hour=2):
    return datetime(2024, 5, day, hour, minute)


INPUT_TABLES = {
    "migration_config": [
        ("users", "Name, pin,id", None, 2),
        ("cards", "number,", "ACTIVE", 1),
        ("gone", "x", "INACTIVE", None),
    ],
    "key_catalog": [
        ("public", "users", "pk", "PRIMARY KEY", "id", 2, None, None),
        ("public", "users", "pk", "PRIMARY KEY", "shop", 1, None, None),
        ("archive", "cards", "pk", "PRIMARY KEY", "number", 1, None, None),
        ("public", "cards", "fk", "FOREIGN KEY", "holder", 1, "users", "name"),
        ("public", "bills", "fk", "FOREIGN KEY", "payer", 1, "cards", "holder"),
    ],
    "column_catalog": [
        ("public", "users", "id", 1, "bigint", None),
        ("public", "users", "name", 2, TEXT, 50),
        ("public", "users", "name_bak", 3, TEXT, 50),
        ("public", "users", "pin", 4, TEXT, 4),
        ("public", "cards", "number", 1, "text", None),
    ],
    "batch_job_instance": [(1, "migrationJob"), (2, "migrationJob"), (3, "otherJob")],
    "batch_job_execution": [
        (
            10,
            1,
            "FAILED",
            "FAILED",
            "row 17 too long\nat line 3",
            at(1, 0),
            at(1, 0),
            at(1, 30),
        ),
        (
            11,
            1,
            "COMPLETED",
            "COMPLETED",
            None,
            at(3, 0, hour=9),
            at(3, 0, hour=9),
            at(3, 5, hour=9),
        ),
        (12, 3, "COMPLETED", "COMPLETED", None, at(2, 0), at(2, 0), at(2, 1)),
    ],
    "batch_step_execution": [
        (100, 10, USERS, "FAILED", "FAILED", 40, 0, 0, 0, 1, at(1, 0), at(1, 20)),
        (101, 10, USERS, "FAILED", "FAILED", 0, 0, 0, 0, 1, at(1, 10), at(1, 30)),
        (
            102,
            11,
            USERS,
            "COMPLETED",
            "COMPLETED",
            0,
            0,
            0,
            1,
            0,
            at(3, 0, hour=9),
            at(3, 1, hour=9),
        ),
        (
            103,
            12,
            CARDS,
            "COMPLETED",
            "COMPLETED",
            120,
            100,
            10,
            1,
            0,
            at(2, 0),
            at(2, 1),
        ),
    ],
    "batch_job_execution_params": [(11, "rerun", "true"), (12, "note", None)],
}

CIPHERTEXT_LOOKALIKE = "A1" + "a" * 22


def order(order_id, customer_id, name=None, phone=None, address=None):
    return (
        order_id,
        customer_id,
        date(2024, 5, 1),
        name,
        phone,
        address,
        None,
        None,
        None,
        None,
    )


def make_patch_row(patch_id, order_id, product_id, *values):
    entries = [{"column_name": "price", "new_value": value} for value in values]
    return patch_id, "tb_order_item", None, order_id, product_id, entries, None


# All names and contact details are synthetic.
SHOP_TABLES = {
    "migration_config": [
        ("tb_customer", " Phone,email", None, 1),
        ("tb_order", "recipient_phone", "COMPLETE", 2),
    ],
    "column_catalog": [
        ("public", "tb_customer", "phone", 3, TEXT, 20),
        ("public", "tb_order", "recipient_name", 4, TEXT, 23),
        ("archive", "tb_order_item", "price", 3, TEXT, 1),
    ],
    "tb_customer": [
        (
            1,
            "Ann",
            "010-1111-2222",
            "[ENCRYPTED]ann@example.org",
            " \t",
            None,
            None,
            None,
            None,
        ),
        (2, "Bo", CIPHERTEXT_LOOKALIKE, None, None, None, None, "010-3333-4444", None),
        (3, "Cy", None, "", None, None, None, "", None),
    ],
    "tb_order": [
        order(7, 1, "가나다라마바", address="ring 010-1111-2222"),
        order(8, 9),
        order(9, None),
    ],
    "tb_order_item": [
        (7, 2, "5", None),
        (7, 1, None, None),
        (6, 3, CIPHERTEXT_LOOKALIKE + "\n", None),
    ],
    "order_feed": [
        (1, at(1, 0), *order(7, 9)),
        (2, at(1, 0), *order(7, 9)),
        (3, at(1, 0), *order(None, 2)),
    ],
    "row_patch": [
        *[make_patch_row(1, 7, 1, "NULL_MARKED", "", None, "6")] * 2,
        make_patch_row(2, 7, None),
    ],
}

EXPECTED_SHOP_RESULTS = {
    "config_lookup": (
        "true",
        [("tb_customer", True, " Phone,email"), ("tb_order", False, None)],
    ),
    "verification_sample": (
        "true",
        [(2, "010-3333-4444", CIPHERTEXT_LOOKALIKE, 24), (3, "", None, None)],
    ),
    "validate_keys": (
        "true",
        [
            ("order_feed", "{order_id=7}", "REPEATED_KEY", 2),
            ("order_feed", "{order_id=null}", "NULL_KEY", 1),
            ("row_patch", "{order_id=7, product_id=1}", "REPEATED_KEY", 2),
            ("row_patch", "{order_id=7, product_id=null}", "NULL_KEY", 1),
        ],
    ),
    "validate_foreign_keys": (
        "true",
        [
            ("tb_order", "tb_customer", 1, 1, 1, 1),
            ("tb_order_item", "tb_order", 2, 0, 1, 1),
            ("order_feed", "tb_customer", 1, 0, 2, 1),
        ],
    ),
    "check_column_width": (
        "pending_cells > 0",
        [
            ("tb_customer", "phone", "marker", 20, 1, 24, 1),
            ("tb_customer", "phone", "aes", 20, 1, 24, 1),
            ("tb_order", "recipient_name", "marker", 23, 1, 17, 0),
            ("tb_order", "recipient_name", "aes", 23, 1, 44, 1),
            ("tb_order_item", "price", "marker", None, 2, 36, 0),
            ("tb_order_item", "price", "aes", None, 2, 44, 0),
        ],
    ),
    "cell_audit_trail": (
        "outcome <> 'SKIPPED_BLANK' OR row_key = '{customer_id=1}'",
        [
            ("tb_customer", "{customer_id=1}", "phone", "ENCRYPTED"),
            ("tb_customer", "{customer_id=1}", "email", "SKIPPED_MARKED"),
            ("tb_customer", "{customer_id=1}", "address", "SKIPPED_BLANK"),
            ("tb_customer", "{customer_id=2}", "phone", "SKIPPED_SHAPED"),
            ("tb_order", "{order_id=7}", "recipient_name", "ENCRYPTED"),
            ("tb_order_item", "{order_id=7, product_id=2}", "price", "ENCRYPTED"),
            ("tb_order_item", "{order_id=6, product_id=3}", "price", "ENCRYPTED"),
        ],
    ),
    "list_cell_updates": (
        "true",
        [
            (1, 2, "tb_order_item", None, 7, 1, "price", ""),
            (1, 4, "tb_order_item", None, 7, 1, "price", "6"),
        ],
    ),
    "discover_sensitive_columns": (
        "phone_cells + email_cells > 0",
        [
            ("tb_customer", "phone", 2, 1, 0, True, False),
            ("tb_customer", "email", 2, 0, 1, True, False),
            ("tb_customer", "phone_bak", 2, 1, 0, False, True),
            ("tb_order", "delivery_address", 1, 1, 0, False, True),
        ],
    ),
}

EXPECTED_RESULTS = {
    "config_target_columns": (
        "*",
        [("cards", 1, ["number"]), ("users", 2, ["Name", "pin", "id"])],
    ),
    "discover_primary_keys": (
        "*",
        [("users", ["shop", "id"], True), ("cards", [], False), ("gone", [], False)],
    ),
    "config_preflight": (
        "column_name verdict",
        [
            ("name", "OK"),
            ("pin", "TOO_NARROW"),
            ("id", "KEY_COLUMN"),
            ("number", "NO_KEY"),
            ("x", "NO_TABLE"),
        ],
    ),
    "missing_backup_columns": (
        "backup_column data_type character_maximum_length",
        [
            ("pin_bak", TEXT, 4),
            ("id_bak", "bigint", None),
            ("number_bak", "text", None),
        ],
    ),
    "foreign_key_closure": (
        "column_name group_name group_size must_add",
        [
            ("name", "bills.payer", 3, False),
            ("holder", "bills.payer", 3, True),
            ("payer", "bills.payer", 3, True),
        ],
    ),
    "mark_completed": (
        "target_table_name step_execution_id status_after",
        [
            ("users", 102, "COMPLETE"),
            ("cards", 103, "COMPLETE"),
            ("gone", None, "INACTIVE"),
        ],
    ),
    "recent_runs": ("list_position job_execution_id", [(1, 11), (2, 12), (3, 10)]),
    "run_history": (
        "list_position job_instance_id job_execution_id exit_message",
        [
            (1, 2, None, None),
            (2, 1, 11, None),
            (3, 1, 10, "row 17 too long\nat line 3"),
        ],
    ),
    "run_history_with_params": (
        "list_position parameter_name",
        [(1, None), (2, "rerun"), (3, None)],
    ),
    "run_step_history": (
        "list_position step_execution_id",
        [(1, 102), (2, 103), (3, 100), (4, 101)],
    ),
    "latest_run_steps": ("step_no step_name", [(1, CARDS)]),
    "nightly_run_calendar": (
        "*",
        [
            (date(2024, 5, 1), 1, 0, 1, False, "row # too long"),
            (date(2024, 5, 2), 0, 0, 0, True, None),
            (date(2024, 5, 3), 1, 1, 0, True, None),
        ],
    ),
    "purge_run_history": ("row_id rows_kept", [(3, 1), (12, 1), (103, 1), (12, 1)]),
    "audit_step_counts": (
        "*",
        [(102, "EMPTY_RERUN", USERS), (103, "COUNT_MISMATCH", CARDS)],
    ),
    "step_throughput": (
        "table_name rows_per_second median_seconds",
        [("users", 0.0, 60.0), ("cards", 2.0, 60.0)],
    ),
    "failure_recovery": (
        "first_step_id failures recovered_step_id seconds_to_recover",
        [(100, 2, 102, 198_060.0)],
    ),
    "overlapping_steps": ("*", [(101, USERS, at(1, 10), 1)]),
}


@pytest.fixture(scope="module")
def site_dir(tmp_path_factory):
    return odd_shop.write(tmp_path_factory.mktemp("site"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, site_dir, name):
    columns, expected_rows = EXPECTED_RESULTS[name]
    assert_rows_equal(
        all_jobs()[name](spark, site_dir).select(*columns.split()), expected_rows
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return odd_shop.write(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


@pytest.mark.parametrize("name", EXPECTED_SHOP_RESULTS)
def test_table_job_returns_expected_rows(spark, shop_dir, name):
    condition, expected_rows = EXPECTED_SHOP_RESULTS[name]
    assert_rows_equal(
        all_jobs()[name](spark, shop_dir).filter(condition), expected_rows
    )


def test_plan_key_ranges_can_split_order_across_ranges(spark, shop_dir):
    assert_rows_equal(
        all_jobs()["plan_key_ranges"](spark, shop_dir, range_size=2),
        [(1, 6, 3, 7, 1, 2), (2, 7, 2, 7, 2, 1)],
    )
