"""A small shop dataset of edge cases: nulls, ties, duplicates, skewed keys and corrupted ciphertext.

All data is synthetic, including the phone numbers and the deliberately corrupted cells.
"""

import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.model import (
    GCM_PREFIX,
    MARKER,
    OTHER_KEY,
    seal,
    encrypt_bytes,
    seal_gcm,
)

PHONE = "010-1234-5678"

BLANK_CELLS = [None, "", "   ", "\t\r\n", "\x00\x1f"]
PLAINTEXT_CELLS = [
    PHONE,
    "010-9876-5432",
    f" {PHONE} ",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "가나다",
    unicodedata.normalize("NFD", "가나다"),
    "📦 a@b.c",
    "NULL_MARKED",
    "null",
    "\\N",
    '""',
    'say "hi", \\ then\r\nleave\r',
    f"call\n{PHONE} first",
    "[encrypted]x",
    f" {MARKER}x",
    "긴 주소 " * 40,
]
BASE64_LOOKALIKES = [
    "A1" + "a" * 21,
    "A1" + "a" * 22,
    "A1" + "a" * 23,
    "A1" + "a" * 22 + "=",
    "A1==" + "a" * 20,
    "A1" + "a" * 25 + "\n",
    "A1" + "a" * 20 + "é",
    "1" * 24,
    "A" * 64,
    "a1" * 12,
]
ENCRYPTED_CELLS = [
    seal(text)
    for text in (
        PHONE,
        "010-0000-0034",
        "가나다",
        "",
        " ",
        "x" * 16,
        "x" * 47,
        "x" * 100,
    )
]
CORRUPTED_CELLS = [
    seal(PHONE)[:-4],
    seal(PHONE).rstrip("="),
    seal(PHONE) + "\n",
    seal(PHONE)[:-3] + "x==",
    seal("x" * 100)[:76] + "\r\n" + seal("x" * 100)[76:],
    seal(PHONE, OTHER_KEY),
    encrypt_bytes(b"\xff\xfe"),
    encrypt_bytes(b"\xed\xa0\x80"),
    encrypt_bytes(b"\xc0\xaf"),
]
MULTI_LAYER_CELLS = [
    MARKER,
    MARKER + PHONE,
    MARKER * 2,
    MARKER * 3 + PHONE,
    MARKER * 2 + " ",
    MARKER + seal(PHONE),
    MARKER + seal(PHONE, OTHER_KEY),
    seal(MARKER + PHONE),
    seal(seal(PHONE)),
    seal(seal("")),
    seal(MARKER * 2 + seal(seal(MARKER + seal("가나다")))),
]
CELLS = (
    BLANK_CELLS
    + PLAINTEXT_CELLS
    + BASE64_LOOKALIKES
    + ENCRYPTED_CELLS
    + CORRUPTED_CELLS
    + MULTI_LAYER_CELLS
)
GCM_CELLS = [
    *[
        seal_gcm(text)
        for text in (
            PHONE,
            PHONE,
            "",
            "ab",
            "가나다" * 40,
            seal_gcm(PHONE),
            MARKER + PHONE,
        )
    ],
    seal_gcm(PHONE, OTHER_KEY),
    seal_gcm(PHONE, bytes(16)),
    seal_gcm(PHONE)[:-4],
    seal_gcm(PHONE).rstrip("="),
    seal_gcm(PHONE)[:-2] + chr(ord(seal_gcm(PHONE)[-2]) + 1) + "=",
    seal_gcm(PHONE)[:31] + "\r\n\r\n" + seal_gcm(PHONE)[31:],
    MARKER + seal_gcm(PHONE),
    GCM_PREFIX,
    GCM_PREFIX + "abcd",
]

_TYPES_BY_SUFFIX = {
    "id": pa.int64(),
    "count": pa.int64(),
    "at": pa.timestamp("us"),
    "time": pa.timestamp("us"),
    "date": pa.date32(),
    "amount": pa.decimal128(10, 2),
    "priority": pa.int32(),
    "position": pa.int32(),
    "length": pa.int32(),
    "updates": pa.list_(
        pa.struct({"column_name": pa.string(), "new_value": pa.string()})
    ),
}
_ORDER_COLUMNS = (
    "order_id customer_id order_date recipient_name recipient_phone delivery_address total_amount status "
    "created_at updated_at"
)
_COLUMNS_BY_TABLE = {
    "tb_customer": "customer_id customer_name phone email address created_at updated_at phone_bak email_bak",
    "tb_order": _ORDER_COLUMNS,
    "tb_order_item": "order_id product_id price price_bak",
    "tb_contact": "contact_id phone email address updated_at",
    "order_feed": f"change_id captured_at {_ORDER_COLUMNS}",
    "row_patch": "patch_id table_name customer_id order_id product_id column_updates issued_at",
    "migration_config": "target_table_name target_column_name status priority",
    "key_catalog": (
        "table_schema table_name constraint_name constraint_type column_name ordinal_position "
        "ref_table_name ref_column_name"
    ),
    "column_catalog": "table_schema table_name column_name ordinal_position data_type character_maximum_length",
    "batch_job_instance": "job_instance_id job_name",
    "batch_job_execution": (
        "job_execution_id job_instance_id status exit_code exit_message create_time start_time end_time"
    ),
    "batch_step_execution": (
        "step_execution_id job_execution_id step_name status exit_code read_count write_count filter_count "
        "commit_count rollback_count start_time end_time"
    ),
    "batch_job_execution_params": "job_execution_id parameter_name parameter_value",
}
# Infer each column's type from its name suffix.
SCHEMAS = {
    table: pa.schema(
        {
            name: _TYPES_BY_SUFFIX.get(name.rpartition("_")[2], pa.string())
            for name in names.split()
        }
    )
    for table, names in _COLUMNS_BY_TABLE.items()
}

# Timestamps near 02:00, both DST transitions and month boundaries.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 1, 59, 59, 999999),
    datetime(2024, 3, 10, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 12, 2, 0, 59),
    datetime(2024, 3, 13, 2, 1),
    datetime(2024, 11, 3, 1, 30, 0, 1),
]


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to a single Parquet file in ``output_dir``."""
    for name, rows in tables.items():
        write_file(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_file(path: Path, table: str, rows: list[tuple]) -> None:
    schema = SCHEMAS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table in random order, keyed by table name."""
    rng = random.Random(seed)
    rows_by_table = {
        **_generate_shop_tables(rng),
        **_generate_catalog_tables(),
        **_generate_ledger_tables(rng),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _generate_shop_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    customer_ids = [-3, 0, *range(1, len(CELLS) + 20), 2**40]
    order_ids = [-1, *range(10, 1500, 5), 2**62 + 1]

    def random_timestamp():
        return choice([None, *_EDGE_CASE_TIMESTAMPS])

    def make_order(order_id):
        customer_id = choice(
            [None, 999, 35, 35, choice(customer_ids), choice(customer_ids)]
        )
        amount = choice([None, *map(Decimal, ("0", "-0.5", "-1200.50", "99999999.99"))])
        order_date = choice([date(2024, 1, 31), date(1999, 12, 1)])
        phone = choice([PHONE, choice(CELLS), choice(CELLS)])
        status = choice([None, "PENDING"])
        return (
            order_id,
            customer_id,
            order_date,
            choice(CELLS),
            phone,
            choice(CELLS),
            amount,
            status,
            random_timestamp(),
            random_timestamp(),
        )

    def make_patch(patch_id):
        column_names = [
            None,
            "PHONE",
            "nothing",
            "phone",
            "email",
            "address",
            "recipient_name",
            "recipient_phone",
            "price",
        ]
        updates = [
            choice(
                [
                    None,
                    *[
                        {
                            "column_name": choice(column_names),
                            "new_value": choice([None, "", "NULL_MARKED", *CELLS[:12]]),
                        }
                    ]
                    * 9,
                ]
            )
            for _ in range(rng.randrange(9))
        ]
        table = choice(
            [
                "tb_customer",
                "tb_order",
                "tb_order_item",
                "tb_order_item",
                "TB_ORDER",
                "gone",
            ]
        )
        keys = (
            choice([None, 999, *customer_ids[:9]]),
            choice([None, 11, *order_ids[:9]]),
            choice([None, 1, 1, 2, 3]),
        )
        return (
            patch_id,
            table,
            *keys,
            choice([None, *[updates] * 9]),
            random_timestamp(),
        )

    phones = [CELLS[i % len(CELLS)] for i in range(len(customer_ids))]
    orders = [make_order(order_id) for order_id in order_ids]
    changes = [
        make_order(choice([None, 7, 7, 7, 8, *order_ids[:25]])) for _ in range(150)
    ] + orders[40:60]
    feed = [
        (change_id, choice(_EDGE_CASE_TIMESTAMPS), *change)
        for change_id, change in enumerate(changes)
    ]
    patches = [make_patch(patch_id) for patch_id in range(300)]
    return {
        "tb_customer": [
            (
                customer_id,
                "",
                phone,
                choice(CELLS),
                choice(CELLS),
                random_timestamp(),
                random_timestamp(),
                choice([None, "", PHONE]),
                choice(CELLS),
            )
            for customer_id, phone in zip(customer_ids, phones, strict=True)
        ],
        "tb_order": orders,
        "tb_order_item": [
            (order_id, product_id, choice(CELLS), choice([None, "", PHONE, "가나다"]))
            for order_id in order_ids[:60]
            for product_id in range(1, 1100 if order_id == 20 else rng.randrange(5))
        ],
        "tb_contact": [
            (n, CELLS[-n], cell, GCM_CELLS[n % 7], None)
            for n, cell in enumerate(GCM_CELLS + PLAINTEXT_CELLS)
        ],
        "order_feed": feed + feed[:10],
        "row_patch": patches + patches[:20],
    }


def _generate_catalog_tables() -> dict[str, list[tuple]]:
    varchar = "character varying"
    foreign_key_chain = [
        ("public", f"link{i}", "fk", "FOREIGN KEY", "code", 1, f"link{i + 1}", "code")
        for i in range(12)
    ]
    return {
        "migration_config": [
            ("tb_order", "recipient_phone,RECIPIENT_NAME", "ACTIVE", -1),
            ("tb_customer", " phone, email,,phone ,\taddress", None, 2),
            ("tb_order_item", "price,Price,", "ACTIVE", None),
            ("keyless", "note", "ACTIVE", 3),
            ("Zed", " , ", "ACTIVE", 4),
            ("member", "id,age,pin,home_phone,work_email,ghost,ÄRGER", "ACTIVE", 4),
            ("nowhere", "a,A, b", "ACTIVE", None),
            ("link5", "Code", "INACTIVE", 0),
            ("done", "a", "COMPLETE", 0),
            ("lower", "a", "active", 0),
            ("padded", "a", "ACTIVE ", 0),
        ],
        "key_catalog": [
            (
                "public",
                "tb_customer",
                "pk",
                "PRIMARY KEY",
                "customer_id",
                1,
                None,
                None,
            ),
            ("public", "tb_order", "pk", "PRIMARY KEY", "order_id", 1, None, None),
            (
                "public",
                "tb_order_item",
                "pk",
                "PRIMARY KEY",
                "product_id",
                2,
                None,
                None,
            ),
            ("public", "tb_order_item", "pk", "PRIMARY KEY", "order_id", 1, None, None),
            ("public", "member", "pk", "PRIMARY KEY", "id", 1, None, None),
            ("public", "Zed", "pk", "PRIMARY KEY", "id", 1, None, None),
            ("public", "keyless", "pk", "UNIQUE", "note", 1, None, None),
            ("archive", "keyless", "pk", "PRIMARY KEY", "note", 1, None, None),
            ("public", "member", "self", "FOREIGN KEY", "id", 1, "member", "id"),
            ("public", "member", "half", "FOREIGN KEY", "pin", 1, "Zed", None),
            ("public", "a.b", "fk", "FOREIGN KEY", "c", 1, "x", "y"),
            ("public", "a", "fk", "FOREIGN KEY", "b.c", 1, "p", "q"),
            ("public", "link12", "fk", "FOREIGN KEY", "code", 1, "link3", "code"),
            ("archive", "link0", "fk", "FOREIGN KEY", "code", 1, "x", "y"),
            *foreign_key_chain,
        ],
        "column_catalog": [
            ("public", "tb_customer", "phone", 3, varchar, 24),
            ("public", "tb_customer", "email", 4, varchar, 44),
            ("public", "tb_customer", "phone_bak", 8, varchar, 24),
            ("archive", "tb_customer", "address", 5, varchar, 1),
            ("public", "tb_order", "recipient_phone", 5, "text", None),
            ("public", "tb_order_item", "price", 3, varchar, 23),
            ("public", "keyless", "note", 1, "text", None),
            ("public", "Zed", "id", 1, "bigint", None),
            ("public", "member", "id", 1, varchar, 40),
            ("public", "member", "age", 2, "integer", None),
            ("public", "member", "pin", 3, varchar, 23),
            ("public", "member", "home_phone", 4, varchar, 24),
            ("public", "member", "work_email", 5, "text", None),
            ("public", "fresh", "phone", 2, "text", None),
            ("public", "fresh", "email", 2, varchar, 9),
            ("public", "fresh", "telephone", 1, varchar, 9),
            ("public", "fresh", "old_phone", 3, "bigint", None),
            ("public", "fresh", "Phone", 4, "text", None),
            ("archive", "stale", "phone", 1, "text", None),
        ],
    }


def _generate_ledger_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    statuses = [
        None,
        "completed",
        "STOPPED",
        "FAILED",
        "FAILED",
        "FAILED",
        "COMPLETED",
        "COMPLETED",
        "COMPLETED",
    ]
    messages = [
        None,
        "",
        "row 17 failed\nat 3",
        "row 5 failed",
        "Timeout\r\nlater",
        "\nsecond line",
    ]
    table_names = ["tb_order"] * 4 + ["tb_customer", "done", "lower", "unlisted", ""]

    def make_job_execution(execution_id):
        instance_id = choice([1, 1, 99, execution_id % 11, execution_id % 11])
        outcome = choice(statuses), choice(statuses), choice(messages)
        return (
            execution_id,
            instance_id,
            *outcome,
            choice(_EDGE_CASE_TIMESTAMPS),
            choice([None, *_EDGE_CASE_TIMESTAMPS]),
            choice([None, *_EDGE_CASE_TIMESTAMPS]),
        )

    def make_step_execution(step_id):
        start = choice(_EDGE_CASE_TIMESTAMPS) + timedelta(
            seconds=choice([0, 0, 1, 90, rng.randrange(9000)])
        )
        end = choice(
            [
                None,
                *[
                    start + timedelta(seconds=s)
                    for s in (-5, 0, 0.000001, 1, 90, rng.random() * 7200)
                ],
            ]
        )
        step_name = choice(
            [
                "exportStep",
                "encryptionStepX",
                *[f"encryptionStep_{table}" for table in table_names],
            ]
        )
        counts = [choice([None, 0, 0, 5, 5, 10, 10, 2**33]) for _ in range(5)]
        execution_id = choice([59, 59, 777, rng.randrange(60)])
        return (
            step_id,
            execution_id,
            step_name,
            choice(statuses),
            choice(statuses),
            *counts,
            start,
            end,
        )

    parameters = [
        (
            choice([59, 777, rng.randrange(40, 60)]),
            choice(["rerun", "Note"]),
            choice([None, "", "true"]),
        )
        for _ in range(25)
    ]
    return {
        "batch_job_instance": [
            (n, "migrationJob" if n % 3 else choice(["MigrationJob", "other"]))
            for n in range(14)
        ],
        "batch_job_execution": [
            make_job_execution(execution_id) for execution_id in range(60)
        ],
        "batch_step_execution": [
            make_step_execution(step_id) for step_id in range(400)
        ],
        "batch_job_execution_params": parameters + parameters[:3],
    }
