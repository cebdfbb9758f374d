"""Compare jobs that need a cipher, which SQL lacks, against a row-by-row Python reference model."""

import base64
from collections import Counter, defaultdict
from itertools import cycle
from math import ceil

from colshield.jobs import (
    backups,
    encryption,
    exposure,
    migrations,
    profiles,
    streams,
    updates,
)
from colshield.jobs.shop import CUSTOMERS, ORDERS, TABLES
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts, read_input_rows


def targets(row, spec):
    return [row[target] for target in spec.targets]


def iter_target_columns(data_dir):
    for spec in TABLES:
        rows = read_input_rows(data_dir, spec.name)
        for target in spec.targets:
            yield spec.name, target, [row[target] for row in rows]


def test_encrypt_columns_aes(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir, "tb_customer"):
        cells = targets(row, CUSTOMERS)
        changed_count = sum(model.with_aes(cell) != cell for cell in cells)
        expected.append(
            (row["customer_id"], *map(model.with_aes, cells), changed_count)
        )
    assert_rows_equal(encryption.encrypt_columns_aes(spark, data_dir), expected)


def test_decrypt_columns_aes(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir, "tb_order"):
        cells = targets(row, ORDERS)
        decrypted = [model.coalesce(model.unseal(cell), cell) for cell in cells]
        undecryptable_count = sum(
            model.shaped(cell) and not model.sealed(cell) for cell in cells
        )
        expected.append(
            (
                row["order_id"],
                *decrypted,
                sum(map(model.sealed, cells)),
                undecryptable_count,
            )
        )
    assert_rows_equal(encryption.decrypt_columns_aes(spark, data_dir), expected)


def test_encrypt_columns_gcm(spark, data_dir):
    addresses = {
        row["order_id"]: row["delivery_address"]
        for row in read_input_rows(data_dir, "tb_order")
    }
    result = collect_dicts(encryption.encrypt_columns_gcm(spark, data_dir))

    assert sorted((row["order_id"], row["round_trip"]) for row in result) == sorted(
        addresses.items()
    )
    nonces = []
    for row in result:
        address = addresses[row["order_id"]]
        ciphertext = row["ciphertext"]
        assert row["cipher_length"] == (None if ciphertext is None else len(ciphertext))
        if model.blank(address):
            assert ciphertext == address
        else:
            assert ciphertext.startswith("enc:v1:")
            assert len(ciphertext) == 7 + 4 * ceil((len(address.encode()) + 28) / 3)
            nonces.append(base64.b64decode(ciphertext[7:], validate=True)[:12])
    assert len(set(nonces)) == len(nonces)


def test_encrypt_columns_custom(spark, data_dir):
    def xor_encrypt(cell):
        if not model.pending(cell):
            return cell
        return (
            "ext:"
            + bytes(
                byte ^ pad for byte, pad in zip(cell.encode(), cycle(b"demo"))
            ).hex()
        )

    expected = [
        (row["order_id"], *map(xor_encrypt, targets(row, ORDERS)))
        for row in read_input_rows(data_dir, "tb_order")
    ]
    assert xor_encrypt("A1") == "ext:2554"
    assert_rows_equal(encryption.encrypt_columns_custom(spark, data_dir), expected)


def test_rotate_encryption_key(spark, data_dir):
    def reencrypt(cell):
        return (
            model.seal(model.unseal(cell), model.OTHER_KEY)
            if model.sealed(cell)
            else cell
        )

    expected = [
        (
            row["customer_id"],
            *map(reencrypt, targets(row, CUSTOMERS)),
            sum(map(model.sealed, targets(row, CUSTOMERS))),
        )
        for row in read_input_rows(data_dir, "tb_customer")
    ]
    assert_rows_equal(encryption.rotate_encryption_key(spark, data_dir), expected)


def test_upgrade_marker_to_aes(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir, "tb_order_item"):
        price, markers_removed = row["price"], 0
        while model.marked(price):
            price = model.decrypt_outer_layer(price)
            markers_removed = markers_removed + 1
        expected.append(
            (
                row["order_id"],
                row["product_id"],
                model.with_aes(price) if markers_removed else price,
                markers_removed,
            )
        )
    assert_rows_equal(encryption.upgrade_marker_to_aes(spark, data_dir), expected)


def test_repair_double_encryption(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir, "tb_order"):
        for target in ORDERS.targets:
            value, marker_flags = row[target], []
            while model.decrypt_outer_layer(value) is not None:
                marker_flags.append(model.marked(value))
                value = model.decrypt_outer_layer(value)
            if len(marker_flags) >= 2:
                repaired = value if model.blank(value) else model.seal(value)
                layer_counts = marker_flags.count(True), marker_flags.count(False)
                expected.append((row["order_id"], target, *layer_counts, repaired))
    assert_rows_equal(encryption.repair_double_encryption(spark, data_dir), expected)


def test_migrate_with_quarantine(spark, data_dir):
    widths = {
        row["column_name"]: row["character_maximum_length"]
        for row in read_input_rows(data_dir, "column_catalog")
        if (row["table_schema"], row["table_name"]) == ("public", "tb_customer")
    }
    expected = []
    for row in read_input_rows(data_dir, "tb_customer"):
        encrypted = {
            target: model.seal(row[target])
            for target in CUSTOMERS.targets
            if model.pending(row[target])
        }
        overflow_columns = [
            t
            for t, value in encrypted.items()
            if widths.get(t) is not None and len(value) > widths[t]
        ]
        outcome = (
            "QUARANTINED"
            if overflow_columns
            else "WRITTEN" if encrypted else "FILTERED"
        )
        output_row = row if overflow_columns else row | encrypted
        expected.append(
            (
                row["customer_id"],
                *targets(output_row, CUSTOMERS),
                outcome,
                overflow_columns,
            )
        )
    assert_rows_equal(migrations.migrate_with_quarantine(spark, data_dir), expected)


def test_verify_backups(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir, "tb_customer"):
        for target in ("phone", "email"):
            decrypted = model.decrypt_outer_layer(row[target])
            backup = row[f"{target}_bak"]
            if decrypted is not None:
                verdict = (
                    "MISSING"
                    if backup is None
                    else "OK" if decrypted == backup else "MISMATCH"
                )
                expected.append((row["customer_id"], target, verdict))
            elif backup is not None:
                expected.append((row["customer_id"], target, "STRAY"))
    assert_rows_equal(backups.verify_backups(spark, data_dir), expected)


def test_clear_verified_backups(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir, "tb_order_item"):
        cleared = row["price_bak"] is not None and row["price"] == model.seal(
            row["price_bak"]
        )
        expected.append(
            row
            | {"price_bak": None if cleared else row["price_bak"], "cleared": cleared}
        )
    assert_rows_equal(backups.clear_verified_backups(spark, data_dir), expected)


def test_reconcile_protected_copies(spark, data_dir):
    def get_comparable_values(row):
        decrypted = {
            t: model.coalesce(model.decrypt_outer_layer(row[t]), row[t])
            for t in ORDERS.targets
        }
        return decrypted | {
            name: row[name] for name in ("delivery_address", "total_amount", "status")
        }

    table = {
        row["order_id"]: get_comparable_values(row)
        for row in read_input_rows(data_dir, "tb_order")
    }
    changes = sorted(
        read_input_rows(data_dir, "order_feed"), key=lambda row: row["change_id"]
    )
    feed = {
        row["order_id"]: get_comparable_values(row)
        for row in changes
        if row["order_id"] is not None
    }

    expected = [(order_id, "ONLY_TABLE", []) for order_id in table.keys() - feed.keys()]
    expected += [(order_id, "ONLY_FEED", []) for order_id in feed.keys() - table.keys()]
    for order_id in table.keys() & feed.keys():
        mismatched_columns = [
            name
            for name, value in table[order_id].items()
            if value != feed[order_id][name]
        ]
        expected.append(
            (
                order_id,
                "DIFFERENT" if mismatched_columns else "SAME",
                mismatched_columns,
            )
        )
    assert_rows_equal(updates.reconcile_protected_copies(spark, data_dir), expected)


def test_detector_accuracy(spark, data_dir):
    expected = []
    for table, target, cells in iter_target_columns(data_dir):
        confusion = Counter(
            (model.sealed(cell), model.shaped(cell))
            for cell in cells
            if cell is not None
        )
        tp, fn, fp, tn = (
            confusion[True, True],
            confusion[True, False],
            confusion[False, True],
            confusion[False, False],
        )
        error_rates = [
            errors / (errors + tp) if errors + tp else None for errors in (fn, fp)
        ]
        expected.append((table, target, tp, fn, fp, tn, *error_rates))
    assert_rows_equal(profiles.detector_accuracy(spark, data_dir), expected)


def test_ciphertext_frequency(spark, data_dir):
    expected = []
    for table, target, cells in iter_target_columns(data_dir):
        token_counts = Counter(
            model.token(cell) for cell in cells if not model.blank(cell)
        )
        ranked = sorted(token_counts.items(), key=lambda item: (-item[1], item[0]))[:20]
        expected += [
            (table, target, rank, token, n, n / token_counts.total())
            for rank, (token, n) in enumerate(ranked, 1)
        ]
    assert_rows_equal(exposure.ciphertext_frequency(spark, data_dir), expected)


def test_plaintext_copy_leaks(spark, data_dir):
    phones = {
        row["customer_id"]: model.unseal(row["phone"])
        for row in read_input_rows(data_dir, "tb_customer")
    }
    leaks = defaultdict(list)
    for order in read_input_rows(data_dir, "tb_order"):
        if phone := phones.get(order["customer_id"]):
            matches = [
                phone in (order[name] or "")
                for name in ("recipient_phone", "delivery_address")
            ]
            if any(matches):
                leaks[order["customer_id"]].append((*matches, order["order_date"]))
    expected = []
    for customer_id, orders in leaks.items():
        in_phone, in_address, dates = zip(*orders, strict=True)
        expected.append(
            (customer_id, len(orders), sum(in_phone), sum(in_address), max(dates))
        )
    assert_rows_equal(exposure.plaintext_copy_leaks(spark, data_dir), expected)


def test_join_on_encrypted_phone(spark, data_dir):
    customers = [
        (row["customer_id"], model.token(row["phone"]))
        for row in read_input_rows(data_dir, "tb_customer")
    ]
    expected = []
    for order in read_input_rows(data_dir, "tb_order"):
        if token := model.token(order["recipient_phone"]):
            ids = [
                customer_id
                for customer_id, customer_token in customers
                if customer_token == token
            ]
            expected.append(
                (
                    order["order_id"],
                    token,
                    len(ids),
                    min(ids, default=None),
                    order["customer_id"] in ids,
                )
            )
    assert_rows_equal(exposure.join_on_encrypted_phone(spark, data_dir), expected)


def test_ciphertext_linkage_groups(spark, data_dir):
    tokens_by_customer = {
        row["customer_id"]: {model.token(row["phone"])}
        for row in read_input_rows(data_dir, "tb_customer")
    }
    for order in read_input_rows(data_dir, "tb_order"):
        tokens_by_customer.get(order["customer_id"], set()).add(
            model.token(order["recipient_phone"])
        )

    groups = []
    for customer_id, tokens in tokens_by_customer.items():
        members, tokens = {customer_id}, tokens - {None}
        for group in [group for group in groups if group[1] & tokens]:
            groups.remove(group)
            members, tokens = members | group[0], tokens | group[1]
        groups.append((members, tokens))
    expected = [
        (member, min(members), len(members))
        for members, _ in groups
        for member in members
    ]
    assert_rows_equal(exposure.ciphertext_linkage_groups(spark, data_dir), expected)


def test_stream_upsert_orders(spark, data_dir):
    assert_rows_equal(
        streams.stream_upsert_orders(spark, data_dir),
        model.current_orders(read_input_rows(data_dir, "order_feed")),
    )
