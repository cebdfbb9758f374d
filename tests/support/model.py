"""Pure-Python reference implementation of the cell-level encryption rules."""

import base64
import re
from datetime import datetime

from tests.support.aes import (
    apply_ctr_mode,
    decrypt_block,
    encrypt_block,
    compute_gcm_tag,
)

MARKER = "[ENCRYPTED]"
GCM_PREFIX = "enc:v1:"

# Dummy keys for tests only; they do not protect any real data.
KEY = b"0123456789abcdef"
OTHER_KEY = b"fedcba9876543210"


def blank(cell):
    return cell is None or all(character <= " " for character in cell)


def marked(cell):
    return cell is not None and cell.startswith(MARKER)


def shaped(cell):
    return bool(
        cell is not None
        and re.fullmatch("[A-Za-z0-9+/=]{24,}", cell)
        and (len(cell) % 4 == 0 or cell.endswith("="))
        and re.search("[A-Z]", cell)
        and re.search("[0-9]", cell)
    )


def pending(cell):
    return not (blank(cell) or marked(cell) or shaped(cell))


def is_base64_aes_blocks(cell):
    """Return whether the cell is the canonical Base64 encoding of one or more AES blocks."""
    try:
        data = base64.b64decode(cell or "")
    except ValueError:
        return False
    return (
        bool(data) and len(data) % 16 == 0 and base64.b64encode(data).decode() == cell
    )


def add_marker(cell):
    return MARKER + cell if pending(cell) else cell


def add_markers_to_rows(rows, target_columns):
    return [
        row | {column: add_marker(row[column]) for column in target_columns}
        for row in rows
    ]


def encrypt_bytes(data, key=KEY):
    padding = 16 - len(data) % 16
    padded = data + bytes([padding]) * padding
    blocks = (
        encrypt_block(padded[start : start + 16], key)
        for start in range(0, len(padded), 16)
    )
    return base64.b64encode(b"".join(blocks)).decode()


def seal(text, key=KEY):
    return encrypt_bytes(text.encode(), key)


def unseal(cell, key=KEY):
    """Decrypt an AES-ECB cell, returning None unless the plaintext re-encrypts to exactly the same value."""
    try:
        data = base64.b64decode(cell or "")
        if not data or len(data) % 16:
            return None
        padded = b"".join(
            decrypt_block(data[start : start + 16], key)
            for start in range(0, len(data), 16)
        )
        text = padded[: -padded[-1]].decode()
    except ValueError:
        return None
    return text if seal(text, key) == cell else None


def seal_gcm(text, key=KEY, nonce=bytes(12)):
    ciphertext = apply_ctr_mode(text.encode(), nonce, key)
    return (
        GCM_PREFIX
        + base64.b64encode(
            nonce + ciphertext + compute_gcm_tag(ciphertext, nonce, key)
        ).decode()
    )


def unseal_gcm(cell, key=KEY):
    """Decrypt an AES-GCM cell, returning None unless re-encrypting with its nonce gives exactly the same value."""
    try:
        data = (
            base64.b64decode(cell.removeprefix(GCM_PREFIX))
            if cell and cell.startswith(GCM_PREFIX)
            else b""
        )
        text = (
            apply_ctr_mode(data[12:-16], data[:12], key).decode()
            if len(data) >= 28
            else None
        )
    except ValueError:
        return None
    return text if text is not None and seal_gcm(text, key, data[:12]) == cell else None


def detect_and_decrypt(cell):
    """Return the outer layer's cipher name and decrypted value, trying both keys, or ``(None, cell)`` if none matches."""
    attempts = [("MARKER", cell.removeprefix(MARKER) if marked(cell) else None)]
    attempts += [
        (name, decrypt(cell, key))
        for key in (KEY, OTHER_KEY)
        for name, decrypt in (("ECB", unseal), ("GCM", unseal_gcm))
    ]
    return next(
        (attempt for attempt in attempts if attempt[1] is not None), (None, cell)
    )


def sealed(cell):
    return unseal(cell) is not None


def token(cell):
    if blank(cell):
        return None
    return cell if sealed(cell) else seal(cell)


def with_aes(cell):
    return cell if blank(cell) else token(cell)


def decrypt_outer_layer(cell):
    """Remove the cell's outer marker or AES-ECB layer, returning None if it has neither."""
    return cell.removeprefix(MARKER) if marked(cell) else unseal(cell)


def coalesce(value, fallback):
    return fallback if value is None else value


def current_orders(changes):
    """Return the latest record for each order in a change feed, with the recipient columns encrypted."""
    sorted_changes = sorted(
        changes,
        key=lambda row: (coalesce(row["updated_at"], datetime.min), row["change_id"]),
    )
    latest_by_order = {
        row["order_id"]: row for row in sorted_changes if row["order_id"] is not None
    }
    target_columns = "recipient_name", "recipient_phone"
    return [
        row | {column: with_aes(row[column]) for column in target_columns}
        for row in latest_by_order.values()
    ]
