"""Reference implementation of AES-128 (FIPS 197) and GCM (SP 800-38D) for checking results independently of the JVM."""

from functools import cache, reduce
from operator import xor


@cache
def _gf_multiply(a: int, b: int) -> int:
    """Multiply two elements of GF(2^8)."""
    product = 0
    for bit in range(8):
        if b >> bit & 1:
            product ^= a
        a = a << 1 ^ (0x11B if a & 0x80 else 0)
    return product


def _compute_sbox_entry(byte: int) -> int:
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    return reduce(
        xor,
        ((inverse << shift | inverse >> 8 - shift) & 0xFF for shift in range(5)),
        0x63,
    )


_SBOX = [_compute_sbox_entry(byte) for byte in range(256)]
_INV_SBOX = [_SBOX.index(byte) for byte in range(256)]
_SHIFT_ROWS = [(i + 4 * (i % 4)) % 16 for i in range(16)]
_INV_SHIFT_ROWS = [_SHIFT_ROWS.index(i) for i in range(16)]


@cache
def _expand_key(key: bytes) -> list[bytes]:
    expanded, round_constant = list(key), 1
    while len(expanded) < 176:
        word = expanded[-4:]
        if len(expanded) % 16 == 0:
            word = [_SBOX[byte] for byte in word[1:] + word[:1]]
            word[0] ^= round_constant
            round_constant = _gf_multiply(round_constant, 2)
        expanded += map(xor, word, expanded[-16:-12])
    return [bytes(expanded[start : start + 16]) for start in range(0, 176, 16)]


def _mix_columns(state: bytes, coefficients: tuple[int, ...]) -> bytes:
    return bytes(
        reduce(
            xor,
            (
                _gf_multiply(state[start + (row + offset) % 4], coeff)
                for offset, coeff in enumerate(coefficients)
            ),
        )
        for start in range(0, 16, 4)
        for row in range(4)
    )


def _xor_bytes(left: bytes, right: bytes) -> bytes:
    return bytes(map(xor, left, right))


@cache
def encrypt_block(block: bytes, key: bytes) -> bytes:
    first_key, *middle_keys, last_key = _expand_key(key)
    state = _xor_bytes(block, first_key)
    for round_key in middle_keys:
        state = _xor_bytes(
            _mix_columns(bytes(_SBOX[state[i]] for i in _SHIFT_ROWS), (2, 3, 1, 1)),
            round_key,
        )
    return _xor_bytes(bytes(_SBOX[state[i]] for i in _SHIFT_ROWS), last_key)


@cache
def decrypt_block(block: bytes, key: bytes) -> bytes:
    first_key, *middle_keys, last_key = _expand_key(key)
    state = _xor_bytes(block, last_key)
    for round_key in reversed(middle_keys):
        state = _mix_columns(
            _xor_bytes(bytes(_INV_SBOX[state[i]] for i in _INV_SHIFT_ROWS), round_key),
            (14, 11, 13, 9),
        )
    return _xor_bytes(bytes(_INV_SBOX[state[i]] for i in _INV_SHIFT_ROWS), first_key)


def apply_ctr_mode(data: bytes, nonce: bytes, key: bytes) -> bytes:
    """Encrypt or decrypt a GCM payload in counter mode."""
    return _xor_bytes(
        data,
        b"".join(
            encrypt_block(nonce + (2 + n).to_bytes(4), key)
            for n in range(len(data) // 16 + 1)
        ),
    )


def compute_gcm_tag(ciphertext: bytes, nonce: bytes, key: bytes) -> bytes:
    padded = (
        ciphertext + bytes(-len(ciphertext) % 16) + (8 * len(ciphertext)).to_bytes(16)
    )
    digest = 0
    for start in range(0, len(padded), 16):
        factor = digest ^ int.from_bytes(padded[start : start + 16])
        shifted_hash_key = int.from_bytes(encrypt_block(bytes(16), key))
        digest = 0
        for bit in reversed(range(128)):
            digest ^= shifted_hash_key * (factor >> bit & 1)
            shifted_hash_key = shifted_hash_key >> 1 ^ (0xE1 << 120) * (
                shifted_hash_key & 1
            )
    return _xor_bytes(digest.to_bytes(16), encrypt_block(nonce + (1).to_bytes(4), key))
