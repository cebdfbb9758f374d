"""Ciphers implemented as native column expressions, which run inside Spark's generated code."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.functions.cells import (
    BASE64_ALPHABET,
    MARKER,
    MIN_CIPHERTEXT_LENGTH,
    is_blank,
    is_marked,
    looks_protected,
)

KEY_SIZES = (16, 24, 32)

_BLOCK_BYTES = 16
_NONCE_AND_TAG_BYTES = 28

# Matches canonical Base64 of complete 16-byte blocks. Three blocks encode to 64 characters; one or two
# remaining blocks encode to 24 or 44, with the unused bits of the last character set to zero.
_BASE64_BLOCKS_PATTERN = (
    rf"\A(?:[{BASE64_ALPHABET}]{{64}})*+"
    rf"(?:[{BASE64_ALPHABET}]{{21}}(?:[AQgw]==|[{BASE64_ALPHABET}]{{21}}[AEIMQUYcgkosw048]=))?\z"
)

# Matches trailing Base64 with no line breaks, where the unused bits before the padding are zero.
_CANONICAL_BASE64_PATTERN = (
    rf"[{BASE64_ALPHABET}]++(?:(?<=[AQgw])==|(?<=[AEIMQUYcgkosw048])=)?\z"
)

# Matches plaintext followed by PKCS#7 padding (n bytes of value n). The search starts at the first possible pad byte.
_PKCS7_PADDING_PATTERN = "|".join(
    rf"\x{size:02x}{{{size}}}" for size in range(1, _BLOCK_BYTES + 1)
)
_PADDED_TEXT_PATTERN = rf"(?s)\A([^\x01-\x10]*+.*?)(?:{_PKCS7_PADDING_PATTERN})\z"


class Cipher(ABC):
    """Base class for ciphers that encrypt string cells and detect their own ciphertext."""

    # Cipher name shown in reports.
    name = "CUSTOM"
    # Whether encrypting a cell is more expensive than shuffling it.
    is_costly = True

    @abstractmethod
    def encrypt(self, cell: Column) -> Column:
        """Encrypt the cell unconditionally, preserving nulls."""

    @abstractmethod
    def open(self, cell: Column) -> Column:
        """Decrypt one layer of encryption, returning null if this cipher cannot decrypt the cell."""

    def protects(self, cell: Column) -> Column:
        """Check whether a migration should skip the cell as already encrypted. Never returns null."""
        return self.open(cell).isNotNull()

    def resembles(self, cell: Column) -> Column:
        """Check whether the cell matches this cipher's output format under any key. False if keys do not apply."""
        return F.lit(False)

    def decrypt(self, cell: Column) -> Column:
        """Decrypt one layer of encryption, returning the cell unchanged if it cannot be decrypted."""
        return F.coalesce(self.open(cell), cell)

    def encrypted_length(self, cell: Column) -> Column:
        """Return the length of the cell's ciphertext in characters."""
        return F.length(self.encrypt(cell))


class MarkerCipher(Cipher):
    """Placeholder cipher for test runs. It only prefixes the value and provides no confidentiality."""

    name = "MARKER"
    is_costly = False

    def encrypt(self, cell: Column) -> Column:
        return F.concat(F.lit(MARKER), cell)

    def open(self, cell: Column) -> Column:
        return F.when(is_marked(cell), _strip_prefix(MARKER, cell))

    def protects(self, cell: Column) -> Column:
        return looks_protected(cell)

    @staticmethod
    def encrypted_length(cell: Column) -> Column:
        return F.length(cell) + len(MARKER)


PLACEHOLDER_CIPHER = MarkerCipher()


class Aes(Cipher):
    """Base class for AES ciphers. The key is either 16, 24 or 32 bytes, or a binary column."""

    def __init__(self, key: bytes | Column):
        if isinstance(key, Column):
            self._secret, self.key = None, key
        elif isinstance(key, bytes) and len(key) in KEY_SIZES:
            self._secret = _secret(key)
            self.key = self._secret.scalar()
        else:
            raise ValueError("an AES key must be 16, 24 or 32 bytes")

    def _seal(self, cell: Column, mode: str) -> Column:
        chunked_base64 = F.base64(
            F.aes_encrypt(cell.cast("binary"), self.key, F.lit(mode))
        )
        return F.replace(chunked_base64, F.lit("\r\n"))

    def _unseal(self, ciphertext: Column, mode: str) -> Column:
        return F.try_validate_utf8(
            F.try_aes_decrypt(ciphertext, self.key, F.lit(mode)).cast("string")
        )


class AesEcb(Aes):
    """Deterministic AES encoded as unprefixed Base64. Preserves equality, so joins work but duplicates are visible.

    A cell is *sealed* if it is exactly the ciphertext this cipher produces for some string under this key.
    """

    name = "ECB"

    def encrypt(self, cell: Column) -> Column:
        return self._seal(cell, "ECB")

    def open(self, cell: Column) -> Column:
        return F.when(self.resembles(cell), self._open_blocks(F.unbase64(cell)))

    @staticmethod
    def resembles(cell: Column) -> Column:
        return (F.octet_length(cell) >= MIN_CIPHERTEXT_LENGTH) & cell.rlike(
            _BASE64_BLOCKS_PATTERN
        )

    @staticmethod
    def encrypted_length(cell: Column) -> Column:
        return _base64_length(
            (F.floor(F.octet_length(cell) / _BLOCK_BYTES) + 1) * _BLOCK_BYTES
        )

    def token(self, cell: Column) -> Column:
        """Return the cell's post-migration value, encrypting it only if needed. Blank cells return null."""
        return (
            F.when(is_blank(cell), None)
            .when(self.protects(cell), cell)
            .otherwise(self.encrypt(cell))
        )

    def fingerprint(self, cell: Column) -> Column:
        """Return a keyed hash that is equal for equal tokens, without having to encrypt plaintext cells."""
        digest = F.sha2(F.concat(self.key, self.decrypt(cell).cast("binary")), 256)
        return F.when(~is_blank(cell), F.unhex(digest))

    def _open_blocks(self, blocks: Column) -> Column:
        """Decrypt complete AES blocks, returning null on invalid padding or UTF-8, which indicates a wrong key.

        Spark signals invalid padding with an exception, which costs several times as much as decryption. Appending a
        valid padding block avoids the exception and leaves the cell's own padding to be validated here. This is skipped
        for column keys, where computing that block per cell would double the cost of successful decryptions.
        """
        if self._secret is None:
            return self._unseal(blocks, "ECB")
        padded_plaintext = self._unseal(F.concat(blocks, self._padding_block), "ECB")
        return F.get(
            F.regexp_extract_all(padded_plaintext, F.lit(_PADDED_TEXT_PATTERN), 1), 0
        )

    @cached_property
    def _padding_block(self) -> Column:
        return self._secret.select(
            F.aes_encrypt(F.lit(b""), "secret", F.lit("ECB")).alias("padding")
        ).scalar()


class AesGcm(Aes):
    """Randomised, authenticated AES, encoded as a version prefix plus Base64 of the nonce, ciphertext and tag.

    Each evaluation generates a new nonce, so write the result once and read it back for downstream steps.
    """

    name = "GCM"
    prefix = "enc:v1:"

    def encrypt(self, cell: Column) -> Column:
        return F.concat(F.lit(self.prefix), self._seal(cell, "GCM"))

    def open(self, cell: Column) -> Column:
        has_valid_length = (F.octet_length(cell) - len(self.prefix)) % 4 == 0
        is_well_formed = (
            self.resembles(cell)
            & has_valid_length
            & cell.rlike(rf"\A{self.prefix}{_CANONICAL_BASE64_PATTERN}")
        )
        return F.when(
            is_well_formed,
            self._unseal(F.unbase64(_strip_prefix(self.prefix, cell)), "GCM"),
        )

    def resembles(self, cell: Column) -> Column:
        return cell.startswith(self.prefix)

    @staticmethod
    def encrypted_length(cell: Column) -> Column:
        return _base64_length(F.octet_length(cell) + _NONCE_AND_TAG_BYTES) + len(
            AesGcm.prefix
        )


def aes_ciphers(keys: Sequence[bytes]) -> list[Aes]:
    """Return an ECB and a GCM cipher for each key, preserving key order."""
    return [cipher_cls(key) for key in keys for cipher_cls in (AesEcb, AesGcm)]


def try_decrypt_any(cell: Column, *ciphers: Cipher) -> Column:
    """Decrypt one layer with the first cipher that succeeds, or return null if all fail."""
    return F.coalesce(*[cipher.open(cell) for cipher in ciphers])


def _secret(key: bytes) -> DataFrame:
    """Wrap ``key`` in a single-row DataFrame to keep it out of logs.

    A literal would appear in query plans, event logs and analysis errors. A scalar subquery exposes only
    its column name and does not trigger a Spark job.
    """
    return SparkSession.active().createDataFrame(pa.table({"secret": [key]}))


def _strip_prefix(prefix: str, cell: Column) -> Column:
    return F.substr(cell, F.lit(len(prefix) + 1))


def _base64_length(num_bytes: Column) -> Column:
    return (F.ceil(num_bytes / 3) * 4).cast("int")
