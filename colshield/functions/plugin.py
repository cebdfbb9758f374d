"""Support for user-supplied Python ciphers, such as a client for an encryption service."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from colshield.functions.cells import CellPredicate, looks_protected
from colshield.functions.ciphers import Cipher

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CipherClient(Protocol):
    """Plugin interface. Methods return one result per input value, in order. ``close()`` is called if defined."""

    def encrypt(self, values: list[str]) -> list[str]: ...

    def decrypt(self, values: list[str]) -> list[str]: ...


@dataclass(frozen=True)
class CallPolicy:
    """Batching and retry settings for client calls.

    ``deterministic`` deduplicates the values in each Arrow batch before calling the client. Errors in ``retry_on``
    are retried with exponential backoff; any other error fails the task immediately.
    """

    request_size: int = 1000
    deterministic: bool = False
    retry_on: tuple[type[Exception], ...] = (ConnectionError, TimeoutError)
    attempts: int = 4
    first_pause_seconds: float = 0.2


@dataclass(frozen=True)
class PluginCipher(Cipher):
    """Cipher that processes Arrow batches with a client, calling ``connect(**settings)`` once per task and column.

    ``recognise`` detects cells that are already encrypted. Nulls are never passed to the client.
    """

    connect: Callable[..., CipherClient]
    settings: Mapping[str, Any] = field(default_factory=dict, repr=False)
    recognise: CellPredicate = looks_protected
    policy: CallPolicy = CallPolicy()

    def encrypt(self, cell: Column) -> Column:
        return self._udf("encrypt")(cell)

    def open(self, cell: Column) -> Column:
        return self._udf("decrypt")(F.when(self.protects(cell), cell))

    def protects(self, cell: Column) -> Column:
        return cell.isNotNull() & self.recognise(cell)

    def _udf(self, method_name: str) -> Callable[[Column], Column]:
        connect = self.connect
        settings = dict(self.settings)
        policy = self.policy

        @F.arrow_udf("string")
        def plugin_cipher(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            client = _call_with_retries(lambda: connect(**settings), policy)
            try:
                for batch in batches:
                    yield _transform_cells(batch, getattr(client, method_name), policy)
            finally:
                if hasattr(client, "close"):
                    client.close()

        return plugin_cipher


def _transform_cells(
    cells: pa.Array, client_fn: Callable[[list[str]], list[str]], policy: CallPolicy
) -> pa.Array:
    """Replace the non-null cells with the client's results."""
    if policy.deterministic:
        encoded = cells.dictionary_encode()
        return _call_client(encoded.dictionary, client_fn, policy).take(encoded.indices)
    return pc.replace_with_mask(
        cells, cells.is_valid(), _call_client(cells.drop_null(), client_fn, policy)
    )


def _call_client(
    values: pa.Array, client_fn: Callable[[list[str]], list[str]], policy: CallPolicy
) -> pa.Array:
    results = []
    for request in batched(values.to_pylist(), policy.request_size):
        response = _call_with_retries(
            lambda request=request: list(client_fn(list(request))), policy
        )
        if len(response) != len(request) or not all(
            isinstance(result, str) for result in response
        ):
            raise RuntimeError(
                "the plug-in cipher did not return one text for each value"
            )
        results += response
    return pa.array(results, values.type)


def _call_with_retries(fn: Callable[[], Any], policy: CallPolicy) -> Any:
    """Call ``fn`` with retries. Only the exception type is reported, as the message may contain cell values."""
    for attempt in range(policy.attempts):
        if attempt:
            time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
        try:
            return fn()
        except Exception as error:
            error_type = type(error)
        if not issubclass(error_type, policy.retry_on):
            break
    raise RuntimeError(f"the plug-in cipher failed with {error_type.__name__}")


class XorClient:
    """Example plugin that XORs each value with a repeating pad and hex-encodes the result. Not secure."""

    PREFIX = "ext:"

    def __init__(self, pad: str):
        if not pad:
            raise ValueError("the pad must not be empty")
        self._pad = pad.encode()

    def encrypt(self, values: list[str]) -> list[str]:
        return [self.PREFIX + self._xor(value.encode()).hex() for value in values]

    def decrypt(self, values: list[str]) -> list[str]:
        return [
            self._xor(bytes.fromhex(value.removeprefix(self.PREFIX))).decode()
            for value in values
        ]

    def _xor(self, data: bytes) -> bytes:
        pad = (self._pad * (len(data) // len(self._pad) + 1))[: len(data)]
        return (int.from_bytes(data) ^ int.from_bytes(pad)).to_bytes(len(data))
