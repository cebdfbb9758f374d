"""Tests for plugin ciphers. Clients are defined inside the tests so they are serialized with the Spark tasks."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from colshield.errors import VerificationError
from colshield.functions.plugin import CallPolicy, PluginCipher, XorClient
from colshield.jobs.encryption import encrypt_through_service
from colshield.jobs.shop import CUSTOMERS
from colshield.operators import protect
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts, read_input_rows

# Synthetic value that must never appear in an error message.
SENSITIVE_VALUE = "010-5555-0101"


@pytest.fixture
def secrets(spark):
    return spark.range(30, numPartitions=1).select(
        F.concat(F.lit(SENSITIVE_VALUE), F.col("id") % 3).alias("cell")
    )


def has_prefix(cell):
    return cell.startswith(XorClient.PREFIX)


def test_client_is_initialized_once_and_receives_only_pending_cells(
    warehouse, odd_dir, tmp_path
):
    log_path = tmp_path / "journal"

    class RecordingClient:
        def __init__(self, path):
            self.file = open(path, "a")
            print("connect", file=self.file)

        def encrypt(self, values):
            assert len(values) <= 7
            print(*map(ascii, values), sep="\n", file=self.file)
            return ["x"] * len(values)

        def close(self):
            print("close", file=self.file)
            self.file.close()

    cipher = PluginCipher(
        RecordingClient, {"path": str(log_path)}, policy=CallPolicy(request_size=7)
    )
    protect.encrypt(warehouse.read("tb_customer"), ["phone"], cipher).collect()

    pending = [
        ascii(row["phone"])
        for row in read_input_rows(odd_dir, "tb_customer")
        if model.pending(row["phone"])
    ]
    assert log_path.read_text().splitlines() == ["connect", *pending, "close"]


@pytest.mark.parametrize(("deterministic", "asked"), [(True, "3"), (False, "30")])
def test_request_values_are_deduplicated_only_for_deterministic_cipher(
    secrets, deterministic, asked
):
    class CountingClient:
        def encrypt(self, values):
            return [str(len(values))] * len(values)

    cipher = PluginCipher(
        CountingClient, policy=CallPolicy(deterministic=deterministic)
    )
    assert_rows_equal(protect.encrypt(secrets, ["cell"], cipher), [(asked, 1)] * 30)


def test_transient_failure_is_retried(secrets):
    class FlakyClient:
        outages = 2

        def encrypt(self, values):
            self.outages -= 1
            if self.outages >= 0:
                raise TimeoutError
            return ["x"] * len(values)

    cipher = PluginCipher(
        FlakyClient, policy=CallPolicy(attempts=3, first_pause_seconds=0)
    )
    assert_rows_equal(protect.encrypt(secrets, ["cell"], cipher), [("x", 1)] * 30)


@pytest.mark.parametrize("failure", [ValueError, ConnectionError])
def test_client_error_fails_job_without_leaking_plaintext(secrets, failure):
    class FailingClient:
        def encrypt(self, values):
            raise failure(f"cannot encrypt {values}")

    cipher = PluginCipher(FailingClient, policy=CallPolicy(first_pause_seconds=0))
    with pytest.raises(
        PythonException, match=f"failed with {failure.__name__}"
    ) as exc_info:
        protect.encrypt(secrets, ["cell"], cipher).collect()
    assert SENSITIVE_VALUE not in str(exc_info.value)


@pytest.mark.parametrize(
    "answer", [lambda values: values[1:], lambda values: [None] * len(values)]
)
def test_incomplete_response_raises_instead_of_leaving_plaintext(secrets, answer):
    class IncompleteResponseClient:
        encrypt = staticmethod(answer)

    with pytest.raises(PythonException, match="one text for each value"):
        protect.encrypt(
            secrets, ["cell"], PluginCipher(IncompleteResponseClient)
        ).collect()


def test_repr_omits_settings():
    assert SENSITIVE_VALUE not in repr(
        PluginCipher(XorClient, {"pad": SENSITIVE_VALUE})
    )


def test_service_encryption_round_trips(spark, warehouse, odd_dir, work_dir):
    cipher = PluginCipher(XorClient, {"pad": "test"}, has_prefix)
    encrypt_through_service(spark, odd_dir, work_dir, cipher=cipher)

    customers_df = warehouse.read("tb_customer")
    assert all(
        model.blank(row["phone"]) or row["phone"].startswith("ext:")
        for row in collect_dicts(customers_df)
    )
    decrypted_df = protect.decrypt(customers_df, CUSTOMERS.targets, cipher).drop(
        "cells_decrypted"
    )
    assert_rows_equal(decrypted_df, read_input_rows(odd_dir, "tb_customer"))


def test_failed_round_trip_verification_publishes_nothing(
    spark, warehouse, odd_dir, work_dir
):
    class TrimmingClient(XorClient):
        def encrypt(self, values):
            return super().encrypt([value.strip() for value in values])

    with pytest.raises(VerificationError):
        encrypt_through_service(
            spark,
            odd_dir,
            work_dir,
            cipher=PluginCipher(TrimmingClient, {"pad": "test"}, has_prefix),
        )
    assert warehouse.table("tb_customer").version() == 0
