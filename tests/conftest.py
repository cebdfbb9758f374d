import os
from pathlib import Path

import pytest

from colshield.session import build_session
from colshield.sources.warehouse import Warehouse
from tests.support import odd_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a time zone with daylight saving time to expose unintended shifts of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={temp_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_shop.write(tmp_path_factory.mktemp("odd"), odd_shop.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_shop.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_shop.SCHEMAS, [])
    )


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture
def warehouse(spark, odd_dir, work_dir):
    return Warehouse(spark, odd_dir, work_dir)
