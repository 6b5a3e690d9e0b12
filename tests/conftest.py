import os
from pathlib import Path

import pytest

from callyield.session import build_session
from callyield.sources.tables import TABLE_SCHEMAS
from tests.support.builders import append_parquet_file
from tests.support.odd_tables import EdgeCaseTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "callyield tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Use a large, fractional UTC offset to check that no result depends on the time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for table, rows in EdgeCaseTables(seed=7).tables().items():
        append_parquet_file(folder, table, rows[::2])
        append_parquet_file(folder, table, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        append_parquet_file(folder, table, [])
    return str(folder)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
