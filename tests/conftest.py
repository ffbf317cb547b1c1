import os
from pathlib import Path

import pytest

from queuecast.session import build_session
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use a zone with DST transitions and a skipped calendar day to expose time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")
