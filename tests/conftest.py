import os
from pathlib import Path

import pytest

from keyloom.session import build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "keyloom tests",
        {
            # Retry a failed task once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # On tables this small, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return tables.write(
        tmp_path_factory.mktemp("odd"), **tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def make_source(tmp_path_factory):
    """Return a factory that writes source tables from dict rows. Omitted tables are empty; omitted columns are null."""
    return lambda **rows_by_table: tables.write(
        tmp_path_factory.mktemp("source"), **rows_by_table
    )
