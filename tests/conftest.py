import os
from pathlib import Path

import pytest

from tests.shops import make_edge_case_shop, write_shop_tables
from tillroll.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tillroll-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_shop(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path_factory):
    """Return a factory that writes the given tables to a new data directory. Omitted tables are written empty."""
    return lambda **tables: write_shop_tables(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "workspace")
