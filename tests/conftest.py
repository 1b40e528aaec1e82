import os

import pytest

from martwright.session import build_session
from martwright.tables.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler: it only competes for CPU with the suite's thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))
