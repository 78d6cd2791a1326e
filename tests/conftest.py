import os
from pathlib import Path

import pytest

from lotbook.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, create_isolated_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Tests run many short jobs, which do not benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a time zone with DST transitions to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", conf)


@pytest.fixture
def cluster(spark):
    """Return a session that partitions and joins small inputs as if they were large."""
    return create_isolated_session(spark, CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)
