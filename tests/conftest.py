import os
from pathlib import Path

import pytest

from tests.messy import populate_messy_tables
from tests.support import SourceTables
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Hundreds of tiny jobs gain nothing from the JVM's optimising compiler or from retained query plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.sql.ui.retainedExecutions": "5",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Source directory with sample tables for a chain of twenty shops."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Source directory with small tables of edge-case rows."""
    tables = SourceTables(tmp_path_factory.mktemp("messy"))
    populate_messy_tables(tables)
    return tables.path


@pytest.fixture(scope="session", params=["sample", "messy"])
def tables(request) -> str:
    """Source directory, parametrised over the complete `sample` and `messy` datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(tmp_path) -> SourceTables:
    """Empty source tables for the test to populate."""
    return SourceTables(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
