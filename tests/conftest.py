import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fieldledger import Store, build_session
from tests.awkward import generate_edge_case_tables
from tests.building import write_input


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual time zone to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Tests on tiny inputs finish too quickly to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_input(spark, tmp_path_factory) -> str:
    return write_input(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def make_input(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a new input folder from row lists keyed by table name. Omitted tables are empty."""
    return lambda **tables: write_input(tmp_path_factory.mktemp("input"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def store(spark, output) -> Callable[[], Store]:
    """Return a factory that opens a new `Store` on the output folder, as a separate process would."""
    return lambda: Store(spark, output)
