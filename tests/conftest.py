import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from barflow.session import build_session
from barflow.sources.tables import Table
from tests import awkward_market

# Tests are too short-lived to benefit from the JVM's optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "barflow-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={spark_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # Use a time zone with daylight saving time to expose unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def pool(spark):
    """Provide a thread pool for fixtures to run small jobs concurrently, since planning and scheduling dominate."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_market() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return awkward_market.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["sample_market", "awkward"])
def market(request) -> str:
    """Return a directory containing all tables, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda name, layout: Table(spark, tmp_path / name, layout)
