import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ridelens.operators.network import Network
from ridelens.scratch import scratch_scope
from ridelens.session import session_builder
from ridelens.sources.tables import Tables
from tests import awkward, builders

# Test jobs are too short to benefit from the optimizing JIT compiler.
QUICK_START_JVM = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving, since results must not depend on the time zone."""
    session = (
        session_builder("ridelens tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", QUICK_START_JVM)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def discard_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def setting(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder)
    return folder


@pytest.fixture(scope="session")
def awkward_tables(spark: SparkSession, awkward_folder: Path) -> Tables:
    return Tables(spark, awkward_folder)


@pytest.fixture(scope="session")
def network(spark: SparkSession) -> Network:
    return builders.network(spark)
