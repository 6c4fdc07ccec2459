"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matchledger.operators.ordered import MIN_BLOCK_ROWS_CONF
from matchledger.plans.match_table import MatchTable
from matchledger.session import build_session
from tests.builders import DataFrameFactory

# The tests run many short jobs on tiny tables, which the optimizing JIT compiler only slows down.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
    "-XX:+UseParallelGC -Xmn512m -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so use one that is 3.5 hours off UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def make(spark: SparkSession) -> DataFrameFactory:
    return DataFrameFactory(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> MatchTable:
    """Return a match table that does not exist on disk yet."""
    return MatchTable(spark, str(tmp_path / "table"))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: Mapping[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def short_blocks(settings) -> None:
    """Lower the minimum block size so that groups of a few dozen rows are split across tasks."""
    settings({MIN_BLOCK_ROWS_CONF: 8})
