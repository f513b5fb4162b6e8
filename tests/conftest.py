"""Shared pytest fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spellclock.operators.dictionary import Dictionary
from spellclock.session import build_session
from tests.awkward import DUTCH_WORDS, ENGLISH_WORDS, make_edge_case_tables
from tests.builders import low_broadcast_session, make_dictionary, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session with task retries and an unusual time zone, which must not affect any result."""
    settings = {
        "spark.master": "local[8, 2]",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("spellclock tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["broadcast", "shuffled"])
def either_spark(request, spark) -> SparkSession:
    """Parametrize a test over the default session and one with a very low broadcast limit."""
    return spark if request.param == "broadcast" else low_broadcast_session(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables at scale factors `sf0.001`, `sf0.01` and `sf0.1`."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def dictionary(spark) -> Dictionary:
    return make_dictionary(spark, en=ENGLISH_WORDS, nl=DUTCH_WORDS)
