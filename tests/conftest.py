"""Shared fixtures: the Spark session and test ledgers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from cashward import build_session
from cashward.plans.sizing import ROWS_PER_TASK, SMALL_INPUT_BYTES
from tests.support.messy import generate_messy_books


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # One test loses all shuffle output ten times in a row.
        "spark.stage.maxConsecutiveAttempts": "20",
        # Tests run many tiny jobs, which are faster with the C1 JIT compiler than with C2.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session that treats every table as large and any key with a few rows as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SMALL_INPUT_BYTES, "-1")
    session.conf.set(ROWS_PER_TASK, "5")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy():
    return generate_messy_books(seed=7)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory) -> str:
    return messy.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
