import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marginbook.session import build_session
from tests.support import make_skew_session

# The tests run thousands of tiny jobs, for which the JVM's defaults only add latency.
FAST_JVM_OPTIONS = (
    "-Xms3g",
    "-XX:+UseParallelGC",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a non-UTC session to expose time zone dependencies. Failed tasks are retried once."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            # Keep Arrow batches small so files, books and positions cross batch boundaries.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.extraJavaOptions": " ".join(FAST_JVM_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["whole", "split"])
def either_way(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """Run a test with the default session, then with one that treats even small keys as skewed."""
    return spark if request.param == "whole" else make_skew_session(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])
