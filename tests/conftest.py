import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tickloom.session import get_session


@pytest.fixture(scope="session")
def full_spark() -> SparkSession:
    """Create a production-like session in an unusual time zone, since results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark(full_spark: SparkSession) -> SparkSession:
    """Create a session without AQE or whole-stage codegen, whose overhead dominates on tiny inputs."""
    session = full_spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path of the smallest sample dataset with enough rows for training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
