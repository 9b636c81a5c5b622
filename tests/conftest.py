import os

import pytest

from tests.town import build_town, write_tables
from wayfare.operators.sizing import SLICE_ROWS_SETTING
from wayfare.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with daylight saving time, which must not affect wall-clock times."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Spark session that forces hot-key slicing on small test data, with partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def town(tmp_path_factory):
    """Path to a small town dataset whose feeds contain many anomalous rows and edge cases."""
    return write_tables(tmp_path_factory.mktemp("town"), build_town())


@pytest.fixture(scope="session")
def city():
    """Path to a city dataset with enough traffic for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
