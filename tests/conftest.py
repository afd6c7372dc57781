import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.rows import write_tables
from zonepulse.parallel.hot_groups import HOT_ROWS_SETTING
from zonepulse.parallel.joins import BROADCAST_BYTES_SETTING
from zonepulse.session import build_session
from zonepulse.sources.tables import TABLES

pytest.register_assert_rewrite("tests.comparison")

# The tests run thousands of tiny jobs, which would otherwise be dominated by compilation and checksum file overhead.
BASE_SPARK_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "2",
    "spark.ui.showConsoleProgress": "false",
}

# Low thresholds so that small inputs exercise the code paths for skewed groups and large lookup tables.
SKEW_SPLIT_CONF = {
    HOT_ROWS_SETTING: "6",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

# Settings that a caller's session may use. Results must not depend on them.
NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
}


def pytest_configure(config: pytest.Config) -> None:
    config.pluginmanager.import_plugin("tests.side_by_side")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("zonepulse-tests", "local[*]", BASE_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Return a session with non-default settings, a very low skew-split threshold and broadcast joins disabled."""
    session = spark.newSession()
    for name, value in (SKEW_SPLIT_CONF | NON_DEFAULT_CONF).items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "splitting_spark"], ids=["plain", "split"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, []))
