import os
from pathlib import Path

import pytest

from docketry.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from docketry.runtime import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST and a large UTC offset to expose any session time zone dependence.
    spark_conf = {
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Test tables are tiny, so query planning and compilation dominate the runtime.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g -Xmn600m -XX:MetaspaceSize=1g"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    # Retry failed tasks, as a cluster would.
    return build_session("local[*, 2]", spark_conf)


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to simulate production lookup tables too large to broadcast."""
    conf_keys = BROADCAST_BYTES_CONFIG_KEY, "spark.sql.autoBroadcastJoinThreshold"
    for conf_key in conf_keys:
        spark.conf.set(conf_key, "-1")
    yield
    for conf_key in conf_keys:
        spark.conf.unset(conf_key)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small tables use all shuffle partitions, as large tables do."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
