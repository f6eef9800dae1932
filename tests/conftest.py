"""Shared fixtures for the Spark session and the test input and output directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from ledgerloom import limits
from ledgerloom.session import build_session
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import scratch_space
from tests.building import Extract, configured

pytest.register_assert_rewrite("tests.comparing")

# Each Hypothesis example is a whole list of values and costs a Spark job, so run only a few and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in UTC+14 to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny jobs, too short to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def own_scratch_space(spark):
    with scratch_space(spark):
        yield


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def extract(spark, tmp_path):
    return Extract(spark, str(tmp_path / "extract"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def as_if_huge(spark):
    """Simulate large inputs: disable broadcast joins and treat a key with a dozen rows as skewed."""
    overrides = {
        limits.BROADCAST_BYTES: "0",
        limits.TASK_ROWS: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with configured(spark, overrides):
        yield
