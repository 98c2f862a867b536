import os

import pytest

from shoptrail.operators.slices import MIN_SLICE_ROWS_SETTING
from shoptrail.session import build_session, spark_settings
from tests.helpers.odd_shop import write_edge_case_shop


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "shoptrail-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # These two settings let a restarted stream reuse compiled code and checkpoint faster.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
            # The log spans a DST transition in this time zone, which must not affect any result.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    """Create a directory of small edge-case tables with dirty data, ties and skew."""
    return write_edge_case_shop(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that even small tables trigger hot-key handling."""
    with spark_settings(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
        yield
