from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from marketflow.operators.slicing import MIN_SLICE_ROWS_SETTING
from marketflow.session import build_session
from marketflow.sources.folders import Folder

settings.register_profile(
    "spark",
    database=None,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session whose time zone has DST and a half-hour offset, to expose time zone bugs."""
    return build_session(
        "marketflow tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def sliced_spark(spark: SparkSession) -> SparkSession:
    """Create a session that splits even tiny tables into many slices, simulating large tables on a cluster."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "4")
    return session


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))
