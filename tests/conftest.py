"""Shared fixtures for the Spark session and test datasets."""

import os
import uuid

import pytest

from idlewatch.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to catch jobs that apply the session time zone to scanner timestamps.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_automatic_broadcasts(spark):
    """Disable automatic broadcast joins so that plans match those for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list:
    """Record every DataFrame checkpointed (stored as uncompressed rows) during the test."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpointed_dfs


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount ``tmp_path`` at a ViewFS URI that only Hadoop connectors can open."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./mounted"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/mounted"


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_folder) -> str:
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_folder) -> str:
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Generate tables covering every edge case allowed in the input data."""
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("odd"))
