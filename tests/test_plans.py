"""Tests for the physical plan properties that let jobs scale to a large fleet."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from idlewatch.cli import discover_jobs
from idlewatch.operators.features import derive_features
from idlewatch.session import shared_folder
from idlewatch.sources.logs import read_fleet


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "frame_flags",
        "rolling_statistics",
        "rpm_changes",
        "fault_segments",
        "frame_time_steps",
        "log_sensor_summary",
        "stratified_folds",
        "breaker_states",
        "rolling_call_latency",
    ],
)
def test_window_partitions_are_bounded(spark, small_tables, name, monkeypatch):
    monkeypatch.setattr("idlewatch.operators.percentiles.SMALL_GROUP_ROWS", 100)
    plan = get_final_plan(discover_jobs()[name](spark, small_tables))
    window_specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    partial_limit_keys = tuple(re.findall(r"WindowGroupLimit \[(.*?)\].*Partial", plan))
    assert window_specs
    for spec in window_specs:
        assert re.search(r"\b(block|slice)#", spec) or spec.startswith(
            partial_limit_keys
        )
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition|Python", plan)


def test_derive_features_scans_and_shuffles_frames_once(spark, small_tables):
    fleet = read_fleet(spark, small_tables)
    plan = get_final_plan(
        derive_features(fleet.received, fleet.logs.select("log_id", "sensors"))
    )
    assert len(re.findall(r"FileScan parquet \[log_id#\d+L,frame_idx", plan)) == 1
    assert "ReusedExchange" in plan and "Python" not in plan


def test_rule_detection_prunes_unused_sensor_columns(spark, small_tables):
    plan = get_final_plan(discover_jobs()["rule_detection"](spark, small_tables))
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[log_id#\d+L,frame_idx#\d+L,(.*?)\]", plan
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {
        *("altitude", "calc_load", "coolant_temp", "rpm_raw"),
        *("stft_b1", "lambda_b1s1", "voltage"),
    }


@pytest.mark.parametrize(
    "settings, expected",
    [
        ({}, "s3a://lake/scratch"),
        ({"spark.checkpoint.dir": "hdfs:///shared/"}, "hdfs:///shared"),
    ],
)
def test_scratch_dir_uses_shared_storage(settings, expected):
    checkpoint_dirs = []
    sc = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    conf = {"spark.sql.warehouse.dir": "s3a://lake/", **settings}
    assert shared_folder(SimpleNamespace(sparkContext=sc, conf=conf)) == expected
    assert [path.rstrip("/") for path in checkpoint_dirs] == [expected]


def test_cluster_without_shared_storage_raises_error():
    sc = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    conf = {"spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf=conf))
