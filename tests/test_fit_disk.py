"""Test peak disk usage of model fitting and the dashboard, using synthetic frames."""

import time
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, lit

from idlewatch.models.districts import CentroidTree
from idlewatch.models.lof import LocalOutlierFactor
from idlewatch.models.matrix import ModelInput
from idlewatch.models.neighbours import CellSizes
from idlewatch.models.training_set import TrainingSet
from idlewatch.operators import blocks
from idlewatch.operators.fleet import Fleet
from idlewatch.sensors import NUMERIC_SENSORS, SENSORS
from idlewatch.sources.scratch import BucketedScratchTable
from tests import brute_force
from tests.costs import measured
from tests.test_models import in_order
from tests.test_scratch_space import list_scratch_folders


def test_nearby_cells_are_adjacent_in_leaf_order():
    centroids = np.array([[i / 100, 10 * (i % 4)] for i in range(20)])
    tree = CentroidTree(
        centroids, [[0, *centroid, *centroid] for centroid in centroids], []
    )
    assert sorted(tree.leaves) == list(range(20))
    assert abs(np.diff(tree.leaves % 4)).sum() == 3


def test_lof_fit_stores_frames_once_and_omits_intra_group_distances(spark, monkeypatch):
    points = np.random.default_rng(5).normal(size=(1500, 6))
    feature_cols = list("abcdef")
    k = 60
    points[::10] = points[0]
    points_pdf = pd.DataFrame(points, columns=feature_cols)
    points_df = spark.createDataFrame(
        points_pdf.assign(log_id=1, frame_idx=points_pdf.index)
    )
    training = TrainingSet.of(points_df, feature_cols)
    folders_before = list_scratch_folders(spark)
    original_append = BucketedScratchTable.append
    scratch_usage = []

    def append_and_record_usage(scratch_table, batch_df):
        original_append(scratch_table, batch_df)
        if "nodes" in batch_df.columns:
            folders = [
                folder / "rows"
                for folder in list_scratch_folders(spark) - folders_before
            ]
            scratch_usage[:] = [
                (
                    spark.read.parquet(str(folder)).columns,
                    sum(f.stat().st_size for f in files),
                )
                for folder in folders
                if (files := list(folder.glob("*.parquet")))
            ]

    monkeypatch.setattr(BucketedScratchTable, "append", append_and_record_usage)
    model = LocalOutlierFactor.fit(training, k, sizes=CellSizes(typical=len(points)))
    scaled = training.scaler.apply(points)
    expected, _ = brute_force.local_outlier_factors(scaled, scaled[:1], k)
    np.testing.assert_allclose(in_order(model.profile), expected, rtol=1e-11)
    (graph_bytes,) = (size for columns, size in scratch_usage if "nodes" in columns)
    assert graph_bytes < 3 * len(points) * k
    assert sum("a" in columns for columns, _ in scratch_usage) == 1


def test_feature_computation_shuffles_only_selected_logs(spark):
    sensor_exprs = (
        f"rand({seed}) AS {name}" for seed, name in enumerate(NUMERIC_SENSORS)
    )
    frames_df = spark.range(20_000).selectExpr(
        "id DIV 1000 log_id", "id % 1000 frame_idx", *sensor_exprs
    )
    logs_df = spark.range(20).selectExpr("id AS log_id", "'reference' AS collection")
    fleet = Fleet.of(logs_df.withColumn("sensors", lit(list(SENSORS))), frames_df)
    with measured(spark) as metrics:
        model_input = ModelInput.of(fleet, col("log_id") == 3)
    assert model_input.features.groupBy("log_id").count().collect() == [(3, 1000)]
    assert metrics.shuffled_bytes < 20_000 * len(NUMERIC_SENSORS) * 8 / 5


def test_prefix_scan_of_very_long_log_cleans_up_shuffles(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    frames_df = spark.range(500).selectExpr(
        "1L AS log_id", "id * 100000 AS frame_idx", "id"
    )
    max_blocks = blocks.max_blocks_per_log(frames_df)
    start_id = spark._jsc.sc().newShuffleId()
    prefix_df = blocks.with_prefix_state(
        blocks.pack_blocks(frames_df, ["id"]), blocks.frame_count(), max_blocks
    )
    shuffle_ids = range(start_id + 1, spark._jsc.sc().newShuffleId())
    deadline = time.monotonic() + 10
    while (
        any(map(tracker.containsShuffle, shuffle_ids)) and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert shuffle_ids and not any(map(tracker.containsShuffle, shuffle_ids))
    assert prefix_df.where("before = rows[0].id").count() == 500
