"""Tests for streaming jobs with heavily duplicated frames, skewed windows and very late data."""

from datetime import timedelta

from pyspark.sql import functions as F

from idlewatch.models.deployed import Deployment
from idlewatch.sensors import NUMERIC_SENSORS
from idlewatch.sources.store import Store
from idlewatch.sources.tables import SCHEMAS
from idlewatch.streaming import ledger, monitors, runner, windows
from idlewatch.streaming.repeats import drop_local_duplicates
from tests import samples
from tests.compare import assert_same_rows, run_sql


def run_batches(spark, base_dir, job, batches) -> Store:
    """Feed each list of frames to the streaming job, restarting the query between batches."""
    input_dir = base_dir / "inbox"
    output_dir = str(base_dir / "job")
    input_dir.mkdir()
    writer = job(
        spark.readStream.schema(SCHEMAS["sensor_frames"]).parquet(f"{input_dir}/*"),
        output_dir,
    )
    for i, batch in enumerate(batches):
        batch_dir = input_dir / str(i)
        batch_dir.mkdir()
        samples.write_tables(base_dir / str(i), sensor_frames=batch)
        (base_dir / str(i) / "sensor_frames.parquet").rename(
            batch_dir / "frames.parquet"
        )
        runner.start(spark, writer).awaitTermination()
    return Store(spark, output_dir)


def shift_by_days(frame: dict, days: int, **overrides: object) -> dict:
    timestamps = {
        column: frame[column] + timedelta(days=days) for column in ("ts", "received_at")
    }
    return frame | timestamps | overrides


def test_local_deduplication_emits_hot_key_once_per_partition_and_keeps_all_keys(spark):
    df = spark.range(90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS a", "0 AS b"
    )
    counts = drop_local_duplicates(df, ["a", "b"]).selectExpr(
        "count_if(a < 0)", "count(DISTINCT a)"
    )
    assert counts.first() == (2, 60_001)
    assert drop_local_duplicates(df.limit(0), ["a"]).isEmpty()


def test_skewed_window_aggregates_across_batches_with_small_state(spark, tmp_path):
    frames = samples.frames(1, 640, 0.01, rpm_raw=800.0, lambda_b1s1=0.1, voltage=11.0)
    for i, frame in enumerate(frames):
        frame.update(frame_idx=i - 128, stft_b1=-9.0 if i % 7 == 0 else 0.0)
    batches = [frames[:300] + [frames[63]] * 2000, frames[290:]]
    store = run_batches(spark, tmp_path, windows.judge_windows, batches)
    full_source = samples.write_tables(tmp_path / "whole", sensor_frames=frames)
    assert_same_rows(
        store.read(windows.WINDOWS), run_sql(full_source, "stream_window_detection")
    )
    assert spark.read.load(f"{store.root}/_progress", "statestore").count() <= 30


def test_partial_aggregates_are_retained_while_late_frames_are_accepted(
    spark, tmp_path
):
    old_frames = samples.frames(1, 200, 0.01)
    base_frame = samples.frames(2, 1)[0]
    new_frames = [shift_by_days(base_frame, day, frame_idx=day) for day in (1, 2)]
    # Late frames are still accepted in the micro-batch that follows a watermark jump.
    batches = [old_frames[:150] + new_frames[:1], old_frames[150:], new_frames[1:]]
    store = run_batches(spark, tmp_path, windows.judge_windows, batches)
    full_source = samples.write_tables(
        tmp_path / "whole", sensor_frames=old_frames + new_frames
    )
    assert_same_rows(
        store.read(windows.WINDOWS), run_sql(full_source, "stream_window_detection")
    )
    assert store.read(windows.OPEN_PARTIAL_AGGREGATES).where("log_id = 1").isEmpty()


def test_anomaly_older_than_horizon_is_counted_once(spark, small_tables, tmp_path):
    outlier = samples.frames(1, 1, **dict.fromkeys(NUMERIC_SENSORS, 1e6))[0]
    on_time = [shift_by_days(outlier, day, frame_idx=day) for day in range(20)]
    late = outlier | {"frame_idx": 100}
    incomplete = outlier | {"frame_idx": 101, "voltage": None}
    batches = [
        [*on_time, incomplete],
        [on_time[-1]],
        [on_time[0], late, late, incomplete],
    ]

    def build_writer(frames, output_dir):
        deployment = Deployment.load(spark, small_tables)
        return monitors.flag_anomalies(frames, output_dir, deployment, horizon="2 days")

    store = run_batches(spark, tmp_path, build_writer, batches)
    anomalies = store.read(monitors.ANOMALIES).select("frame_idx").collect()
    assert sorted(frame_idx for (frame_idx,) in anomalies) == [*range(20), 100]
    assert store.read(monitors.SKIPPED).agg(F.sum("frames")).first() == (1,)
    state = spark.read.load(f"{store.root}/_progress", "statestore")
    assert 0 < state.select(f"key.{ledger.ARRIVAL_DAY_COLUMN}").distinct().count() <= 3
