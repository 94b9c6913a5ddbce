"""Tests that streaming and incremental job output is independent of batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from idlewatch.plans import replays
from idlewatch.sensors import NUMERIC_SENSORS
from idlewatch.sources import paths
from idlewatch.sources.store import Store, Table
from idlewatch.sources.tables import SCHEMAS, read_table
from idlewatch.streaming import (
    features,
    incremental,
    intake,
    ledger,
    monitors,
    runner,
    windows,
)
from tests import brute_force, samples
from tests.compare import to_pandas, assert_same_rows, run_sql, read_parquet_dataset

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@pytest.fixture
def crash(monkeypatch):
    """Make the second commit fail, either ``before`` or ``after`` its marker is published."""

    def inject_failure(moment: str) -> None:
        original_publish = paths.publish
        commit_counter = count()

        def failing_publish(spark, staging_path: str, path: str) -> None:
            should_fail = "/_runs/" in path and next(commit_counter) == 1
            if not should_fail or moment == "after":
                original_publish(spark, staging_path, path)
            if should_fail:
                raise OSError("made to fail")

        monkeypatch.setattr(paths, "publish", failing_publish)

    return inject_failure


@pytest.mark.parametrize("tables, batches", [("small_tables", 4), ("odd_tables", 2)])
def test_streaming_features_exclude_late_frames(
    request, spark, tmp_path, tables, batches
):
    source = request.getfixturevalue(tables)
    frames = brute_force.read_typed_frames(source)
    is_late = (
        frames[::-1].groupby("log_id").received_at.cummin()[::-1] < frames.received_at
    )
    features_df = replays.stream_frame_features(spark, source, str(tmp_path), batches)
    assert_same_rows(
        features_df, brute_force.compute_fleet_features(source, frames[~is_late])
    )
    late_df = (
        Store(spark, str(tmp_path))
        .read(features.LATE_FRAMES)
        .select("log_id", "frame_idx")
    )
    assert_same_rows(
        late_df, brute_force.compute_fleet_features(source, frames[is_late]).iloc[:, :2]
    )


@pytest.mark.parametrize(
    "name, moment",
    [
        ("stream_rule_detection", "after"),
        ("stream_sustained_alerts", "after"),
        ("stream_forest_alerts", "after"),
        ("stream_detector_health", "before"),
        ("stream_clean_frames", "after"),
    ],
)
def test_stream_recovers_from_commit_failure(
    spark, small_tables, tmp_path, crash, name, moment
):
    crash(moment)
    run_job = partial(getattr(replays, name), spark, small_tables, str(tmp_path))
    with pytest.raises(StreamingQueryException, match="made to fail"):
        run_job(batches=4)
    assert_same_rows(run_job(batches=1), run_sql(small_tables, name))


def test_streams_process_appended_and_backfilled_rows(spark, odd_tables, tmp_path):
    """Append newer rows first, then backfill rows across the whole time range."""
    sources = [tmp_path / "early", tmp_path / "thinned", odd_tables]
    for source_dir, quantile in zip(sources, (0.6, 1)):
        source_dir.mkdir()
        for file in Path(odd_tables).glob("*.parquet"):
            table = pq.read_table(file)
            if "received_at" in table.column_names:
                times = table["received_at"].to_pandas()
                mask = (times <= times.quantile(quantile)) & (
                    table[0].to_numpy() % 3 != 0
                )
                table = table.filter(mask.to_numpy())
            pq.write_table(table, source_dir / file.name)

    def assert_matches_full_replay(name: str) -> None:
        for source, num_batches in zip(sources, (2, 1, 1)):
            result = getattr(replays, name)(
                spark, str(source), str(tmp_path / name), num_batches
            )
            if source is not sources[0]:
                assert_same_rows(
                    result, getattr(replays, name)(spark, str(source), batches=1)
                )

    job_names = [name for name in vars(replays) if name.startswith("stream_")]
    with ThreadPoolExecutor(4) as pool:
        assert len(list(pool.map(assert_matches_full_replay, job_names))) == 8


def test_state_store_uses_configured_shuffle_partitions(spark, odd_tables, tmp_path):
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, num_partitions)
    try:
        replays.stream_clean_frames(spark, odd_tables, str(tmp_path), batches=1)
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, original_value)
    assert len(list(tmp_path.glob("_progress/state/0/[0-9]*"))) == num_partitions
    rerun_df = replays.stream_clean_frames(spark, odd_tables, str(tmp_path), batches=3)
    assert_same_rows(rerun_df, run_sql(odd_tables, "stream_clean_frames"))


def test_excluded_frames_are_counted_once(spark, odd_tables, tmp_path):
    frames = brute_force.read_typed_frames(odd_tables)
    delay = (frames.received_at - frames.ts).dt.total_seconds()
    replays.stream_window_detection(
        spark, odd_tables, str(tmp_path / "windows"), batches=2
    )
    excluded = to_pandas(
        Store(spark, str(tmp_path / "windows")).read(windows.EXCLUDED_FRAME_COUNTS)
    )
    expected = {"late": sum(delay > 60), "no_clock": sum(~(delay >= 0))}
    assert dict(excluded.groupby("fate").frames.sum()) == expected

    replays.stream_forest_alerts(spark, odd_tables, str(tmp_path / "alerts"), batches=2)
    skipped = to_pandas(Store(spark, str(tmp_path / "alerts")).read(monitors.SKIPPED))
    assert (
        skipped.frames.sum() == frames[list(NUMERIC_SENSORS)].isna().any(axis=1).sum()
    )


def test_alert_is_emitted_only_after_windows_are_finalized(spark, tmp_path):
    fault = {"stft_b1": -9.0, "rpm_raw": 800.0, "voltage": 11.0}
    # Log 2 looks faulty after the first batch, but later frames lower its ratio of rich frames.
    transient = samples.frames(
        2, 2000, 0.1, **fault | {"lambda_b1s1": 0.1, "stft_b1": 0.0}
    )
    transient[999]["stft_b1"] = -9.0
    rows = (
        samples.frames(1, 200, **fault)
        + transient[999:]
        + samples.frames(3, 200, **fault)[190:]
    )
    source = samples.write_tables(tmp_path / "tables", sensor_frames=rows)
    frames = read_table(spark, source, "sensor_frames")
    store = runner.replay(
        frames, str(tmp_path / "job"), windows.raise_alerts, batches=2
    )
    assert list(to_pandas(store.read(windows.ALERTS)).log_id) == [1]
    windows.close_feed(store)
    assert sorted(to_pandas(store.read(windows.ALERTS)).log_id) == [1, 3]


def test_idle_stream_emits_final_alert_once_across_restarts(spark, tmp_path):
    rows = samples.frames(1, 10, stft_b1=-9.0, rpm_raw=800.0, voltage=11.0)
    source = samples.write_tables(tmp_path / "in", sensor_frames=rows)
    output_dir = f"{tmp_path}/job"
    frames = spark.readStream.schema(SCHEMAS["sensor_frames"]).parquet(source)
    writer = windows.raise_alerts(frames, output_dir, quiet_seconds=0.1)
    alert_counts = []
    for _ in range(3):
        runner.start(spark, writer).awaitTermination()
        alert_counts.append(Store(spark, output_dir).read(windows.ALERTS).count())
    assert alert_counts == [0, 1, 1]
    assert paths.count_children(spark, f"{output_dir}/_runs") == 2


def test_alert_is_recomputed_when_trailing_windows_receive_more_frames(spark, tmp_path):
    rows = samples.frames(
        1, 100, 0.1, stft_b1=0.0, lambda_b1s1=0.1, rpm_raw=800.0, voltage=11.0
    )
    rows[0]["stft_b1"] = -9.0
    for num_frames, expected_count in ((5, 1), (100, 0)):
        source = samples.write_tables(
            tmp_path / str(num_frames), sensor_frames=rows[:num_frames]
        )
        alerts_df = replays.stream_sustained_alerts(
            spark, source, str(tmp_path / "job"), batches=1
        )
        assert alerts_df.count() == expected_count


def test_horizon_bounds_state_and_late_calls_are_counted_once(spark, tmp_path):
    def make_call(call_id: int, day: int) -> dict:
        timestamps = dict.fromkeys(
            ("called_at", "received_at"), samples.START_TIME + timedelta(days=day)
        )
        return dict(
            timestamps, call_id=call_id, instance_id=1, outcome="ok", latency_ms=call_id
        )

    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "job")
    input_dir.mkdir()
    calls = spark.readStream.schema(SCHEMAS["detector_calls"]).parquet(f"{input_dir}/*")
    writer = monitors.track_health(calls, output_dir, horizon="2 days")
    on_time = [make_call(i, i // 10) for i in range(300)]
    batches = [
        on_time,
        [make_call(300, 30), on_time[-1]],
        [on_time[0], on_time[0], make_call(301, 0), make_call(300, 30)],
    ]
    for i, batch in enumerate(batches):
        samples.write_tables(input_dir / str(i), detector_calls=batch)
        runner.start(spark, writer).awaitTermination()
    full_source = samples.write_tables(
        tmp_path / "whole", detector_calls=sum(batches, [])
    )
    expected = run_sql(full_source, "stream_detector_health")
    assert_same_rows(
        Store(spark, output_dir).read(monitors.HOURLY_METRICS).select(*expected),
        expected,
    )
    state = spark.read.load(f"{output_dir}/_progress", "statestore")
    assert 0 < state.select(f"key.{ledger.ARRIVAL_DAY_COLUMN}").distinct().count() <= 3


def test_scalable_bloom_filter_is_compact_and_has_no_false_negatives():
    added_keys, absent_keys = np.random.default_rng(1).integers(
        -(2**63), 2**63, (2, 50_000)
    )
    bloom = ledger.BloomFilter()
    for batch in np.split(added_keys, [1, 64, 65, 192, 3000]):
        bloom.add(batch)
        bloom = ledger.BloomFilter(bloom.count, bloom.bits.tobytes())
        assert bloom.may_hold(added_keys[: bloom.count]).all()
    assert bloom.may_hold(absent_keys).mean() < 0.01 and len(bloom.bits) <= 4 * len(
        added_keys
    )


def test_bloom_filter_false_positives_do_not_drop_messages(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(
        ledger.BloomFilter, "may_hold", lambda _, keys: np.ones(len(keys), bool)
    )
    typed_df = replays.stream_clean_frames(spark, small_tables, batches=2)
    assert_same_rows(typed_df, run_sql(small_tables, "stream_clean_frames"))


def test_clean_feed_with_horizon_matches_reference(spark, odd_tables, tmp_path):
    job = partial(intake.clean_feed, horizon="1 day")
    runner.replay(
        read_table(spark, odd_tables, "raw_frames"), str(tmp_path), job, batches=2
    )
    typed_df = (
        Store(spark, str(tmp_path))
        .read(intake.TYPED_MESSAGES)
        .drop(ledger.ARRIVAL_DAY_COLUMN)
    )
    assert_same_rows(typed_df, run_sql(odd_tables, "stream_clean_frames"))


def test_upload_stream_writes_response_for_each_new_file(spark, tmp_path):
    input_dir = tmp_path / "up loads"
    output_dir = str(tmp_path / "job")
    input_dir.mkdir()
    writer = intake.stream_upload_folder(spark, str(input_dir), output_dir)
    (input_dir / "é 1.csv").write_bytes(samples.to_csv_bytes(samples.frames(1, 9)))
    runner.start(spark, writer).awaitTermination()
    assert Store(spark, output_dir).read(intake.UPLOAD_RESPONSES).count() == 1

    new_files = {
        "2.txt": b"x",
        "_a/.b/c/18:48.csv": (input_dir / "é 1.csv").read_bytes(),
        "empty.csv": b"",
    }
    for name, content in new_files.items():
        file = tmp_path / "more" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (0, time.time() - 30 * 86_400))
    initial_metadata = Store(spark, output_dir).notes
    query = runner.start(spark, writer, every="100 milliseconds")
    try:
        (tmp_path / "more").rename(input_dir / "more")
        deadline = time.monotonic() + 60
        while (
            Store(spark, output_dir).notes == initial_metadata
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    responses = (
        Store(spark, output_dir)
        .read(intake.UPLOAD_RESPONSES)
        .select("path", "response_code")
    )
    assert sorted(responses.collect()) == [
        ("more/2.txt", 400),
        ("more/_a/.b/c/18:48.csv", 200),
        ("more/empty.csv", 500),
        ("é 1.csv", 200),
    ]
    assert len(read_parquet_dataset(tmp_path / "job/answers")) == len(new_files)
    assert not (tmp_path / "job/_progress/state").exists()


def test_correction_upserts_are_idempotent_and_order_independent(
    spark, odd_tables, tmp_path
):
    store = Store(spark, str(tmp_path))
    batches = runner.arrivals(read_table(spark, odd_tables, "raw_frames"), 3)
    for i in (1, 2, 0, 1):
        incremental.upsert_messages(store, batches[i])
    merged_df = store.read(incremental.CORRECTED_FRAMES)
    assert_same_rows(merged_df, run_sql(odd_tables, "merge_frame_corrections"))


def test_processed_deliveries_are_not_reparsed(spark, odd_tables, tmp_path):
    store = Store(spark, str(tmp_path))
    deliveries = read_table(spark, odd_tables, "scan_files")
    for batch in (runner.arrivals(deliveries, 2)[1], deliveries, deliveries):
        incremental.load_deliveries(store, batch)
    assert read_parquet_dataset(tmp_path / "frames").empty
    assert store.read(incremental.PROCESSED_DELIVERIES).count() == deliveries.count()
    statuses = store.read(incremental.FILE_STATUS).select("file_id", "status")
    expected = {
        file.file_id: file.status for file in brute_force.read_current_files(odd_tables)
    }
    assert dict(statuses.collect()) == expected


def test_features_are_rewritten_only_from_late_frame_onward(spark, tmp_path, crash):
    rows = samples.frames(1, 2500) + samples.frames(2, 50)
    logs = [samples.log(1), samples.log(2)]
    source = samples.write_tables(
        tmp_path / "tables", scan_logs=logs, sensor_frames=rows
    )
    frames, logs = (
        read_table(spark, source, name) for name in ("sensor_frames", "scan_logs")
    )
    open_store = partial(Store, spark, str(tmp_path / "job"))
    crash("before")
    incremental.update_features(open_store(), frames.where("frame_idx != 2049"), logs)
    with pytest.raises(OSError):
        incremental.update_features(open_store(), frames, logs)
    assert open_store().read(incremental.FEATURE_ROWS).count() == 2549

    incremental.update_features(open_store(), frames, logs)
    assert sorted(read_parquet_dataset(tmp_path / "job/features").frame_idx) == list(
        range(2049, 2500)
    )
    expected = brute_force.compute_fleet_features(
        source, brute_force.read_typed_frames(source)
    )
    assert_same_rows(open_store().read(incremental.FEATURE_ROWS), expected)
    assert open_store().notes["applied_until"] == str(rows[2499]["received_at"])


def test_compaction_preserves_latest_rows_and_reduces_part_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("idlewatch.sources.store.MERGE_EVERY", 2)
    keyed_table = Table("numbers", key=("id",), bucketed=True)
    append_table = Table("runs", prune=lambda _, df: df.where("id != 1"))
    for run in range(5):
        updates_df = spark.sql(
            f"SELECT explode(array(-1, {run}, {run + 1})) AS id, {run} AS run"
        )
        store = Store(spark, str(tmp_path))
        store.commit({keyed_table: updates_df, append_table: spark.range(run, run + 1)})
    assert sorted(store.read(keyed_table).collect()) == [
        (-1, 4),
        *((n, n) for n in range(5)),
        (5, 4),
    ]
    assert sorted(row.id for row in store.read(append_table).collect()) == [0, 2, 3, 4]

    lookup_df = store.read(keyed_table, among=spark.range(-1, 0))
    assert lookup_df.collect() == [(-1, 4)]
    buckets = [file.split("/")[-2] for file in lookup_df.inputFiles()]
    assert len(buckets) == 2 and len(set(buckets)) == 1
    active_dirs = {
        file.split("/")[-2] for file in store.read(append_table).inputFiles()
    }
    stale_dirs = {Path(path).name for path in store.retired(append_table)}
    assert (
        len(active_dirs) == 2
        and stale_dirs == set(os.listdir(tmp_path / "runs")) - active_dirs
    )
