"""Backfills that replay a stored table through a streaming or incremental job in arrival order.

Each returns the job's final table, which is independent of how the input is batched.
Given the ``output`` of an earlier run, a job resumes from it, even if the input table has grown.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from idlewatch.models.deployed import Deployment
from idlewatch.session import output_folder
from idlewatch.sources.logs import read_deliveries
from idlewatch.sources.store import Store
from idlewatch.sources.tables import read_table
from idlewatch.streaming import features, incremental, intake, ledger, monitors, windows
from idlewatch.streaming.runner import Job, arrivals, replay

DEFAULT_NUM_BATCHES = 3


def stream_clean_frames(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Clean and deduplicate the raw message stream into a typed table."""
    messages = read_table(spark, source, "raw_frames")
    store = replay(messages, output_folder(spark, output), intake.clean_feed, batches)
    return store.read(intake.TYPED_MESSAGES).drop(ledger.ARRIVAL_DAY_COLUMN)


def stream_detect_uploads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Emit a decision or an error for every delivered file, including superseded deliveries."""
    deliveries = read_deliveries(spark, source)
    store = replay(
        deliveries, output_folder(spark, output), intake.answer_uploads, batches
    )
    return store.read(intake.UPLOAD_RESPONSES)


def stream_frame_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Compute streaming features, excluding frames that arrive out of order within their log."""
    job = partial(features.derive_live, logs=read_table(spark, source, "scan_logs"))
    store = _replay_frames(spark, source, output, job, batches, in_order=True)
    return store.read(features.LIVE_FEATURES)


def stream_window_detection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Apply the rule to the stream in 30-second event-time windows that slide every 15 seconds.

    Only frames received within a minute of their scanner timestamp are included.
    """
    store = _replay_frames(
        spark, source, output, windows.judge_windows, batches, in_order=True
    )
    return store.read(windows.WINDOWS)


def stream_sustained_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Emit one streaming alert per log once two of its time windows show the fault.

    Remaining windows are closed at the end of the input, as they would be on an idle stream.
    """
    order = {"in_order": True, "upsets": windows.upsets_alerts}
    store = _replay_frames(
        spark, source, output, windows.raise_alerts, batches, **order
    )
    windows.close_feed(store)
    return store.read(windows.ALERTS)


def stream_rule_detection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update each log's quality status and rule decision as its frames arrive."""
    job = partial(monitors.track_decisions, logs=read_table(spark, source, "scan_logs"))
    return _replay_frames(spark, source, output, job, batches).read(monitors.DECISIONS)


def stream_forest_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Score complete frames in the stream with the deployed isolation forest and emit anomalies."""
    job = partial(monitors.flag_anomalies, deployment=Deployment.load(spark, source))
    return _replay_frames(spark, source, output, job, batches).read(monitors.ANOMALIES)


def stream_detector_health(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Track hourly call count, error rate and latency per running detector as calls arrive."""
    calls = read_table(spark, source, "detector_calls")
    store = replay(calls, output_folder(spark, output), monitors.track_health, batches)
    return store.read(monitors.HOURLY_METRICS).drop("timed_calls", "total_latency_ms")


def merge_frame_corrections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    runs: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert raw messages into a typed table, so resent frames replace earlier versions."""
    store = Store(spark, output_folder(spark, output))
    for messages in arrivals(read_table(spark, source, "raw_frames"), runs):
        incremental.upsert_messages(store, messages)
    return store.read(incremental.CORRECTED_FRAMES)


def incremental_file_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    runs: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Load new and redelivered files into the typed frame table without reloading old ones."""
    store = Store(spark, output_folder(spark, output))
    for deliveries in arrivals(read_deliveries(spark, source), runs):
        incremental.load_deliveries(store, deliveries)
    return incremental.read_current_frames(store)


def incremental_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    runs: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the feature table, only for logs with new or late-arriving frames."""
    store = Store(spark, output_folder(spark, output))
    logs = read_table(spark, source, "scan_logs")
    for frames in arrivals(read_table(spark, source, "sensor_frames"), runs):
        incremental.update_features(store, frames, logs)
    return store.read(incremental.FEATURE_ROWS)


def _replay_frames(
    spark: SparkSession,
    source: str,
    output: str | None,
    job: Job,
    batches: int,
    **order: object
) -> Store:
    frames = read_table(spark, source, "sensor_frames")
    return replay(frames, output_folder(spark, output), job, batches, **order)
