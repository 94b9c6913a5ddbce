"""Streaming monitors for per-log decisions, per-frame anomalies and detector health.

Frames and calls can arrive weeks late and must still be processed, so these jobs set no watermark
by default. See ``build_deduplicating_store_writer`` for the ``horizon`` that bounds their state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from idlewatch.models.deployed import ALERT_MODEL, Deployment
from idlewatch.operators import health, quality, rules
from idlewatch.operators.fleet import nullify_non_finite
from idlewatch.sensors import (
    FRAME_KEY,
    MANDATORY_SENSORS,
    NUMERIC_SENSORS,
    RULE_SENSORS,
)
from idlewatch.session import materialize
from idlewatch.sources.store import Store, Table
from idlewatch.streaming.ledger import (
    ARRIVAL_DAY_COLUMN,
    build_deduplicating_store_writer,
)
from idlewatch.streaming.repeats import deduplicate_frame_stream
from idlewatch.streaming.runner import Changes, build_store_writer

DECISIONS = Table("decisions", key=("log_id",))
ANOMALIES = Table("anomalies")
SKIPPED = Table("skipped")
HOURLY_METRICS = Table("hours", key=("hour_start", "instance_id"), bucketed=True)
_COUNTED_FRAMES = Table("counted_frames")
_COUNTED_CALLS = Table("counted_calls")


def track_decisions(
    frames: DataFrame, folder: str, logs: DataFrame
) -> DataStreamWriter:
    """After each batch, upsert the status and decision of every log that received frames."""
    required_columns = dict.fromkeys(
        (*FRAME_KEY, *MANDATORY_SENSORS, *RULE_SENSORS, "dtc_count")
    )
    log_stats = quality.aggregate_stream_stats(
        deduplicate_frame_stream(nullify_non_finite(frames.select(*required_columns)))
    )

    def process_batch(updated_stats: DataFrame, _: Store) -> Changes:
        return {
            DECISIONS: rules.decide(
                quality.apply_quality_gate(logs, updated_stats).where("frames > 0"),
                "log_id",
            )
        }

    return build_store_writer(log_stats, folder, process_batch)


def flag_anomalies(
    frames: DataFrame, folder: str, deployment: Deployment, horizon: str | None = None
) -> DataStreamWriter:
    """Append the frames that the deployed forest scores as anomalous, and count incomplete ones.

    Frames are scored independently, so missing values are not imputed. Deduplication runs after
    scoring to avoid shuffling the readings. Each frame is counted exactly once however late it
    arrives, even beyond the ``horizon``.
    """
    is_complete = " AND ".join(f"{sensor} IS NOT NULL" for sensor in NUMERIC_SENSORS)
    readings = nullify_non_finite(frames)
    anomalous_frames = (
        deployment.score(readings.where(is_complete))
        .select(*FRAME_KEY, "received_at", "score", deployment.grid(ALERT_MODEL).each())
        .where("score > threshold")
        .selectExpr(*FRAME_KEY, "received_at", "score", "score - threshold AS margin")
    )
    skipped_frames = readings.where(f"NOT ({is_complete})").select(
        *FRAME_KEY, "received_at"
    )

    def process_batch(new_frames: DataFrame, _: Store) -> Changes:
        new_frames = materialize(new_frames)
        skipped_summary = new_frames.selectExpr(
            "count_if(score IS NULL) AS frames", "max(received_at) AS until"
        )
        return {
            ANOMALIES: new_frames.where("score IS NOT NULL").drop(ARRIVAL_DAY_COLUMN),
            SKIPPED: skipped_summary,
            _COUNTED_FRAMES: new_frames.select(*FRAME_KEY, ARRIVAL_DAY_COLUMN),
        }

    flagged_frames = anomalous_frames.unionByName(
        skipped_frames, allowMissingColumns=True
    )
    return build_deduplicating_store_writer(
        flagged_frames,
        folder,
        process_batch,
        _COUNTED_FRAMES,
        FRAME_KEY,
        horizon,
        chosen_from=frames,
    )


def track_health(
    calls: DataFrame, folder: str, horizon: str | None = None
) -> DataStreamWriter:
    """After each batch, upsert the health metrics for every detector and hour with new calls.

    Hourly aggregates are not kept in streaming state. Each batch's partial sums are merged into the
    stored rows for the affected hours, so a call is counted once and in full, even beyond the
    ``horizon``.
    """

    def process_batch(new_calls: DataFrame, store: Store) -> Changes:
        new_calls = materialize(new_calls)
        hourly_sums = materialize(health.hourly_sums(new_calls))
        if not store.is_new:
            stored_metrics = store.read(
                HOURLY_METRICS, among=hourly_sums.select(*HOURLY_METRICS.key)
            )
            hourly_sums = hourly_sums.unionByName(
                stored_metrics.select(hourly_sums.columns)
            )
        return {
            HOURLY_METRICS: health.hourly_health(hourly_sums),
            _COUNTED_CALLS: new_calls.select("call_id", ARRIVAL_DAY_COLUMN),
        }

    call_outcomes = health.outcomes(calls)
    return build_deduplicating_store_writer(
        call_outcomes, folder, process_batch, _COUNTED_CALLS, ["call_id"], horizon
    )
