"""Evaluate the fault rule over sliding windows of scanner event time, and alert on persistent faults.

Each window is split into partial aggregates (parts) of 64 frame indices, with one bit per frame.
This deduplicates frames map-side, avoids a state row per frame, and spreads a hot window across
many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    lit,
    max_by,
    second,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from idlewatch.functions import clock, signs
from idlewatch.operators.fleet import nullify_non_finite
from idlewatch.operators.ranking import top_k
from idlewatch.session import materialize
from idlewatch.sources.store import Store, Table
from idlewatch.streaming.runner import Changes, IdleTimer, build_store_writer

WINDOW_SECONDS = 30
SLIDE_SECONDS = 15
# Allowed lateness: a frame is counted only if it is received at most this long after its timestamp.
MAX_DELAY_SECONDS = 60
WINDOWS_FOR_ALERT = 2
# Idle timeout: this long after the latest frame arrives, no non-empty window can receive another.
QUIET_SECONDS = WINDOW_SECONDS + MAX_DELAY_SECONDS

_WATERMARK_SECONDS = MAX_DELAY_SECONDS + 1

_WINDOW_KEY = ("log_id", "window_start")
_TOTALS_KEY = (*_WINDOW_KEY, "window_end", "fate")
WINDOWS = Table("windows", key=_WINDOW_KEY)
EXCLUDED_FRAME_COUNTS = Table("left_out", key=(*_WINDOW_KEY, "fate"))
ALERTS = Table("alerts", key=("log_id",), bucketed=True)
_ALERT_CANDIDATES = Table("suspects", replaces=True)
OPEN_PARTIAL_AGGREGATES = Table("open_parts", replaces=True)


def judge_windows(frames: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert each window's rule result as its frames arrive, and count the excluded frames."""

    def process_batch(parts: DataFrame, store: Store) -> Changes:
        updated_totals, open_parts = _compute_window_totals(parts, store)
        # A frame falls in several sliding windows, but in only one of the tumbling subset.
        is_tumbling_window = second("window_start") % WINDOW_SECONDS == 0
        excluded_totals = updated_totals.where(
            is_tumbling_window & (col("fate") != "counted")
        )
        return {
            WINDOWS: _evaluate_windows(updated_totals),
            EXCLUDED_FRAME_COUNTS: excluded_totals.select(
                *EXCLUDED_FRAME_COUNTS.key, "frames"
            ),
            OPEN_PARTIAL_AGGREGATES: open_parts,
        }

    return build_store_writer(aggregate_window_parts(frames), folder, process_batch)


def raise_alerts(
    frames: DataFrame, folder: str, quiet_seconds: float = QUIET_SECONDS
) -> DataStreamWriter:
    """Append one alert per log as soon as its second faulty window is final.

    Windows close as later frames from any log advance event time. If none arrive for
    ``quiet_seconds``, an idle timer closes the open windows instead. Between batches, only the
    faulty windows of logs without an alert are retained as candidates.
    """

    def process_batch(parts: DataFrame, store: Store) -> Changes:
        updated_totals, open_parts = _compute_window_totals(parts, store)
        window_results = materialize(_evaluate_windows(updated_totals))
        candidates = window_results.where("fault_detected")
        if not store.is_new:
            unchanged_candidates = store.read(_ALERT_CANDIDATES).join(
                window_results, list(_WINDOW_KEY), "left_anti"
            )
            candidates = candidates.unionByName(unchanged_candidates)
        max_event_micros = parts.agg(F.max("latest_micros")).first()[0]
        close_micros = (
            clock.to_micros(col("window_end"))
            + MAX_DELAY_SECONDS * clock.MICROS_PER_SECOND
        )
        alert_changes = _build_alert_changes(
            store, candidates, is_closed=close_micros <= lit(max_event_micros)
        )
        return {**alert_changes, OPEN_PARTIAL_AGGREGATES: open_parts}

    return build_store_writer(
        aggregate_window_parts(frames),
        folder,
        process_batch,
        IdleTimer(quiet_seconds, _build_closing_changes),
    )


def close_feed(store: Store) -> None:
    """Signal the end of input, closing open windows without waiting for the idle timer."""
    store.commit(_build_closing_changes(store))


def upsets_alerts(store: Store, frames: DataFrame) -> bool:
    """Return whether new frames may fall in a window that was closed early and raised an alert."""
    if store.is_new:
        return False
    first_arrivals = frames.groupBy("log_id").agg(
        F.min("received_at").alias("received_at")
    )
    within_allowed_lateness = (
        f"received_at < alert_at + INTERVAL {MAX_DELAY_SECONDS} SECONDS"
    )
    return (
        not store.read(ALERTS, among=materialize(first_arrivals))
        .where(within_allowed_lateness)
        .isEmpty()
    )


def aggregate_window_parts(frames: DataFrame) -> DataFrame:
    """Aggregate frames by log, window, ``part`` and ``fate`` (counted, late or no valid timestamp).

    Excluded frames use their arrival time as event time. Event time then never lags the stream by
    more than the allowed lateness, so the watermark evicts state but never drops a frame.
    """
    ts_micros, received_micros = (
        clock.to_micros(col(name)) for name in ("ts", "received_at")
    )
    frame_status = (
        when(
            received_micros - ts_micros > MAX_DELAY_SECONDS * clock.MICROS_PER_SECOND,
            "late",
        )
        .when(received_micros >= ts_micros, "counted")
        .otherwise("no_clock")
    )
    event_time = timestamp_micros(
        when(col("fate") == "counted", ts_micros).otherwise(received_micros)
    )
    window = F.window(
        "event_time", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )
    window_bounds = {
        f"window_{bound}": clock.from_micros(unix_micros(f"window.{bound}"))
        for bound in ("start", "end")
    }
    frame_bit = expr("shiftleft(1L, int(frame_idx & 63))")
    return (
        nullify_non_finite(frames)
        .withColumn("fate", frame_status)
        .select(
            "log_id",
            "fate",
            event_time.alias("event_time"),
            shiftright("frame_idx", 6).alias("part"),
            frame_bit.alias("seen"),
            when(signs.is_rich(), frame_bit).otherwise(0).alias("rich"),
            col("voltage").alias("voltage_min"),
            unix_micros(event_time).alias("latest_micros"),
        )
        .withWatermark("event_time", f"{_WATERMARK_SECONDS} seconds")
        .groupBy("log_id", "fate", "part", window)
        .agg(*_build_part_aggregates())
        .withColumns(window_bounds)
        .drop("window")
    )


def _build_part_aggregates() -> list[Column]:
    """Build a part's aggregates, which are idempotent: re-merging a frame or part has no effect."""
    agg_funcs = {
        "seen": bit_or,
        "rich": bit_or,
        "voltage_min": F.min,
        "latest_micros": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _compute_window_totals(
    updated_parts: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the totals of each window with an updated part, and the parts to retain.

    A batch contains only the parts it updated, so the store holds the window's other parts. They
    are evicted along with the streaming state, once the watermark from earlier batches has passed
    their window.
    """
    parts = updated_parts.withColumn("changed", lit(True))
    is_open = lit(True)
    stored_parts = None if store.is_new else store.read(OPEN_PARTIAL_AGGREGATES)
    max_event_micros = (
        stored_parts and stored_parts.agg(F.max("latest_micros")).first()[0]
    )
    if max_event_micros is not None:
        watermark = max_event_micros - _WATERMARK_SECONDS * clock.MICROS_PER_SECOND
        is_open = clock.to_micros(col("window_end")) > watermark
        parts = (
            parts.unionByName(stored_parts.withColumn("changed", lit(False)))
            .groupBy(*_TOTALS_KEY, "part")
            .agg(*_build_part_aggregates(), F.max("changed").alias("changed"))
        )
    totals = parts.groupBy(*_TOTALS_KEY).agg(
        expr("sum(bit_count(seen)) AS frames"),
        expr("sum(bit_count(rich)) / sum(bit_count(seen)) AS rich_ratio"),
        expr("min(voltage_min) AS voltage_min"),
        expr("max(changed) AS changed"),
    )
    return totals.where("changed"), parts.where(is_open).drop("changed")


def _evaluate_windows(totals: DataFrame) -> DataFrame:
    return totals.where("fate = 'counted'").select(
        *_WINDOW_KEY,
        "window_end",
        "frames",
        "rich_ratio",
        "voltage_min",
        *signs.window_verdict_columns(),
    )


def _build_closing_changes(store: Store) -> Changes:
    return _build_alert_changes(
        store, store.read(_ALERT_CANDIDATES), is_closed=lit(True)
    )


def _build_alert_changes(
    store: Store, candidates: DataFrame, is_closed: Column
) -> Changes:
    if not store.is_new:
        candidates = materialize(candidates)
        existing_alerts = store.read(ALERTS, among=candidates.select("log_id"))
        candidates = candidates.join(existing_alerts, "log_id", "left_anti")
    new_alerts = (
        top_k(
            candidates.where(is_closed), ["log_id"], ["window_start"], WINDOWS_FOR_ALERT
        )
        .groupBy("log_id")
        .agg(
            F.max("place").alias("windows"),
            F.min("window_start").alias("first_fault_at"),
            F.max("window_end").alias("alert_at"),
            max_by("rich_ratio", "place").alias("rich_ratio"),
            max_by("voltage_min", "place").alias("voltage_min"),
        )
        .where(col("windows") == WINDOWS_FOR_ALERT)
        .drop("windows")
    )
    return {ALERTS: new_alerts, _ALERT_CANDIDATES: candidates}
