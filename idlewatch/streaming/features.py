"""Streaming feature computation for sensor frames.

A stateful operator keyed by log would send a hot log's entire micro-batch to one task and would
duplicate every feature definition. Instead, each micro-batch runs through the block-wise batch
operator, which resumes from a small stored state per log: its last frames and its moving average.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, inline, least
from pyspark.sql.streaming import DataStreamWriter

from idlewatch.operators import blocks, features
from idlewatch.operators.features import SOURCE_SENSORS, FeatureSettings
from idlewatch.operators.fleet import repartition_by_block, nullify_non_finite
from idlewatch.sensors import FEATURES, FRAME_KEY
from idlewatch.session import materialize
from idlewatch.sources.store import Store, Table
from idlewatch.streaming.runner import Changes, build_store_writer

LIVE_FEATURES = Table("features")
LATE_FRAMES = Table("late_frames")
_LOG_STATES = Table("log_states", key=("log_id",), bucketed=True)


def derive_live(
    frames: DataFrame,
    folder: str,
    logs: DataFrame,
    settings: FeatureSettings = features.DEFAULTS,
) -> DataStreamWriter:
    """Append each frame's features, which are never updated, and route late frames to a side table.

    A frame is late if a frame with a higher index in the same log was received before it.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> Changes:
        batch_log_ids = batch_df.select("log_id").distinct()
        batch_logs = logs.select("log_id", "sensors").join(
            batch_log_ids, "log_id", "left_semi"
        )
        high_water_marks = batch_logs.selectExpr("log_id", "bigint(null) AS reached")
        if not store.is_new:
            states = store.read(_LOG_STATES, among=batch_log_ids)
            batch_logs = materialize(batch_logs.join(states, "log_id", "left"))
            high_water_marks = batch_logs.selectExpr(
                "log_id", "array_max(before.recent.frame_idx) AS reached"
            )
        max_blocks = blocks.max_blocks_per_log(batch_df)
        flagged_frames = materialize(
            _flag_late_frames(batch_df, high_water_marks, max_blocks)
        )
        on_time_blocks = blocks.pack_blocks(
            flagged_frames.where("NOT is_late"), SOURCE_SENSORS
        )
        blocks_with_state = materialize(
            features.with_block_state(on_time_blocks, batch_logs, max_blocks, settings)
        )
        features_df = features.unpack_features(blocks_with_state, settings)
        return {
            LIVE_FEATURES: features_df.selectExpr(*FRAME_KEY, *FEATURES),
            LATE_FRAMES: flagged_frames.where("is_late").drop("is_late"),
            _LOG_STATES: blocks_with_state.groupBy("log_id").agg(
                expr("max_by(after, block) AS before")
            ),
        }

    input_frames = frames.select(*FRAME_KEY, "received_at", *SOURCE_SENSORS)
    return build_store_writer(nullify_non_finite(input_frames), folder, process_batch)


def _flag_late_frames(
    batch_df: DataFrame, logs: DataFrame, max_blocks: int
) -> DataFrame:
    """Deduplicate frames and add an ``is_late`` flag.

    The ``reached`` column of ``logs`` holds each log's highest frame index before this batch.
    In descending frame order, the running minimum of ``received_at`` is the earliest arrival among
    all later frames.
    """
    reversed_idx = bitwise_not("frame_idx")
    min_arrival_aggregator = blocks.BlockAggregator(
        "array_min(rows.received_at)",
        "cast(null AS timestamp_ntz)",
        "least({}, {})".format,
    )
    running_window = blocks.block_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_out_of_order = least("before", F.min("received_at").over(running_window)) < col(
        "received_at"
    )
    reversed_frames = repartition_by_block(
        batch_df.withColumn("frame_idx", reversed_idx), batch_df.columns
    )
    packed_blocks = blocks.pack_blocks(
        reversed_frames, ["received_at", *SOURCE_SENSORS]
    )
    return (
        blocks.with_prefix_state(
            packed_blocks, min_arrival_aggregator, max_blocks, logs
        )
        .select(*blocks.BLOCK_KEY, "before", "reached", inline("rows"))
        .withColumn("overtaken", is_out_of_order)
        .withColumn("frame_idx", reversed_idx)
        .selectExpr(
            *batch_df.columns, "overtaken OR (frame_idx <= reached) <=> true AS is_late"
        )
    )
