"""Incremental table updates for scheduled runs, each of which processes only new data.

Runs are idempotent and order-independent: rerunning or reordering them yields the same tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from idlewatch.operators import blocks, features, feed, log_files, quality
from idlewatch.operators.features import SOURCE_SENSORS, FeatureSettings
from idlewatch.operators.fleet import nullify_non_finite
from idlewatch.operators.joins import salted_join
from idlewatch.sensors import FEATURES, FRAME_KEY, SENSORS
from idlewatch.session import materialize
from idlewatch.sources.store import Store, Table

CORRECTED_FRAMES = Table("frames", key=tuple(feed.SESSION_FRAME_KEY), bucketed=True)
FILE_STATUS = Table("status", key=("path",), bucketed=True)
PROCESSED_DELIVERIES = Table("deliveries", key=("file_id",), bucketed=True)
FEATURE_ROWS = Table(
    "features",
    key=FRAME_KEY,
    bucketed=True,
    stretch=f"xxhash64(log_id, shiftright(frame_idx, {blocks.BLOCK_BITS}))",
)
_FILE_FRAMES = Table(
    "frames", prune=lambda store, df: _filter_to_current_files(store, df).drop("path")
)
_BLOCKS = Table("blocks", key=tuple(blocks.BLOCK_KEY), bucketed=True)


def upsert_messages(store: Store, messages: DataFrame) -> None:
    """Upsert frames from the text feed. A frame's latest message replaces the entire row."""
    latest_messages = feed.latest_messages(messages)
    if not store.is_new:
        stored_frames = store.read(
            CORRECTED_FRAMES, among=messages.select(*feed.SESSION_FRAME_KEY)
        )
        stored_versions = stored_frames.selectExpr(
            *feed.SESSION_FRAME_KEY, "(received_at, message_id) AS standing"
        )
        latest_messages = latest_messages.join(
            stored_versions, feed.SESSION_FRAME_KEY, "left"
        ).where("standing IS NULL OR (received_at, message_id) > standing")
    typed_frames = feed.parse_sensors(
        latest_messages, keep=[*feed.SESSION_FRAME_KEY, "message_id", "received_at"]
    )
    store.commit({CORRECTED_FRAMES: typed_frames})


def load_deliveries(store: Store, deliveries: DataFrame) -> None:
    """Parse new deliveries that have not been superseded, and mark all deliveries as processed."""
    metadata_columns = ["file_id", "path", "received_at"]
    unprocessed = incoming = materialize(log_files.delivery_metadata(deliveries))
    if not store.is_new:
        processed = store.read(PROCESSED_DELIVERIES, among=incoming.select("file_id"))
        unprocessed = unprocessed.join(processed, "file_id", "left_anti")
    candidates = unprocessed.where(log_files.is_csv()).withColumn("is_fresh", lit(True))
    if not store.is_new:
        stored_versions = store.read(FILE_STATUS, among=incoming.select("path")).select(
            *metadata_columns
        )
        candidates = candidates.unionByName(stored_versions, allowMissingColumns=True)
    files_to_load = materialize(
        log_files.latest_per_path(candidates)
        .where("is_fresh")
        .select(*metadata_columns)
    )

    file_load = log_files.FileLoad.of(
        log_files.filter_by_file_ids(deliveries, files_to_load)
    )
    quality_results = file_load.assessed.selectExpr(
        "log_id AS file_id", "status", "bad_sensors", "frames"
    )
    frames = file_load.accepted_frames().selectExpr(
        "log_id AS file_id", "frame_idx", *SENSORS
    )
    statuses = files_to_load.join(quality_results, "file_id")
    store.commit(
        {PROCESSED_DELIVERIES: unprocessed, FILE_STATUS: statuses, _FILE_FRAMES: frames}
    )


def read_current_frames(store: Store) -> DataFrame:
    """Read the frames of each path's current delivery.

    The status table determines which stored frames are visible, so a new delivery replaces all of
    a path's frames without a rewrite. Superseded frames are dropped when their part is compacted.
    """
    frames = _filter_to_current_files(store, store.read(_FILE_FRAMES))
    return frames.select("path", "frame_idx", "file_id", *SENSORS)


def update_features(
    store: Store,
    frames: DataFrame,
    logs: DataFrame,
    settings: FeatureSettings = features.DEFAULTS,
) -> None:
    """Upsert features for new and late frames, and recompute those of subsequent frames.

    The state after every block is stored, so even a very long log is only recomputed from the
    block of its earliest new frame. ``store.notes["applied_until"]`` records the latest
    ``received_at`` processed so far.
    """
    logs = logs.select("log_id", "sensors")
    new_blocks = materialize(
        _drop_stored_frames(
            store, blocks.pack_blocks(nullify_non_finite(frames), SOURCE_SENSORS)
        )
    )
    start_indices = new_blocks.groupBy("log_id").agg(
        expr("min(rows[0].frame_idx) AS first_new")
    )
    affected_logs = logs.join(start_indices, "log_id")
    affected_blocks = new_blocks
    if not store.is_new:
        stored_blocks = store.read(_BLOCKS, among=start_indices)
        is_unaffected = col("block") < blocks.block_number("first_new")
        initial_states = (
            stored_blocks.where(is_unaffected)
            .groupBy("log_id")
            .agg(expr("max_by(after, block) AS before"))
        )
        affected_logs = affected_logs.join(initial_states, "log_id", "left")
        affected_blocks = materialize(
            new_blocks.unionByName(
                stored_blocks.where(~is_unaffected).select(new_blocks.columns)
            )
            .groupBy(*blocks.BLOCK_KEY)
            .agg(expr("sort_array(flatten(collect_list(rows))) AS rows"))
        )
    max_blocks = blocks.max_blocks_per_log(
        affected_blocks.selectExpr("rows[0].frame_idx AS frame_idx")
    )
    blocks_with_state = materialize(
        features.with_block_state(affected_blocks, affected_logs, max_blocks, settings)
    )
    updated_features = features.unpack_features(blocks_with_state, settings).where(
        "frame_idx >= first_new"
    )
    max_received_at = frames.selectExpr("string(max(received_at))").first()[0]
    store.commit(
        {
            FEATURE_ROWS: updated_features.select(*FRAME_KEY, *FEATURES),
            _BLOCKS: blocks_with_state.select(*blocks.BLOCK_KEY, "rows", "after"),
        },
        applied_until=max(
            filter(None, [max_received_at, store.notes.get("applied_until")]),
            default=None,
        ),
    )


def _filter_to_current_files(store: Store, frames: DataFrame) -> DataFrame:
    current_files = (
        store.read(FILE_STATUS).where(quality.is_accepted()).select("file_id", "path")
    )
    return salted_join(frames, current_files, ["file_id"], blocks.block_number())


def _drop_stored_frames(store: Store, packed_blocks: DataFrame) -> DataFrame:
    """Remove already stored frames from the blocks, and drop any blocks left empty."""
    if store.is_new:
        return packed_blocks
    stored_blocks = store.read(_BLOCKS, among=packed_blocks.select(*blocks.BLOCK_KEY))
    return (
        packed_blocks.join(
            stored_blocks.selectExpr(*blocks.BLOCK_KEY, "rows AS known"),
            blocks.BLOCK_KEY,
            "left",
        )
        .selectExpr(
            *blocks.BLOCK_KEY, "coalesce(array_except(rows, known), rows) AS rows"
        )
        .where("size(rows) > 0")
    )
