"""Deduplicate the rows of a stream, however late duplicates arrive."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from idlewatch.sensors import FRAME_KEY

_BLOCK_BITS = 12


def drop_local_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Drop rows whose key the same task already saw in the current or previous Arrow batch.

    Stateful operators have no map-side combine, so all copies of a row would be shuffled to one
    task. With this step, each input task emits a hot key only once. Every distinct key is
    preserved. Intended for narrow rows.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_names, previous_keys = list(key_columns), None
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(key_names).append_column("row", np.arange(len(batch)))
            )
            new_keys = distinct_keys = indexed_keys.group_by(
                key_names, use_threads=False
            ).aggregate([("row", "min")])
            if previous_keys is not None:
                new_keys = distinct_keys.join(
                    previous_keys, key_names, join_type="left anti", use_threads=False
                )
            previous_keys = distinct_keys.select(key_names)
            yield batch.take(new_keys["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_partition, df.schema)


def deduplicate_frame_stream(frames: DataFrame) -> DataFrame:
    """Keep the first occurrence of each frame in a stream, using one bit of state per frame.

    ``dropDuplicates`` would keep a state row for every frame ever received. This keeps one bitmap
    per block of a log's frame indices, which also spreads a hot log across many tasks.
    """

    def emit_unseen_frames(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ):
        bitmap = state.get[0] if state.exists else bytes(2**_BLOCK_BITS // 8)
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
        for batch in batches:
            positions, first_indices = np.unique(
                batch["frame_idx"].to_numpy() % len(seen), return_index=True
            )
            yield batch.take(first_indices[seen[positions] == 0])
            seen[positions] = 1
        state.update((np.packbits(seen).tobytes(),))

    block_number = shiftright("frame_idx", _BLOCK_BITS)
    frames_with_block = drop_local_duplicates(frames, FRAME_KEY).withColumn(
        "block", block_number
    )
    return (
        frames_with_block.groupBy("log_id", "block")
        .applyInPandasWithState(
            emit_unseen_frames,
            frames_with_block.schema,
            "bitmap binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .drop("block")
    )
