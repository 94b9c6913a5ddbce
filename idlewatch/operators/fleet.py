"""The fleet dataset of typed logs and their frames, which is the input to most jobs."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    rank,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from idlewatch.functions.cleaning import finite_or_null
from idlewatch.operators.blocks import BLOCK_KEY, block_number, block_window
from idlewatch.operators.joins import join_logs
from idlewatch.sensors import FRAME_KEY, NUMERIC_SENSORS

# Target number of frames that one task deduplicates in memory.
FRAMES_PER_TASK = 200_000
# A task can exceed the target by this factor and still use less memory than a whole input split.
_MAX_TASK_GROWTH = 10
# A block with more rows than this is skewed and consists almost entirely of duplicates.
SKEWED_BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Fleet:
    """A set of logs and their frames.

    ``logs`` has ``log_id``, ``file_name``, ``collection`` and the listed ``sensors``. ``frames``
    is deduplicated. ``received`` may contain duplicates and is meant for operators that deduplicate
    in a shuffle they already need. Neither contains NaN or infinite readings.
    """

    logs: DataFrame
    received: DataFrame
    has_repeats: bool = True

    @classmethod
    def of(cls, logs: DataFrame, frames: DataFrame) -> "Fleet":
        """Create a fleet from raw frames, which may contain duplicates and non-finite readings."""
        return cls(logs, nullify_non_finite(frames))

    @cached_property
    def frames(self) -> DataFrame:
        """The deduplicated frames."""
        return deduplicate_frames(self.received) if self.has_repeats else self.received

    def frames_of(self, logs: DataFrame) -> DataFrame:
        """Return the deduplicated frames of ``logs``, joined with the log columns."""
        join_func = _join_distinct_frames if self.has_repeats else join_logs
        return join_func(self.received, logs)

    def only(self, log_condition: Column) -> "Fleet":
        """Filter the fleet by a condition on ``log_id``."""
        logs, received = (df.where(log_condition) for df in (self.logs, self.received))
        return Fleet(logs, received, self.has_repeats)


def nullify_non_finite(frames: DataFrame) -> DataFrame:
    """Replace NaN and infinite readings with null."""
    return frames.selectExpr(
        *(
            (
                f"{finite_or_null(name)} AS {name}"
                if name in NUMERIC_SENSORS
                else f"`{name}`"
            )
            for name in frames.columns
        )
    )


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Remove duplicate frames. Only the columns used downstream are read and shuffled."""
    partitioned = repartition_by_block(frames).withColumn("block", block_number())
    return _deduplicate_by_sort(partitioned).drop("block")


def repartition_by_block(
    frames: DataFrame, dedup_keys: Sequence[str] = FRAME_KEY
) -> DataFrame:
    """Repartition frames into bounded partitions so grouping by block needs no further shuffle.

    A plain ``groupBy`` would hold all frames of an input split in memory, and a compressed split
    has millions. Instead, a job over the keys first sizes the partitions, and only skewed blocks
    are deduplicated on ``dedup_keys`` before the shuffle.
    """
    prepared, num_partitions = _prepare_repartition(frames, dedup_keys)
    return prepared.repartition(num_partitions, "log_id", block_number())


def count_frames(
    received: DataFrame, conditions: Mapping[str, Column], minima: Sequence[str] = ()
) -> DataFrame:
    """Count each log's distinct frames per condition and compute ``<column>_min`` for ``minima``.

    Deduplicating first would shuffle every frame. Instead, each frame sets its bit in a bitmap per
    condition. Duplicates set the same bit and have no effect, and one row covers 64 frames.
    """
    bit_mask = "shiftleft(1L, int(frame_idx & 63))"
    bitmaps = (
        received.withColumns(dict(conditions))
        .groupBy("log_id", shiftright("frame_idx", 6))
        .agg(
            *(
                expr(f"bit_or(if({name}, {bit_mask}, 0)) AS {name}")
                for name in conditions
            ),
            *(expr(f"min({name}) AS {name}") for name in minima),
        )
    )
    return bitmaps.groupBy("log_id").agg(
        *(expr(f"sum(bit_count({name})) AS {name}") for name in conditions),
        *(expr(f"min({name}) AS {name}_min") for name in minima),
    )


def _join_distinct_frames(frames: DataFrame, logs: DataFrame) -> DataFrame:
    """Combine ``deduplicate_frames`` and ``join_logs`` without shuffling the frames twice.

    Each log row is replicated per block and co-partitioned with the frames. The frames stay in
    their bounded partitions, which also bounds downstream memory use, however few shuffle
    partitions the session has.
    """
    # A null join key would never match.
    block = coalesce(block_number(), lit(0))
    log_blocks = frames.select("log_id", block.alias("block")).distinct()
    log_blocks = log_blocks.join(logs.hint("shuffle_hash"), "log_id")
    prepared, num_partitions = _prepare_repartition(frames, FRAME_KEY)
    deduplicated = _deduplicate_by_sort(
        prepared.withColumn("block", block).repartition(num_partitions, *BLOCK_KEY)
    )
    copartitioned_logs = log_blocks.repartition(num_partitions, *BLOCK_KEY).hint(
        "shuffle_hash"
    )
    return deduplicated.join(copartitioned_logs, BLOCK_KEY).drop("block")


def _prepare_repartition(
    frames: DataFrame, dedup_keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Deduplicate skewed blocks and return the frames with their target partition count."""
    block_hash = xxhash64("log_id", block_number())
    block_sizes = frames.groupBy(block_hash.alias("block")).count()
    hash_if_skewed = when(col("count") > SKEWED_BLOCK_ROWS, col("block"))
    num_frames, skewed_hashes = block_sizes.agg(
        F.sum("count"), collect_list(hash_if_skewed)
    ).first()
    if skewed_hashes:
        deduplicated = frames.where(block_hash.isin(skewed_hashes)).dropDuplicates(
            list(dedup_keys)
        )
        frames = frames.where(~block_hash.isin(skewed_hashes)).unionByName(deduplicated)
    return frames, _task_count(frames.sparkSession, num_frames or 0)


def _deduplicate_by_sort(partitioned: DataFrame) -> DataFrame:
    """Deduplicate frames by sorting within each block.

    A sort buffers each row once, unchanged. ``dropDuplicates`` would hold it in two hash tables
    at once, each storing an extra flag per reading that is as large as the reading itself.
    """
    is_first = row_number().over(block_window()) == rank().over(block_window())
    return (
        partitioned.withColumn("is_first", is_first).where("is_first").drop("is_first")
    )


def _task_count(spark: SparkSession, frames: int) -> int:
    """Return the number of shuffle partitions for the given frame count.

    Spark streams shuffle writes up to ``bypassMergeThreshold`` partitions; above that, it buffers
    each input split in full. The count is therefore capped at the threshold and partitions grow
    instead, by up to ``_MAX_TASK_GROWTH`` times, which still uses less memory than buffering.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    target = math.ceil(frames / FRAMES_PER_TASK)
    num_partitions = (
        min(target, bypass_threshold)
        if target <= _MAX_TASK_GROWTH * bypass_threshold
        else target
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)
