"""Calibrate anomaly scores to fault probabilities with exact isotonic regression.

Uses the pool adjacent violators algorithm (PAVA): adjacent scores whose fault rates are out of
order are pooled. The result does not depend on the pooling order, so each sorted slice of scores is
pooled independently, then groups of slices, and so on. Counts remain integers throughout, and the
intermediate results are little larger than the final step function.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, sequence, shiftright, xxhash64

from idlewatch.operators.joins import sized_join
from idlewatch.operators.ranking import range_partition
from idlewatch.sensors import FRAME_KEY
from idlewatch.session import materialize, shuffle_partition_count
from idlewatch.sources.sinks import dataset_path, write_table

# Merge fan-in: each round combines the pools of 2**FAN_BITS slices in one task.
FAN_BITS = 6

_DATASET = "calibration"
_POOL_SCHEMA = "slice bigint, score double, positives bigint, frames bigint, since double, until double"
# The range from 0 to 1 is split into this many bins, so scores can be looked up with an equi-join.
_NUM_SCORE_BINS = 4096


@dataclass(frozen=True)
class Calibration:
    """A step function: ``steps`` maps scores in [``since``, ``until``) to a ``probability``.

    The probability is the fraction of ``positives`` among the labelled ``frames`` in that range.
    The first and last steps are unbounded. Without any labels there are no steps.
    """

    steps: DataFrame

    @classmethod
    def fit(cls, scored: DataFrame) -> Self:
        """Fit an isotonic regression of ``label`` on ``score``, ignoring unlabelled rows."""
        count_aggs = F.sum("label").alias("positives"), count("*").alias("frames")
        counts_by_score = (
            scored.where("label IS NOT NULL").groupBy("score").agg(*count_aggs)
        )
        pools = range_partition(counts_by_score, [], ["score"])
        last_slice = pools.agg(F.max("slice")).first()[0] or 0
        for _ in range(1 + math.ceil(last_slice.bit_length() / FAN_BITS)):
            by_slice = pools.repartition(
                shuffle_partition_count(scored.sparkSession), "slice"
            )
            pooled = by_slice.sortWithinPartitions("slice", "score").mapInArrow(
                _pool_slices, _POOL_SCHEMA
            )
            pools = pooled.withColumn("slice", shiftright("slice", FAN_BITS))
        probability = expr("positives / frames AS probability")
        return cls(
            materialize(
                pools.select("since", "until", "positives", "frames", probability)
            )
        )

    def save(self, folder: str) -> None:
        """Save the calibration to ``folder``, overwriting any existing one."""
        write_table(self.steps, folder, _DATASET)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the calibration last saved in ``folder``."""
        return cls(spark.read.parquet(dataset_path(spark, folder, _DATASET)))

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add ``probability`` to frames with a ``score``; it is null if there are no steps."""
        covered_bins = explode(sequence(_score_bin("since"), _score_bin("until")))
        bin_steps = (
            self.steps.withColumn("cell", covered_bins)
            .groupBy("cell")
            .agg(expr("sort_array(collect_list(struct(until, probability))) AS steps"))
        )
        binned = scored.withColumn("cell", _score_bin("score"))
        joined = sized_join(
            binned, materialize(bin_steps), ["cell"], xxhash64(*FRAME_KEY), "left"
        )
        probability = expr(
            "get(filter(steps, step -> score < step.until), 0).probability"
        )
        return joined.withColumn("probability", probability).drop("cell", "steps")


def pool_adjacent_violators(
    points: Iterable[tuple[float, int, int]],
) -> list[tuple[float, int, int]]:
    """Pool score-sorted (score, positives, frames) rows until positive rates strictly increase."""
    pools = []
    for score, positives, frames in points:
        while pools and pools[-1][1] * frames >= positives * pools[-1][2]:
            score, prev_positives, prev_frames = pools.pop()
            positives = positives + prev_positives
            frames = frames + prev_frames
        pools.append((score, positives, frames))
    return pools


def _pool_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    col_names = ["slice", "score", "positives", "frames"]
    rows = (
        row
        for batch in batches
        for row in zip(*batch.select(col_names).to_pydict().values())
    )
    for slice_id, slice_rows in itertools.groupby(rows, itemgetter(0)):
        scores, positives, frames = zip(
            *pool_adjacent_violators(row[1:] for row in slice_rows)
        )
        columns = dict(
            zip(col_names, ([slice_id] * len(scores), scores, positives, frames))
        )
        bounds = {"since": [-math.inf, *scores[1:]], "until": [*scores[1:], math.inf]}
        yield pa.record_batch(columns | bounds)


def _score_bin(score_col: str) -> Column:
    return expr(f"floor(least(greatest({score_col}, 0), 1) * {_NUM_SCORE_BINS})")
