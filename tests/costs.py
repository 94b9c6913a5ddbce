"""Collect Spark shuffle, input and memory metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Totals over all stages; ``memory_bytes`` is the highest per-stage peak execution memory."""

    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    read_rows: int = 0
    memory_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield stage metrics that are populated when the ``with`` block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = StageMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark evicts skipped stages from its status store first, so they may be missing.
    for stage_id in (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.read_rows += stage.inputRecords()
        metrics.memory_bytes = max(metrics.memory_bytes, stage.peakExecutionMemory())
