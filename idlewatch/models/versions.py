"""Weekly detector versions, each trained on an expanding window and evaluated on later logs."""

import bisect
import itertools
import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from idlewatch.functions.grid import Grid
from idlewatch.models.catalog import load_detectors, provenance_of, save_detectors
from idlewatch.models.detectors import (
    Detector,
    DetectorSpec,
    fit_algorithm,
    empty_scores,
)
from idlewatch.models.matrix import label_and_zero_fill
from idlewatch.models.training_set import TrainingSet, fingerprint
from idlewatch.operators import evaluation
from idlewatch.operators.joins import join_logs, sized_join
from idlewatch.sensors import FRAME_KEY, MODEL_FEATURES
from idlewatch.session import materialize, run_concurrently
from idlewatch.sources.scratch import materialize_to_scratch

# Roles of the versions evaluated on each week's logs, newest first.
ROLES = ("latest", "previous")

_MAX_CONCURRENT_FITS = 8
_FRAMES_PER_FILE = 250_000


@dataclass(frozen=True)
class ModelVersion:
    """A detector fitted on the ``n_samples`` training frames up to and including ``week``."""

    week: date
    n_samples: int
    detector: Detector


def with_weeks(features: DataFrame, received: DataFrame) -> DataFrame:
    """Add ``week``, the Monday of the week in which the last frame of a log was received.

    The result is stored range-partitioned by week, so filters on ``week`` can skip files.
    """
    week = expr("trunc(date(max(received_at)), 'week') AS week")
    log_weeks = materialize(received.groupBy("log_id").agg(week))
    parallelism = features.sparkSession.sparkContext.defaultParallelism
    num_files = max(features.count() // _FRAMES_PER_FILE, parallelism)
    joined = join_logs(features, log_weeks, sized_join)
    return materialize_to_scratch(
        joined.repartitionByRange(num_files, "week", *FRAME_KEY)
    )


def update_versions(
    features: DataFrame, model_dir: str, spec: DetectorSpec
) -> list[ModelVersion]:
    """Return a version per week with training logs, in order, loaded from ``<model_dir>/<week>``.

    Each version is saved with a checksum of its training frames and is fitted only if no saved
    version matches. A late-arriving or corrected log therefore retrains only the versions from its
    week onward.
    """
    spark = features.sparkSession
    train_df = features.where("is_training")
    checksum_expr = F.sum(
        xxhash64(*FRAME_KEY, fingerprint(MODEL_FEATURES)).cast("decimal(38, 0)")
    )

    def load_or_fit(week: date, n_samples: int, checksum: int) -> ModelVersion:
        path = f"{model_dir}/{week}"
        provenance = json.dumps([n_samples, checksum, asdict(spec)])
        is_current = provenance_of(spark, path, spec) == provenance
        if not (detectors := is_current and load_detectors(spark, path, [spec])):
            training_set = TrainingSet.of(train_df.where(col("week") <= week))
            save_detectors(spark, path, fit_algorithm(training_set, [spec]), provenance)
            detectors = load_detectors(spark, path, [spec])
        return ModelVersion(week, n_samples, *detectors)

    weekly_stats = train_df.groupBy("week").agg(count("*"), checksum_expr).collect()
    jobs, n_samples, checksum = [], 0, 0
    for week, num_frames, week_checksum in sorted(weekly_stats):
        n_samples, checksum = n_samples + num_frames, checksum + int(week_checksum)
        jobs.append(partial(load_or_fit, week, n_samples, checksum))
    batches = itertools.batched(jobs, _MAX_CONCURRENT_FITS)
    return [version for batch in batches for version in run_concurrently(spark, *batch)]


def compare_versions(
    features: DataFrame, versions: Sequence[ModelVersion]
) -> DataFrame:
    """Compute evaluation metrics for each week with labelled logs and each version in ``ROLES``.

    Each week uses the two latest versions from earlier weeks, so no version is evaluated on its
    own training data.
    """
    spark = features.sparkSession
    eval_df = features.where("is_evaluation")
    eval_runs = []
    weeks_by_version = defaultdict(list)
    for (week,) in eval_df.select("week").distinct().collect():
        num_earlier = bisect.bisect_left(
            versions, week, key=lambda version: version.week
        )
        for role, index in zip(ROLES, reversed(range(num_earlier))):
            model = versions[index]
            eval_runs.append(
                (week, model.week, role, model.n_samples, model.detector.threshold)
            )
            weeks_by_version[index].append(week)

    def tag_with_version(scored: DataFrame, version_week: date | None) -> DataFrame:
        projected = scored.selectExpr(
            "week AS week_start", "label", "score", "is_anomaly"
        )
        return projected.withColumn("version_week", lit(version_week).cast("date"))

    labelled = label_and_zero_fill(eval_df, MODEL_FEATURES, "week")
    scores = tag_with_version(empty_scores(labelled), None)
    for index, weeks in weeks_by_version.items():
        scored = versions[index].detector.apply(labelled.where(col("week").isin(weeks)))
        scores = scores.union(tag_with_version(scored, versions[index].week))
    scores = materialize(scores)
    join_keys = ["week_start", "version_week"]

    key_grid = Grid(
        "week_start date, version_week date", [run[:2] for run in eval_runs]
    )
    counts = evaluation.confusion(
        scores, key_grid, col("is_anomaly"), col("label") == 1
    )
    auc_df = evaluation.curve_areas(
        evaluation.curve_points(scores, join_keys), join_keys
    )
    run_grid = Grid(
        f"{key_grid.schema}, role string, n_samples bigint, threshold double", eval_runs
    )
    return (
        run_grid.table(spark)
        .join(counts, join_keys)
        .join(auc_df, join_keys)
        .select(
            *(
                "week_start",
                "role",
                "version_week",
                "n_samples",
                "positives",
                "negatives",
            ),
            *("threshold", "tp", "fp", "f1", "roc_auc"),
        )
    )
