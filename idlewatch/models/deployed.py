"""The deployed isolation forest, which was trained externally on the 19 numeric sensors."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from idlewatch.functions.arrays import array_of
from idlewatch.functions.grid import Grid
from idlewatch.models import matrix
from idlewatch.models.forest import Forest
from idlewatch.operators.fleet import deduplicate_frames
from idlewatch.sensors import FRAME_KEY, NUMERIC_SENSORS
from idlewatch.sources.scratch import materialize_to_scratch
from idlewatch.sources.tables import has_table, read_table

# The threshold settings used for log-level decisions and for frame-level alerts.
DECISION_MODEL = "forest_05"
ALERT_MODEL = "forest_01"
MAX_SETTINGS = 1000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Deployment:
    """The saved ``forest``, if any, and its (name, contamination, threshold) ``settings``."""

    forest: Forest | None
    settings: Sequence[tuple[str, float, float]]
    failure: str | None = None

    @classmethod
    def load_or_do_without(cls, spark: SparkSession, folder: str) -> "Deployment":
        """Load the deployment, or an empty one with ``failure`` set if corrupt or too large."""
        try:
            return cls.load(spark, folder)
        except (PySparkException, Py4JError, ValueError) as error:
            logger.error(
                "cannot load the deployed forest from %s: %.300s", folder, error
            )
            return cls(None, [], f"{error!s:.300}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Deployment":
        """Read ``forest_trees`` and ``forest_cutoffs``; either may be missing or empty."""
        forest, settings = None, []
        if has_table(spark, folder, "forest_trees"):
            forest = Forest.from_table(
                read_table(spark, folder, "forest_trees"), NUMERIC_SENSORS
            )
        if has_table(spark, folder, "forest_cutoffs"):
            settings = read_table(spark, folder, "forest_cutoffs").take(
                MAX_SETTINGS + 1
            )
        if len(settings) > MAX_SETTINGS:
            raise ValueError(f"a forest may have at most {MAX_SETTINGS} cutoffs")
        if any(None in setting for setting in settings):
            raise ValueError("a cutoff of the forest is incomplete")
        return cls(
            forest if forest and forest.trees else None, sorted(map(tuple, settings))
        )

    def grid(self, model_name: str | None = None) -> Grid:
        """Return the settings as a grid, filtered to ``model_name`` if given."""
        selected = [
            setting for setting in self.settings if model_name in (None, setting[0])
        ]
        return Grid("model string, contamination double, threshold double", selected)

    def score(self, imputed_frames: DataFrame) -> DataFrame:
        """Add ``mean_path_length`` and ``score``. Returns no rows if there is no forest."""
        if self.forest is None:
            empty_df = imputed_frames.where("false")
            return empty_df.selectExpr("*", "0D AS mean_path_length", "0D AS score")
        return self.forest.score(imputed_frames)

    def recalibrate(self, scored: DataFrame, rank_error: float) -> DataFrame:
        """For each setting, compute the fraction of ``scored`` it flags and a recalibrated cutoff.

        All settings share one mergeable quantile sketch of the scores.
        """
        quantiles = [f"{1 - contamination!r}D" for _, contamination, _ in self.settings]
        flagged_shares = [
            f"avg(int(score > {cutoff!r}D))" for _, _, cutoff in self.settings
        ]
        indexed_settings = Grid(
            "i int, model string, contamination double, old_cutoff double",
            [(index, *setting) for index, setting in enumerate(self.settings)],
        )
        score_stats = scored.selectExpr(
            "count(*) AS frames",
            f"{array_of([*flagged_shares, '0D'])} AS shares",
            f"percentile_approx(score, {array_of([*quantiles, '1D'])}, {round(1 / rank_error)})"
            " AS cutoffs",
        )
        return score_stats.select("*", indexed_settings.each()).selectExpr(
            "model",
            "contamination",
            "frames",
            "old_cutoff",
            "shares[i] AS old_flagged_share",
            "cutoffs[i] AS new_cutoff",
        )


def numeric_frames(raw_frames: DataFrame) -> DataFrame:
    """Deduplicate frames and select the forest's sensors; materialise, as imputing reads twice."""
    return materialize_to_scratch(
        deduplicate_frames(raw_frames).selectExpr(*FRAME_KEY, *NUMERIC_SENSORS)
    )


def scorable_frames(
    frames: DataFrame, among: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Impute missing readings with per-log means, keeping only logs that have every sensor."""
    means = matrix.log_means(frames, NUMERIC_SENSORS).dropna()
    if among is not None:
        means = means.join(among.hint("shuffle_hash"), "log_id", "left_semi")
    return matrix.impute_with_means(frames, means, NUMERIC_SENSORS, *keep)


def find_unscorable_logs(frames: DataFrame) -> DataFrame:
    """Return the logs that have no readings for some sensors, listed in ``missing_sensors``."""
    missing = array_of(
        f"if(count({sensor}) = 0, '{sensor}', null)" for sensor in NUMERIC_SENSORS
    )
    return (
        frames.groupBy("log_id")
        .agg(expr(f"array_compact({missing}) AS missing_sensors"))
        .where("size(missing_sensors) > 0")
    )
