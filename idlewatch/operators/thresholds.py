"""Baseline statistics and parameter sweeps for tuning the fault rule's thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, stack, when

from idlewatch import limits
from idlewatch.functions import signs
from idlewatch.functions.arrays import array_of
from idlewatch.functions.grid import Grid
from idlewatch.operators import quality
from idlewatch.operators.evaluation import confusion_by_setting
from idlewatch.operators.fleet import Fleet
from idlewatch.operators.joins import join_logs
from idlewatch.operators.percentiles import describe
from idlewatch.sensors import FRAME_KEY
from idlewatch.session import materialize

RICH_PERCENTS = (3, 5, 8, 10, 12, 15)
VOLTAGE_LIMITS = (11.5, 12.0, 12.2)

# The statistics that the baseline study reports for each measure.
STUDY_STATISTICS = {
    "logs": ("count",),
    "rich_share": ("mean", "std", "p95", "p99", "max"),
    "voltage_min": ("mean", "std", "p5", "p10", "min"),
    "voltage_mean": ("mean", "std"),
    "stft": ("mean", "std", "p5", "p10"),
    "lambda": ("mean", "std", "p90", "p95"),
}
_STUDY_QUANTILES = {"p5": 0.05, "p10": 0.10, "p90": 0.90, "p95": 0.95, "p99": 0.99}


def baseline_study(fleet: Fleet) -> DataFrame:
    """Compute healthy-vehicle statistics as rows of ``measure``, ``statistic`` and ``value``.

    Rich ratio and voltage statistics weight each training log equally; fuel trim and probe voltage
    are pooled over those logs' frames. Statistics that cannot be computed default to 0.
    """
    baseline = materialize(quality.baseline_metrics(fleet))
    log_values = baseline.withColumn("logs", lit(1.0)).unpivot(
        [], ["logs", "rich_share", "voltage_min", "voltage_mean"], "measure", "value"
    )
    readings = fleet.frames.selectExpr(
        *FRAME_KEY, "stft_b1 AS stft", "lambda_b1s1 AS lambda"
    )
    frame_values = join_logs(readings, baseline.select("log_id")).unpivot(
        [], ["stft", "lambda"], "measure", "value"
    )
    stats = (
        describe(log_values.unionByName(frame_values), ["measure"], _STUDY_QUANTILES)
        .withColumnsRenamed(
            {"readings": "count", "min_value": "min", "max_value": "max"}
        )
        .unpivot("measure", None, "statistic", "value")
    )
    report_grid = Grid(
        "measure string, statistic string",
        [
            (measure, statistic)
            for measure, names in STUDY_STATISTICS.items()
            for statistic in names
        ],
    )
    return (
        report_grid.table(baseline.sparkSession)
        .join(stats, report_grid.columns, "left")
        .fillna(0.0)
    )


def study_document(baseline_stats: DataFrame) -> DataFrame:
    """Pivot the baseline statistics into a single row with one struct per measure."""

    def build_statistic_sql(measure: str, statistic: str) -> str:
        predicate = f"measure = '{measure}' AND statistic = '{statistic}'"
        return f"max(value) FILTER (WHERE {predicate}) AS {statistic}"

    return baseline_stats.selectExpr(
        *(
            f"struct({', '.join(build_statistic_sql(measure, name) for name in names)}) AS {measure}"
            for measure, names in STUDY_STATISTICS.items()
        )
    )


def recommend_thresholds(baseline_stats: DataFrame) -> DataFrame:
    """Recommend thresholds from the tails of the healthy baseline and assess the current ones."""
    rich_threshold = expr("rich_share.p95 + 2 * rich_share.std")
    voltage_threshold = col("voltage_min.p5")
    rich_verdict = when(
        rich_threshold <= limits.RICH_RATIO_THRESHOLD, "JUSTIFIED"
    ).otherwise("CONSERVATIVE")
    voltage_verdict = when(
        voltage_threshold >= limits.LOW_VOLTS, "JUSTIFIED"
    ).otherwise("TOO STRICT")
    recommendations = [
        ("rich_share", rich_threshold, limits.RICH_RATIO_THRESHOLD, rich_verdict),
        ("voltage_min", voltage_threshold, limits.LOW_VOLTS, voltage_verdict),
        ("stft", col("stft.p5"), limits.LOW_TRIM_PCT, None),
        ("lambda", col("lambda.p90"), limits.RICH_PROBE_VOLTS, None),
    ]
    rows = stack(
        lit(len(recommendations)),
        *(lit(value) for row in recommendations for value in row),
    )
    return study_document(baseline_stats).select(
        rows.alias("measure", "recommended", "current_threshold", "verdict")
    )


def sweep_rich_threshold(
    assessed_logs: DataFrame, percents: Sequence[int] = RICH_PERCENTS
) -> DataFrame:
    """Evaluate how well each rich ratio threshold separates induced faults from reference logs.

    ``is_best`` marks the highest F1 score, with ties broken by the lowest threshold. If every F1
    score is 0, it marks the current threshold.
    """
    scores = confusion_by_setting(
        assessed_logs.where(quality.is_evaluation_log()),
        Grid.of("threshold_pct int", percents),
        flagged=_meets_rich_threshold() & signs.is_low_voltage("voltage_min"),
        positive=quality.is_fault_log(),
    ).select("threshold_pct", "tp", "fp", "fn", "tn", "precision", "recall", "f1")
    current_pct = round(100 * limits.RICH_RATIO_THRESHOLD)
    ranking_key = f"(f1, f1 = 0 AND threshold_pct = {current_pct}, -threshold_pct)"
    return (
        scores.selectExpr(
            "collect_list(struct(*)) AS rows",
            f"max_by(threshold_pct, {ranking_key}) best",
        )
        .selectExpr("inline(rows)", "best")
        .selectExpr(*scores.columns, "threshold_pct = best AS is_best")
    )


def decision_grid(
    fleet: Fleet,
    percents: Sequence[int] = RICH_PERCENTS,
    voltage_limits: Sequence[float] = VOLTAGE_LIMITS,
) -> DataFrame:
    """Evaluate the rule for every threshold pair on each scorable log with a voltage sensor."""
    limits_by_col = {
        f"low_{index}": float(limit) for index, limit in enumerate(voltage_limits)
    }
    low_voltage_ratios = array_of(
        f"struct({limit!r}D AS voltage_limit, {name} / frames AS low_voltage_ratio)"
        for name, limit in limits_by_col.items()
    )
    is_fault = _meets_rich_threshold() & signs.null_as_false(
        "voltage_min <= voltage_limit"
    )
    return (
        quality.assess_quality(
            fleet,
            **{name: col("voltage") <= limit for name, limit in limits_by_col.items()},
        )
        .where(quality.is_scorable() & signs.has_sensors("voltage"))
        .selectExpr("*", f"inline({low_voltage_ratios})")
        .select("*", Grid.of("threshold_pct int", percents).each())
        .select(
            "log_id",
            "threshold_pct",
            "voltage_limit",
            expr("rich_idle_count / frames AS rich_ratio"),
            "voltage_min",
            "low_voltage_ratio",
            is_fault.alias("fault_detected"),
        )
    )


def _meets_rich_threshold() -> Column:
    return expr("100 * rich_idle_count >= threshold_pct * frames")
