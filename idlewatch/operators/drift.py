"""Weekly distribution drift of sensor readings relative to a baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from idlewatch.functions.arrays import array_of
from idlewatch.operators.joins import broadcast_if_small
from idlewatch.operators.ranking import running_totals
from idlewatch.sensors import NUMERIC_SENSORS


def baseline_bins(frames: DataFrame, num_bins: int) -> DataFrame:
    """Compute exact, distinct quantile bin ``edges`` for each sensor.

    An edge is the smallest reading whose cumulative proportion reaches its quantile. ``baseline``
    holds the cumulative count at each edge, followed by the total count.
    """
    counts = (
        _unpivot_readings(frames)
        .groupBy("sensor", "value")
        .agg(count("*").alias("copies"))
    )
    ranked = running_totals(counts, ["sensor"], ["value"], rank=col("copies"))
    quantile_idx = f"least({num_bins} * rank DIV rank_total, {num_bins - 1})"
    return (
        ranked.where(f"{quantile_idx} > {num_bins} * (rank - copies) DIV rank_total")
        .groupBy("sensor")
        .agg(
            expr("sort_array(collect_list(value)) AS edges"),
            expr(
                "array_append(sort_array(collect_list(rank)), max(rank_total)) AS baseline"
            ),
        )
    )


def weekly_drift(
    frames: DataFrame, baseline: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index and KL divergence per sensor and ``received_at`` week.

    Both compare proportions over the baseline's bins, which include their upper edge. A pseudocount
    of 0.5 is added to every bin to keep the metrics finite when a bin is empty.
    """
    if num_bins < 2:
        raise ValueError("the baseline must be cut into at least two parts")
    cumulative_counts = array_of(
        f"count_if(value <= get(edges, {i}))" for i in range(num_bins - 1)
    )
    weekly_frames = frames.withColumn(
        "week_start", expr("trunc(date(received_at), 'week')")
    )

    def to_proportions(counts: str) -> str:
        total = f"element_at({counts}, -1) + 0.5D * size({counts})"
        bin_count = f"up_to - coalesce(get({counts}, bin - 1), 0)"
        return f"transform({counts}, (up_to, bin) -> ({bin_count} + 0.5D) / ({total}))"

    def sum_over_bins(term: str) -> str:
        terms = f"zip_with({to_proportions('week')}, {to_proportions('baseline')}, (a, b) -> {term})"
        return f"reduce({terms}, 0D, (total, term) -> total + term)"

    return (
        _unpivot_readings(weekly_frames, "week_start")
        .join(broadcast_if_small(baseline_bins(baseline, num_bins)), "sensor")
        .groupBy("week_start", "sensor", "baseline")
        .agg(expr(f"{cumulative_counts} AS week"), count("*").alias("readings"))
        .withColumn(
            "week", expr("array_append(slice(week, 1, size(baseline) - 1), readings)")
        )
        .selectExpr(
            "week_start",
            "sensor",
            "readings",
            "element_at(baseline, -1) AS baseline_readings",
            f"{sum_over_bins('(a - b) * ln(a / b)')} AS psi",
            f"{sum_over_bins('a * ln(a / b)')} AS kl_divergence",
        )
    )


def _unpivot_readings(frames: DataFrame, *id_columns: str) -> DataFrame:
    readings = frames.unpivot(
        list(id_columns), list(NUMERIC_SENSORS), "sensor", "value"
    )
    return readings.where("value IS NOT NULL")
