"""Confusion matrix counts and the classification metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count_if, expr, lit, rint, try_divide

_METRIC_FRACTIONS = {
    "accuracy": ("tp + tn", "tp + fp + tn + fn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
    "false_alarm_rate": ("fp", "fp + tn"),
}


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def fast_round(value: Column, decimals: int) -> Column:
    """Round in floating point, which is many times faster than Spark's decimal ``round``."""
    scale = float(10**decimals)
    return rint(value * scale) / scale


def confusion_counts(predicted: Column, actual: Column) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``tn`` and ``fn``."""
    return [
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & ~actual).alias("tn"),
        count_if(~predicted & actual).alias("fn"),
    ]


def confusion_metrics(*names: str) -> list[Column]:
    """Compute the named metrics from the ``confusion_counts`` columns; undefined metrics are 0."""
    return [share(*map(expr, _METRIC_FRACTIONS[name])).alias(name) for name in names]
