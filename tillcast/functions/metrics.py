"""Forecast error metrics.

Every metric is a ratio of sums of per-row error terms. The terms are additive, so they can be pre-aggregated
at a fine grain and rolled up to any coarser one. Pooled metrics are never computed by averaging other metrics.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holiday weeks are weighted 5x; the epsilon keeps the percentage error finite at zero sales.
HOLIDAY_WEIGHT = 5.0
EPSILON = 1e-8

# Metric name -> (numerator term, denominator term).
_METRIC_RATIOS = {
    "mae": ("abs_error", "n"),
    "rmse": ("squared_error", "n"),
    "wape": ("abs_error", "abs_actual"),
    "wmae": ("weighted_error", "weight"),
    "wmape": ("weighted_relative_error", "weight"),
}
METRICS = tuple(_METRIC_RATIOS)
_ERROR_TERMS = sorted({term for ratio in _METRIC_RATIOS.values() for term in ratio})


def abs_error() -> Column:
    """Return the absolute difference between ``y_true`` and ``y_pred``."""
    return F.abs(F.col("y_true") - F.col("y_pred"))


def error_terms(
    holiday_weight: float | Column = HOLIDAY_WEIGHT, epsilon: float = EPSILON
) -> dict[str, Column]:
    """Build the per-row error terms from ``y_true``, ``y_pred`` and a boolean ``is_holiday``."""
    error, abs_actual = abs_error(), F.abs("y_true")
    weight = F.when(
        F.col("is_holiday"), F.lit(holiday_weight).cast("double")
    ).otherwise(1.0)
    return {
        "n": F.lit(1),
        "abs_error": error,
        "squared_error": error * error,
        "abs_actual": abs_actual,
        "weight": weight,
        "weighted_error": weight * error,
        "weighted_relative_error": weight * error / (abs_actual + epsilon),
    }


def sum_error_terms() -> list[Column]:
    """Return aggregates that sum each error term, keeping its column name."""
    return [F.sum(term).alias(term) for term in _ERROR_TERMS]


def metric(name: str) -> Column:
    """Aggregate per-row or pre-summed error terms into one of ``METRICS``; null if the denominator is zero."""
    numerator, denominator = _METRIC_RATIOS[name]
    ratio = F.try_divide(F.sum(numerator), F.sum(denominator))
    return F.sqrt(ratio) if name == "rmse" else ratio


def metric_aggregates(*names: str) -> list[Column]:
    """Return aggregates for the scored row count ``n``, followed by the named metrics."""
    return [F.sum("n").alias("n"), *(metric(name).alias(name) for name in names)]
