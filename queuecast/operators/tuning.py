"""Model-agnostic scoring and selection of tuning trials from validation forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.errors import METRICS, error_metrics
from queuecast.functions.numeric import is_finite, reproducible_mean
from queuecast.operators.ranking import top_rows

VAL_AVG_METRICS = [f"val_avg_{metric}" for metric in METRICS]
TEST_METRICS = [f"test_{metric}" for metric in METRICS]


def compute_trial_errors(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `mae`, `mse` and `mape` per key and `trial_id` from `label` and a `predictions` array indexed by trial."""
    trial_predictions = forecasts.select(
        *keys, "label", F.posexplode("predictions").alias("trial_id", "prediction")
    )
    return trial_predictions.groupBy(*keys, "trial_id").agg(*error_metrics())


def fold_average_aggs() -> list[Column]:
    """Return the `val_avg_*` aggregates: the unweighted mean of each error metric across a trial's folds."""
    return [
        reproducible_mean(F.col(metric)).alias(name)
        for metric, name in zip(METRICS, VAL_AVG_METRICS)
    ]


def select_best_trials(
    trials: DataFrame,
    keys: Sequence[str],
    tie_break_cols: Sequence[str] = ("trial_id",),
) -> DataFrame:
    """Select the trial with the lowest `val_avg_mse` per key, excluding null, NaN and infinite scores."""
    valid_trials = trials.filter(is_finite(F.col("val_avg_mse")))
    return top_rows(valid_trials, keys, ["val_avg_mse", *tie_break_cols], 1).drop(
        "place"
    )
