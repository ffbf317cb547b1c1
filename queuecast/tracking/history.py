"""Pivot key-value run logs into one row per run.

The functions accept `runs`, `params` and `metrics` tables, either exported from an experiment tracker or
read from a single experiment in the run store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.errors import METRICS
from queuecast.functions.numeric import count_true, finite_or_null, row_sum
from queuecast.models.settings import Settings, build_candidate_table, log_key
from queuecast.operators.ranking import rank_within_groups
from queuecast.operators.splits import Folds
from queuecast.operators.tuning import VAL_AVG_METRICS, TEST_METRICS
from queuecast.operators.versions import latest_value_where
from queuecast.tracking.records import BEST_MODEL, FINISHED, fold_metric_key

SETTING_KEYS = [log_key(name) for name in Settings._fields]
# Sort trials from best to worst, breaking ties by earliest start time.
TRIAL_ORDER = ["val_avg_mse", "started_at", "run_id"]


def is_finished_trial() -> Column:
    return (F.col("status") == FINISHED) & ~F.col("run_name").eqNullSafe(BEST_MODEL)


def fold_keys(*metrics: str, folds: Folds = Folds()) -> list[str]:
    return [
        fold_metric_key(metric, fold) for metric in metrics for fold in folds.numbers
    ]


def fold_average(metric: str, folds: Folds = Folds()) -> Column:
    """Return the mean of a run's fold errors, or null if any is null.

    Errors are summed in fold order so that identical trials tie exactly.
    """
    return row_sum(F.col(key) / folds.count for key in fold_keys(metric, folds=folds))


def pivot_metrics(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot metrics to one row per run with the latest value of each key. Non-finite values become null."""
    key_col = F.col("metric_key")
    aggs = [
        finite_or_null(latest_value_where("metric_value", key_col == name)).alias(name)
        for name in keys
    ]
    return metrics_df.filter(key_col.isin(*keys)).groupBy("run_id").agg(*aggs)


def pivot_settings(params_df: DataFrame) -> DataFrame:
    """Pivot the six hyperparameters to one row per run, keeping their logged string values."""
    key_col = F.col("param_key")
    aggs = [
        F.max(F.when(key_col == log_key(name), F.col("param_value"))).alias(name)
        for name in Settings._fields
    ]
    return params_df.filter(key_col.isin(*SETTING_KEYS)).groupBy("run_id").agg(*aggs)


def with_grid_point(
    runs_df: DataFrame, grid: Sequence[Settings], how: str = "inner"
) -> DataFrame:
    """Add the `trial_id` of each run's grid point, using an exact string match on all six hyperparameters."""
    columns = [
        F.col("settings")[log_key(name)].alias(name) for name in Settings._fields
    ]
    return runs_df.join(
        build_candidate_table(runs_df.sparkSession, grid).select("trial_id", *columns),
        list(Settings._fields),
        how,
    )


def compute_trial_averages(runs_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return finished trials with `mse_folds` and `val_avg_*`. Each average is null unless all folds are finite."""
    averages = {
        name: fold_average(metric) for name, metric in zip(VAL_AVG_METRICS, METRICS)
    }
    finite_fold_count = count_true(F.col(key).isNotNull() for key in fold_keys("mse"))
    trials_df = runs_df.filter(is_finished_trial()).join(
        pivot_metrics(metrics_df, fold_keys(*METRICS)), "run_id", "left"
    )
    return trials_df.withColumns({"mse_folds": finite_fold_count, **averages})


def get_scored_trials(runs_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return finished trials that have a non-null `val_avg_mse`, with their `worst_fold_mse`."""
    scores_df = pivot_metrics(metrics_df, fold_keys("mse")).select(
        "run_id",
        fold_average("mse").alias("val_avg_mse"),
        F.greatest(*fold_keys("mse")).alias("worst_fold_mse"),
    )
    return runs_df.filter(is_finished_trial()).join(
        scores_df.filter(F.col("val_avg_mse").isNotNull()), "run_id"
    )


def select_best_trial_per_search(scored_df: DataFrame) -> DataFrame:
    """Return each search's best trial and its `scored_trials` count."""
    best_trial = F.min(F.struct(*TRIAL_ORDER, "queue_id", "worst_fold_mse"))
    searches_df = scored_df.groupBy("search_id").agg(
        F.count("*").alias("scored_trials"), best_trial.alias("winner")
    )
    return searches_df.select("search_id", "scored_trials", "winner.*")


def compare_runs(
    runs_df: DataFrame,
    params_df: DataFrame,
    metrics_df: DataFrame,
    folds: Folds = Folds(),
) -> DataFrame:
    """Return every run with its hyperparameters, validation averages, test errors and rank (`place`) in its search."""
    pivoted_df = pivot_metrics(
        metrics_df, [*fold_keys(*METRICS, folds=folds), *TEST_METRICS]
    )
    averages = (
        F.when(is_finished_trial(), fold_average(metric, folds)) for metric in METRICS
    )
    run_metrics_df = runs_df.join(pivoted_df, "run_id", "left").withColumns(
        dict(zip(VAL_AVG_METRICS, averages))
    )
    scored_df = run_metrics_df.filter(F.col("val_avg_mse").isNotNull()).select(
        "search_id", *TRIAL_ORDER
    )
    ranks_df = rank_within_groups(scored_df, ["search_id"], TRIAL_ORDER).select(
        "run_id", F.col("place").cast("int")
    )
    run_columns = [
        "run_id",
        "search_id",
        "experiment",
        "run_name",
        "status",
        *Settings._fields,
    ]
    return (
        run_metrics_df.join(pivot_settings(params_df), "run_id", "left")
        .join(ranks_df, "run_id", "left")
        .select(*run_columns, *VAL_AVG_METRICS, *TEST_METRICS, "place")
    )
