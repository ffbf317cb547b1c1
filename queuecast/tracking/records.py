"""Build the run records of a search: one per trial and one for the refitted best model.

A record is one row per run with `search_id`, `queue_id`, `trial_id`, `run_id`, `run_name` and the map columns
`params` and `metrics`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.errors import METRICS
from queuecast.operators.splits import Folds
from queuecast.operators.tuning import VAL_AVG_METRICS, TEST_METRICS, fold_average_aggs

BEST_MODEL = "best_model"
FINISHED = "FINISHED"


def fold_metric_key(metric: str, fold: int | str) -> str:
    return f"val_{metric}_fold_{fold}"


def fold_bound_key(fold: int, bound: str) -> str:
    return f"fold_{fold}_{bound}"


def fingerprint(columns: Sequence[str], *config: object) -> Column:
    """Return an aggregate hash of a search's distinct input rows and configuration.

    Search ids include this hash, so a repeated search finds its existing runs, while a search with different
    data or settings gets a new id.
    """
    return F.bit_xor(F.xxhash64(F.xxhash64(F.lit(repr(config))), *columns))


def build_search_id(prefix: str, *id_parts: Column | str) -> Column:
    """Build a search id such as `queue-17-9f3c5a0e41d2b786`. The last of `id_parts` is the fingerprint."""
    return F.format_string(prefix + "-%d" * (len(id_parts) - 1) + "-%016x", *id_parts)


def build_trial_run_id() -> Column:
    """Build a trial's run id, zero-padded so that a search's run ids sort in trial order."""
    return F.format_string("%s/%06d", "search_id", "trial_id")


def as_map(values: dict[str, Column], value_type: str) -> Column:
    entries = (
        column
        for key, value in values.items()
        for column in (F.lit(key), value.cast(value_type))
    )
    return F.create_map(*entries).cast(f"map<string,{value_type}>")


def build_trial_records(
    scores_df: DataFrame, candidates_df: DataFrame, folds: Folds
) -> DataFrame:
    """Build one record per trial with its hyperparameters, fold bounds, fold errors and their averages.

    `scores_df` holds the errors per `search_id`, `trial_id` and `fold`, with the search's `queue_id` and the
    `train_length` used to compute its fold bounds. The averages are also returned as columns.
    """
    metric_keys = [
        F.format_string(fold_metric_key(metric, "%d"), "fold") for metric in METRICS
    ]
    fold_metrics = F.map_entries(
        F.map_from_arrays(F.array(*metric_keys), F.array(*METRICS))
    )
    trials_df = scores_df.groupBy(
        "search_id", "queue_id", "train_length", "trial_id"
    ).agg(
        F.map_from_entries(F.flatten(F.collect_list(fold_metrics))).alias("by_fold"),
        *fold_average_aggs(),
    )
    bounds = {
        fold_bound_key(fold, name): position
        for fold in folds.numbers
        for name, position in folds.bounds(F.col("train_length"), fold)
        ._asdict()
        .items()
    }
    return trials_df.join(candidates_df, "trial_id").select(
        "search_id",
        "queue_id",
        "trial_id",
        build_trial_run_id().alias("run_id"),
        F.format_string("trial_%d", "trial_id").alias("run_name"),
        F.map_concat("settings", as_map(bounds, "string")).alias("params"),
        F.map_concat("by_fold", _build_metrics_map(VAL_AVG_METRICS)).alias("metrics"),
        *VAL_AVG_METRICS,
    )


def build_holdout_records(scores_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Build each search's `best_model` record from its best `trial_id` and any `test_*` errors of the refitted model."""
    return scores_df.join(candidates_df, "trial_id").select(
        "search_id",
        "queue_id",
        "trial_id",
        F.concat_ws("/", "search_id", F.lit(BEST_MODEL)).alias("run_id"),
        F.lit(BEST_MODEL).alias("run_name"),
        F.transform_keys(
            "settings", lambda key, _: F.concat(F.lit("best_"), key)
        ).alias("params"),
        F.map_filter(
            _build_metrics_map(TEST_METRICS), lambda _, value: value.isNotNull()
        ).alias("metrics"),
    )


def _build_metrics_map(metric_names: Sequence[str]) -> Column:
    return as_map({name: F.col(name) for name in metric_names}, "double")
