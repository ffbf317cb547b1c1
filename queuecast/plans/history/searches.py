"""Results, convergence and remaining trials of tracked hyperparameter searches.

A scored trial is a finished run, other than a search's final refit, with a finite MSE on all four folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.models.settings import FULL_GRID, Settings, build_candidate_table
from queuecast.operators.partitions import prepare_for_skew_join
from queuecast.operators.ranking import rank_within_groups
from queuecast.sources.literals import create_local_df
from queuecast.sources.tables import read_table
from queuecast.storage.scratch import materialize, temporary
from queuecast.storage.store import Store
from queuecast.tracking.history import (
    SETTING_KEYS,
    TRIAL_ORDER,
    pivot_metrics,
    get_scored_trials,
    pivot_settings,
    select_best_trial_per_search,
    with_grid_point,
)
from queuecast.tracking.records import BEST_MODEL, FINISHED

# Cap on the ratio of a grid point's MSE to its search's best MSE when shortlisting. Untried points get this value.
WORST_RATIO = 2.0
LOSS_TOLERANCE = 1e-9


def best_trial(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each search's trial with the lowest mean validation MSE (earliest on ties) and its hyperparameters."""
    best_trials = materialize(
        select_best_trial_per_search(_read_scored_trials(spark, data_dir)), "winners"
    )
    unscored_searches = _read_search_ids(spark, data_dir).join(
        best_trials, "search_id", "left_anti"
    )
    Store(spark, store_dir).report("searches_without_scored_trial", unscored_searches)
    return best_trials.join(
        _read_run_settings(spark, data_dir), "run_id", "left"
    ).select(
        "search_id",
        "run_id",
        "queue_id",
        "scored_trials",
        "val_avg_mse",
        *Settings._fields,
    )


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the running minimum validation MSE of each search to show how quickly it converges."""
    trials = _read_scored_trials(spark, data_dir).select("search_id", *TRIAL_ORDER)
    steps = rank_within_groups(
        trials,
        ["search_id"],
        ["started_at", "run_id"],
        running_min={"best": F.struct(*TRIAL_ORDER)},
    )
    return steps.select(
        "run_id",
        "search_id",
        F.col("place").cast("int").alias("step"),
        "val_avg_mse",
        F.col("best.val_avg_mse").alias("best_mse"),
        F.col("best.run_id").alias("best_run_id"),
        (F.col("best.run_id") == F.col("run_id")).alias("improved"),
    )


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation error and best-trial count for each hyperparameter value across all searches.

    Errors are normalized by the best MSE of their search, which makes queues of different sizes comparable.
    """
    trials = _read_scored_trials(spark, data_dir)
    best_trials = select_best_trial_per_search(trials).filter(F.col("val_avg_mse") > 0)
    best_trials = best_trials.select(
        "search_id",
        F.col("run_id").alias("winner"),
        F.col("val_avg_mse").alias("lowest"),
    )
    params = read_table(spark, data_dir, "run_params")
    hyperparams = params.filter(
        F.col("param_key").isin(*SETTING_KEYS) & F.col("param_value").isNotNull()
    ).distinct()
    return (
        trials.join(prepare_for_skew_join(best_trials), "search_id")
        .join(hyperparams, "run_id")
        .groupBy("param_key", "param_value")
        .agg(
            F.count("*").alias("trials"),
            F.count_distinct("search_id").alias("searches"),
            F.count_if(F.col("run_id") == F.col("winner")).alias("wins"),
            F.avg(F.col("val_avg_mse") / F.col("lowest")).alias("mean_ratio"),
        )
    )


def validation_test_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's best validation error with its latest refit's holdout error to detect overfitting."""
    refits = (
        read_table(spark, data_dir, "search_runs")
        .filter((F.col("status") == FINISHED) & (F.col("run_name") == BEST_MODEL))
        .groupBy("search_id")
        .agg(F.max(F.struct("started_at", "run_id"))["run_id"].alias("run_id"))
        .join(
            pivot_metrics(read_table(spark, data_dir, "run_metrics"), ["test_mse"]),
            "run_id",
            "left",
        )
        .withColumnRenamed("run_id", "refit_run_id")
    )
    searches = select_best_trial_per_search(_read_scored_trials(spark, data_dir)).join(
        refits, "search_id", "left"
    )
    return searches.select(
        "search_id",
        F.col("run_id").alias("trial_run_id"),
        "val_avg_mse",
        "worst_fold_mse",
        "refit_run_id",
        "test_mse",
        F.try_divide("test_mse", "val_avg_mse").alias("ratio"),
    )


def search_resume(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    grid: Sequence[Settings] = FULL_GRID,
) -> DataFrame:
    """Mark every grid point of every search as 'done', 'retry' or 'new', and save the pending ones."""
    attempts = (
        read_table(spark, data_dir, "search_runs")
        .join(with_grid_point(_read_run_settings(spark, data_dir), grid), "run_id")
        .groupBy("search_id", "trial_id")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.col("status") == FINISHED).alias("finished"),
        )
    )
    state = (
        F.when(F.col("finished"), "done")
        .when(~F.col("finished"), "retry")
        .otherwise("new")
    )
    grid_points = (
        _read_search_ids(spark, data_dir)
        .withColumn("trial_id", F.explode(F.sequence(F.lit(0), F.lit(len(grid) - 1))))
        .join(materialize(attempts, "attempts"), ["search_id", "trial_id"], "left")
        .fillna(0, ["attempts"])
        .join(build_candidate_table(spark, grid), "trial_id")
        .select(
            "search_id", "trial_id", *Settings._fields, "attempts", state.alias("state")
        )
    )
    Store(spark, store_dir).save(
        "trials_to_run", grid_points.filter(F.col("state") != "done")
    )
    return grid_points


def grid_shortlist(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = 5,
    grid: Sequence[Settings] = FULL_GRID,
) -> DataFrame:
    """Greedily select grid points to minimize loss on past searches, so new queues can skip a full grid search.

    `loss` is the ratio of the shortlist's best MSE to a search's overall best MSE, averaged over all
    searches. Each iteration runs one aggregation that returns one value per grid point.
    """
    with temporary(
        _compute_score_ratios(spark, data_dir, grid), "ratios"
    ) as score_ratios:
        n_searches, loss, shortlist = score_ratios.count(), WORST_RATIO, {}
        while n_searches and len(shortlist) < min(length, len(grid)):
            gains = _compute_shortlist_gains(score_ratios, list(shortlist))
            losses = {
                trial: loss - gains.get(trial, 0) / n_searches
                for trial in range(len(grid))
                if trial not in shortlist
            }
            min_loss = min(losses.values())
            selected_trial = min(
                trial for trial in losses if losses[trial] <= min_loss + LOSS_TOLERANCE
            )
            shortlist[selected_trial] = loss = max(losses[selected_trial], 1.0)
    ranked_rows = [
        (rank, *entry) for rank, entry in enumerate(shortlist.items(), start=1)
    ]
    return create_local_df(spark, ranked_rows, "place int, trial_id int, loss double")


def _compute_score_ratios(
    spark: SparkSession, data_dir: str, grid: Sequence[Settings]
) -> DataFrame:
    """Return one `ratios` map per search, from each scored grid point to its MSE divided by the search's best MSE."""
    grid_scores = (
        _read_scored_trials(spark, data_dir)
        .filter(F.col("val_avg_mse") > 0)
        .join(with_grid_point(_read_run_settings(spark, data_dir), grid), "run_id")
        .groupBy("search_id", "trial_id")
        .agg(F.min("val_avg_mse").alias("mse"))
    )
    searches = grid_scores.groupBy("search_id").agg(
        F.map_from_entries(F.collect_list(F.struct("trial_id", "mse"))).alias("scores"),
        F.min("mse").alias("lowest"),
    )
    return searches.select(
        F.transform_values("scores", lambda _, mse: mse / F.col("lowest")).alias(
            "ratios"
        )
    )


def _compute_shortlist_gains(
    score_ratios: DataFrame, shortlist: Sequence[int]
) -> dict[int, float]:
    """Compute how much adding each grid point would reduce the shortlist's best ratio, summed over all searches."""
    best_ratio = F.array_min(
        F.array(
            F.lit(WORST_RATIO),
            *(F.try_element_at("ratios", F.lit(trial)) for trial in shortlist),
        )
    )
    grid_points = score_ratios.withColumn("so_far", best_ratio).select(
        "so_far", F.explode("ratios").alias("trial_id", "ratio")
    )
    gains = grid_points.groupBy("trial_id").agg(
        F.sum(F.greatest(F.col("so_far") - F.col("ratio"), F.lit(0.0)))
    )
    return dict(gains.collect())


def _read_search_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_runs").select("search_id").distinct()


def _read_scored_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_scored_trials(
        read_table(spark, data_dir, "search_runs"),
        read_table(spark, data_dir, "run_metrics"),
    )


def _read_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_settings(read_table(spark, data_dir, "run_params"))
