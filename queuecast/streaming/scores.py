"""Streaming error metrics for production forecasts and in-progress hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.dates import week_start
from queuecast.functions.errors import error_metrics
from queuecast.operators.forecasts import FORECAST_KEY, current_forecasts, with_actuals
from queuecast.operators.ranking import top_rows
from queuecast.sources.feeds import CALLS, with_date
from queuecast.sources.tables import read_table
from queuecast.storage.revision import revise
from queuecast.storage.scratch import cached
from queuecast.storage.table import RowFilter
from queuecast.storage.weeks import TouchedWeeks
from queuecast.streaming.runner import Pace, StreamJob
from queuecast.tracking.history import (
    TRIAL_ORDER,
    fold_average,
    fold_keys,
    is_finished_trial,
    pivot_metrics,
)


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain MAE, MSE and MAPE per model and week as forecasts and actual calls stream in.

    Each affected week is recomputed from its rows. Subtracting retracted errors from running sums would be
    numerically unstable: the huge relative error of a zero-call day destroys the precision of the other terms.
    """
    job = StreamJob(spark, data_dir, store_dir, "forecast_errors", pace)
    scores_table = job.store.table("scores", ["model_name", "week_start"])
    forecasts_table = job.store.table("forecasts", FORECAST_KEY, by_month="date")
    calls_table = job.store.table("calls", CALLS.key, by_month="date")

    def process_batch(
        _batch_id: int, forecast_batch: DataFrame, call_batch: DataFrame
    ) -> None:
        with (
            cached(current_forecasts(forecast_batch)) as forecasts_df,
            cached(CALLS.series(with_date(call_batch))) as calls_df,
        ):
            affected_weeks = TouchedWeeks(forecasts_df, calls_df)
            with (
                revise(
                    forecasts_table, forecasts_df, affected_weeks.scope()
                ) as forecast_revision,
                revise(calls_table, calls_df, affected_weeks.scope()) as call_revision,
            ):
                scores_df = (
                    with_actuals(forecast_revision.result, call_revision.result)
                    .groupBy("model_name", week_start("date").alias("week_start"))
                    .agg(F.count("*").alias("n"), *error_metrics(actual="calls"))
                )
                scores_table.rewrite(
                    scores_df, within=affected_weeks.scope("week_start")
                )

    job.follow(["issued_forecasts", CALLS.table], process_batch)
    return scores_table.read()


def stream_best_trial(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    places: int = 3,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a leaderboard of trials for each search as fold metrics are logged.

    The streaming state holds each run's latest error for each of the four folds. All trial scores are stored,
    since a corrected metric can promote a trial that was not on the leaderboard. Each micro-batch re-ranks only
    the searches it updates.
    """
    job = StreamJob(spark, data_dir, store_dir, "best_trial", pace)
    trials = job.store.table("trials", ["search_id", "run_id"])
    leaderboard = job.store.table("board", ["search_id", "place"])
    runs_df = read_table(spark, data_dir, "search_runs").filter(is_finished_trial())

    def process_batch(updated_runs_df: DataFrame, _batch_id: int) -> None:
        with cached(
            updated_runs_df.withColumn("val_avg_mse", fold_average("mse"))
        ) as scores_df:
            # Force evaluation: state is committed only if the whole micro-batch is computed, which a join may skip.
            scores_df.count()
            updated_trials_df = scores_df.join(runs_df, "run_id").select(
                "search_id", *TRIAL_ORDER
            )
            trials.merge(updated_trials_df)
            with cached(
                updated_trials_df.select("search_id").distinct()
            ) as search_ids_df:
                update_leaderboard(search_ids_df)

    def update_leaderboard(search_ids_df: DataFrame) -> None:
        def filter_affected(df: DataFrame) -> DataFrame:
            return df.join(search_ids_df, "search_id", "left_semi")

        # In-progress searches have recent ids, so a range filter lets scans skip the files of older searches.
        range_filter = RowFilter(
            F.col("search_id").between(
                *search_ids_df.agg(F.min("search_id"), F.max("search_id")).first()
            )
        )
        scored_df = filter_affected(trials.read(range_filter)).filter(
            F.col("val_avg_mse").isNotNull()
        )
        top_trials_df = top_rows(scored_df, ["search_id"], TRIAL_ORDER, places)
        leaderboard.rewrite(
            top_trials_df.select("search_id", "place", "run_id", "val_avg_mse"),
            filter_affected,
            range_filter,
        )

    job.run(pivot_metrics(job.source("run_metrics"), fold_keys("mse")), process_batch)
    return leaderboard.read()
