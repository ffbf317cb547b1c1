"""Evaluation of production forecasts against actual call volumes.

Only the latest forecast for each date is evaluated, and only if it is finite and the date has a call count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.functions.dates import month_start, weekend_flag
from queuecast.functions.errors import (
    METRICS,
    absolute_error,
    error_metrics,
    mae,
    mse,
    squared_error,
)
from queuecast.functions.numeric import reproducible_mean
from queuecast.operators.forecasts import (
    FORECASTER,
    counted,
    current_forecasts,
    usable,
    with_actuals,
)
from queuecast.operators.partitions import prepare_for_skew_join
from queuecast.operators.ranking import top_rows
from queuecast.operators.windows import day_range_window
from queuecast.sources.feeds import CALLS, HOLIDAY_FLAGS, RESERVATIONS
from queuecast.sources.tables import read_table
from queuecast.storage.scratch import materialize
from queuecast.storage.store import Store

# In priority order: a day with several flags gets the first matching type.
DAY_TYPES = ("special_day", "christmas_break", "summer_break", "weekend")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def forecast_errors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute and save MAE, MSE and MAPE for every queue and model."""
    scores = (
        _read_forecasts_with_actuals(spark, data_dir)
        .groupBy(*FORECASTER)
        .agg(F.count("*").alias("n"), *error_metrics(actual="calls"))
    )
    return Store(spark, store_dir).save("forecast_scores", scores)


def market_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model on daily market totals, the level at which staffing is planned and queue errors offset."""
    totals = (
        _read_forecasts_with_actuals(spark, data_dir)
        .filter(F.col("market_id").isNotNull())
        .groupBy("market_id", "model_name", "date")
        .agg(
            F.count("*").alias("pairs"),
            F.sum("prediction").alias("prediction"),
            F.sum("calls").alias("calls"),
        )
    )
    return totals.groupBy("market_id", "model_name").agg(
        F.sum("pairs").alias("pairs"),
        F.count("*").alias("days"),
        *error_metrics(actual="calls"),
    )


def errors_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each model's errors down by holiday period, weekend and workday.

    Errors are pre-aggregated per market and day before joining the holiday flags, to avoid skew from large markets.
    """
    daily_market_errors = (
        _read_forecasts_with_actuals(spark, data_dir)
        .groupBy(
            *RESERVATIONS.key,
            "model_name",
            weekend_flag(F.col("weekday")).alias("weekend"),
        )
        .agg(
            F.count("*").alias("n"),
            *error_metrics(actual="calls"),
            F.sum(F.abs("calls")).alias("volume"),
        )
    )
    holiday_flags = RESERVATIONS.load(spark, data_dir).select(
        *RESERVATIONS.key, *HOLIDAY_FLAGS
    )
    day_type = F.coalesce(
        *(F.when(F.col(flag) == 1, flag) for flag in DAY_TYPES), F.lit("workday")
    )
    weighted_sums = {metric: F.sum(F.col(metric) * F.col("n")) for metric in METRICS}
    return (
        daily_market_errors.join(holiday_flags, RESERVATIONS.key, "left")
        .groupBy("model_name", day_type.alias("day_type"))
        .agg(
            F.sum("n").alias("n"),
            *(
                (total / F.sum("n")).alias(metric)
                for metric, total in weighted_sums.items()
            ),
            F.try_divide(weighted_sums["mae"], F.sum("volume")).alias("wape"),
        )
    )


def rolling_error_monitor(
    spark: SparkSession, data_dir: str, *, days: int = 28
) -> DataFrame:
    """Compare each model's rolling MAE over `days` days with the preceding window.

    A rising ratio indicates that the model needs retraining.
    """
    error = absolute_error("prediction", "calls")
    base_window = day_range_window(FORECASTER)
    windows = {
        "recent": base_window.rangeBetween(1 - days, 0),
        "earlier": base_window.rangeBetween(1 - 2 * days, -days),
    }
    stat_cols = [
        agg_fn(error).over(window).alias(f"{prefix}_{name}")
        for prefix, window in windows.items()
        for name, agg_fn in (("n", F.count), ("mae", F.avg))
    ]
    rolling_errors = _read_forecasts_with_actuals(spark, data_dir).select(
        *FORECASTER, F.col("date").alias("target_date"), *stat_cols
    )
    return rolling_errors.withColumn("ratio", F.try_divide("recent_mae", "earlier_mae"))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with a weekly seasonal naive baseline per queue. A `relative_mse` below 1 beats it."""
    calls = _read_calls_on_target_dates(spark, data_dir, days_before=(0, 7))
    # Shift the date on the forecast side so that both joins reuse the call series' existing partitioning.
    baseline = counted(calls).select(
        "queue_id", F.col("date").alias("week_before"), F.col("calls").alias("naive")
    )
    return (
        with_actuals(_read_current_forecasts(spark, data_dir), calls)
        .withColumn("week_before", F.date_sub("date", 7))
        .join(baseline, ["queue_id", "week_before"])
        .groupBy(*FORECASTER)
        .agg(
            F.count("*").alias("n"),
            mae("prediction", "calls").alias("mae"),
            mse("prediction", "calls").alias("mse"),
            mae("naive", "calls").alias("naive_mae"),
            mse("naive", "calls").alias("naive_mse"),
        )
        .withColumn("relative_mse", F.try_divide("mse", "naive_mse"))
    )


def champion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each queue's champion and runner-up models by MSE on the dates that all its models forecast."""
    error = squared_error("prediction", "calls").alias("error")
    errors = materialize(
        _read_forecasts_with_actuals(spark, data_dir).select(
            *FORECASTER, "date", error
        ),
        "pairs",
    )
    models_per_queue = errors.groupBy("queue_id").agg(
        F.count_distinct("model_name").alias("models")
    )
    models_per_day = errors.groupBy("queue_id", "date").agg(
        F.count("*").alias("models")
    )
    scores = (
        errors.join(
            models_per_day.join(models_per_queue, ["queue_id", "models"]),
            ["queue_id", "date"],
        )
        .groupBy(*FORECASTER, "models")
        .agg(
            F.count("*").alias("common_days"),
            reproducible_mean(F.col("error")).alias("mse"),
        )
    )
    pivot_cols = [
        F.max(F.when(F.col("place") == rank, F.col(column))).alias(alias)
        for rank, aliases in (
            (1, ("model_name", "mse")),
            (2, ("runner_up", "runner_up_mse")),
        )
        for column, alias in zip(("model_name", "mse"), aliases)
    ]
    top_models = top_rows(scores, ["queue_id"], ["mse", "model_name"], 2)
    return top_models.groupBy("queue_id", "models", "common_days").agg(*pivot_cols)


def worst_misses(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """List the forecasts with the largest absolute errors in each market for review."""
    errors = (
        _read_forecasts_with_actuals(spark, data_dir)
        .filter(F.col("market_id").isNotNull())
        .withColumn("abs_error", absolute_error("prediction", "calls"))
    )
    return top_rows(
        errors, ["market_id"], [F.desc("abs_error"), "date", *FORECASTER], count
    ).select(
        "market_id",
        "place",
        *FORECASTER,
        F.col("date").alias("target_date"),
        "calls",
        "prediction",
        "abs_error",
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, *, coverage_percent: int = 90
) -> DataFrame:
    """Compute conformal prediction intervals for forecasts after each queue's last observed date.

    The half-width is a quantile of the model's past absolute errors on the same queue. It is null until
    there are enough errors to reach the requested coverage.
    """
    calls = CALLS.load(spark, data_dir)
    forecasts = _read_current_forecasts(spark, data_dir)
    half_widths = _compute_interval_half_widths(
        with_actuals(forecasts, calls), coverage_percent
    )
    last_dates = counted(calls).groupBy("queue_id").agg(F.max("date").alias("last_day"))
    future_forecasts = (
        usable(forecasts)
        .join(prepare_for_skew_join(last_dates), "queue_id")
        .filter(F.col("date") > F.col("last_day"))
    )
    return future_forecasts.join(half_widths, FORECASTER, "left").select(
        *FORECASTER,
        F.col("date").alias("target_date"),
        "prediction",
        F.coalesce("n", F.lit(0)).alias("n"),
        "half_width",
        (F.col("prediction") - F.col("half_width")).alias("lower_bound"),
        (F.col("prediction") + F.col("half_width")).alias("upper_bound"),
    )


def interval_coverage(
    spark: SparkSession, data_dir: str, *, coverage_percent: int = 90, days: int = 28
) -> DataFrame:
    """Measure the empirical coverage of each model's prediction intervals.

    Each queue's last `days` days are evaluated against an interval calibrated on the model's earlier errors.
    """
    age_days = F.datediff(F.max("date").over(Window.partitionBy(*FORECASTER)), "date")
    forecasts = _read_forecasts_with_actuals(spark, data_dir).withColumn(
        "is_checked", age_days < days
    )
    half_widths = (
        _compute_interval_half_widths(
            forecasts.filter(~F.col("is_checked")), coverage_percent
        )
        .drop("n")
        .dropna()
    )
    n_covered = F.count_if(absolute_error("prediction", "calls") <= F.col("half_width"))
    return (
        forecasts.filter("is_checked")
        .join(half_widths, FORECASTER)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n"),
            (n_covered / F.count("*")).alias("coverage"),
            F.avg("half_width").alias("mean_half_width"),
        )
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of absolute error per model and month, using mergeable sketches."""
    quantiles = F.percentile_approx(
        absolute_error("prediction", "calls"),
        list(QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return (
        _read_forecasts_with_actuals(spark, data_dir)
        .groupBy("model_name", month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _compute_interval_half_widths(
    calibration_df: DataFrame, coverage_percent: int
) -> DataFrame:
    """Compute the sample size `n` and the conformal quantile of absolute error for each queue and model."""
    errors = F.sort_array(F.collect_list(absolute_error("prediction", "calls")))
    rank = F.ceil((F.count("*") + 1) * coverage_percent / 100).cast("int")
    return calibration_df.groupBy(*FORECASTER).agg(
        F.count("*").alias("n"), F.try_element_at(errors, rank).alias("half_width")
    )


def _read_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_forecasts(read_table(spark, data_dir, "issued_forecasts"))


def _read_calls_on_target_dates(
    spark: SparkSession, data_dir: str, days_before: Sequence[int] = (0,)
) -> DataFrame:
    """Read calls only for the forecast target dates, offset by `days_before`, to avoid shuffling older history.

    The broadcast side stays small because its size is bounded by the number of calendar dates.
    """
    target_dates = (
        read_table(spark, data_dir, "issued_forecasts").select("target_date").distinct()
    )
    dates = target_dates.select(
        F.explode(
            F.array(*(F.date_sub("target_date", days) for days in days_before))
        ).alias("date")
    )
    return CALLS.series(
        CALLS.reports(spark, data_dir).join(F.broadcast(dates), "date", "left_semi")
    )


def _read_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_actuals(
        _read_current_forecasts(spark, data_dir),
        _read_calls_on_target_dates(spark, data_dir),
    )
