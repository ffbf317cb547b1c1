"""Baseline forecasters based on historical means and seasonal profiles."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.errors import error_metrics
from queuecast.functions.numeric import row_sum
from queuecast.models.trees import compute_leaf_values
from queuecast.operators.features import QUEUE_KEY
from queuecast.operators.splits import in_split
from queuecast.operators.windows import (
    ROLLING_WINDOW_SIZES,
    row_window,
    get_last_n_rows,
)
from queuecast.plans.features.splits import load_queue_examples
from queuecast.sources.feeds import CALLS

CALENDAR_GROUPS = ("weekday", "month", "special_day")


def window_offset_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Sequence[int] = ROLLING_WINDOW_SIZES,
    offsets: Sequence[int] = (0, 6, 13),
) -> DataFrame:
    """Compute moving-average forecast errors per queue for each window length and prediction offset.

    Only rows that every combination can forecast are scored, so that the errors are comparable.
    """
    window_spec = row_window(QUEUE_KEY)
    lookback_rows = max(windows) + max(offsets)
    forecasts = [
        F.struct(
            F.lit(window).alias("window_len"),
            F.lit(offset).alias("prediction_offset"),
            F.lag(f"mean_{window}", offset + 1).over(window_spec).alias("prediction"),
        )
        for window, offset in itertools.product(windows, offsets)
    ]
    rolling_means = {
        f"mean_{window}": F.avg("calls").over(window_spec.rowsBetween(1 - window, 0))
        for window in windows
    }
    return (
        CALLS.load(spark, data_dir)
        .withColumns(
            {
                **rolling_means,
                "counted": F.count("calls").over(
                    window_spec.rowsBetween(-lookback_rows, 0)
                ),
            }
        )
        .withColumn("forecasts", F.array(*forecasts))
        .filter(F.col("counted") == lookback_rows + 1)
        .select("queue_id", "calls", F.inline("forecasts"))
        .groupBy("queue_id", "window_len", "prediction_offset")
        .agg(F.count("*").alias("n"), *error_metrics(actual="calls"))
    )


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = 56,
    lags: Sequence[int] = ROLLING_WINDOW_SIZES,
) -> DataFrame:
    """Forecast `steps` days past each queue's last report, predicting each day as the mean of its values at `lags`.

    Forecasts are fed back in as history. A queue needs non-null `calls` in each of its last `max(lags)` rows.
    """

    def append_forecast(history: Column, _step: Column) -> Column:
        return F.array_append(
            history, row_sum(F.element_at(history, -lag) for lag in lags) / len(lags)
        )

    max_lag = max(lags)
    queue_histories = (
        get_last_n_rows(CALLS.load(spark, data_dir), QUEUE_KEY, max_lag)
        .groupBy("queue_id")
        .agg(
            F.max("date").alias("last_date"),
            F.count("calls").alias("counted"),
            F.sort_array(F.collect_list(F.struct("date", "calls")))["calls"]
            .cast("array<double>")
            .alias("history"),
        )
        .filter(F.col("counted") == max_lag)
    )
    forecasts = F.slice(
        F.aggregate(F.sequence(F.lit(1), F.lit(steps)), "history", append_forecast),
        max_lag + 1,
        steps,
    )
    step = F.col("position") + 1
    return queue_histories.select(
        "queue_id", "last_date", F.posexplode(forecasts).alias("position", "prediction")
    ).select(
        "queue_id",
        step.alias("step"),
        F.date_add("last_date", step).alias("date"),
        "prediction",
    )


def calendar_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = 100,
    learning_rate: float = 0.05,
    reg_lambda: float = 100,
    reg_alpha: float = 75,
) -> DataFrame:
    """Fit a seasonal profile per queue with regularized boosting over calendar groups, and forecast its holdout.

    Boosting steps cycle through grouping by weekday, month and special day. All steps for a queue run in the task
    that already holds its rows; one Spark job per step would scan the full dataset a hundred times.
    """

    def fit_predict(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        label = table["label"].to_numpy()
        is_train = table["is_train"].to_numpy()
        groupings = [
            np.unique(table[name].to_numpy(), return_inverse=True)[1]
            for name in CALENDAR_GROUPS
        ]
        prediction = np.full(len(table), label[is_train].mean())
        for group_ids in itertools.islice(itertools.cycle(groupings), steps):
            group_totals = np.bincount(
                group_ids, (label - prediction) * is_train
            ), np.bincount(group_ids, is_train)
            prediction += compute_leaf_values(
                *group_totals, learning_rate, reg_lambda, reg_alpha
            )[group_ids]
        return (
            table.select(["queue_id", "date", "label"])
            .append_column("prediction", [prediction])
            .filter(~is_train)
        )

    return (
        load_queue_examples(spark, data_dir)
        .filter(F.col("train_rows") > 0)
        .select(
            "queue_id",
            "date",
            "label",
            in_split("train").alias("is_train"),
            *CALENDAR_GROUPS,
        )
        .groupBy("queue_id")
        .applyInArrow(
            fit_predict, "queue_id bigint, date date, label bigint, prediction double"
        )
    )
