"""Convert call series into supervised examples of lagged values and a label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.numeric import count_true
from queuecast.operators.features import QUEUE_KEY, FeatureConfig
from queuecast.operators.partitions import repartition_by_size
from queuecast.operators.versions import latest_value_where
from queuecast.operators.windows import (
    row_window,
    lag_by_days,
    frame_examples,
    build_lag_columns,
    row_index,
)
from queuecast.sources.feeds import CALLS

# A forecast is due at noon on the day after its last history day.
DEADLINE_HOUR = 12


def supervised_frame(
    spark: SparkSession, data_dir: str, *, window: int = 7, offset: int = 6
) -> DataFrame:
    """Build examples from every call series: `window` lagged values, a gap of `offset` rows, and the label."""
    config = FeatureConfig(window, offset)
    examples = frame_examples(
        CALLS.load(spark, data_dir), QUEUE_KEY, "calls", window, offset
    )
    return examples.select(*CALLS.key, *config.history, config.label, "weekday")


def multi_horizon_frame(
    spark: SparkSession, data_dir: str, *, window: int = 7, horizons: int = 7
) -> DataFrame:
    """Build examples for each horizon from 1 to `horizons` rows ahead, to train direct multi-step forecasters."""
    lag_cols = build_lag_columns(QUEUE_KEY, "calls", window, horizon=0)
    target = F.struct(F.col("date").alias("target_date"), F.col("calls").alias("label"))
    targets = F.collect_list(target).over(
        row_window(QUEUE_KEY).rowsBetween(1, horizons)
    )
    origins = (
        repartition_by_size(CALLS.load(spark, data_dir), QUEUE_KEY)
        .withColumns(
            {**lag_cols, "targets": targets, "earlier_rows": row_index(QUEUE_KEY)}
        )
        .filter(F.col("earlier_rows") >= window - 1)
    )
    return origins.select("*", F.posexplode("targets").alias("step", "target")).select(
        "queue_id",
        F.col("date").alias("origin_date"),
        (F.col("step") + 1).alias("horizon"),
        "target.target_date",
        *lag_cols,
        "target.label",
    )


def point_in_time_frame(
    spark: SparkSession, data_dir: str, *, window: int = 7, offset: int = 6
) -> DataFrame:
    """Rebuild each example's history as of its forecast deadline, ignoring later corrections.

    Lags are in calendar days, and `revised` counts the history days whose final value differs from the as-of value.

    Each day is an input to `window` forecasts, due 1 to `window` days later. A single aggregation computes
    its value at each of those deadlines, which avoids an as-of join against all reports.
    """
    ages = range(window, 0, -1)
    deadlines_missed = F.datediff(
        (F.col("received_at") - F.expr(f"INTERVAL {DEADLINE_HOUR} HOURS")).cast("date"),
        "date",
    )
    daily_snapshots = (
        CALLS.reports(spark, data_dir)
        .filter(F.col("date").isNotNull())
        .withColumn("deadlines_missed", deadlines_missed)
        .groupBy(*CALLS.key)
        .agg(
            F.max_by("calls", "record_id").alias("label"),
            *(
                latest_value_where("calls", F.col("deadlines_missed") < age).alias(
                    f"known_{age}"
                )
                for age in ages
            ),
        )
    )
    lag_cols = [
        lag_by_days(QUEUE_KEY, f"known_{age}", offset + age).alias(name)
        for name, age in zip(FeatureConfig(window, offset).history, ages)
    ]
    revised_count = count_true(
        lag_by_days(
            QUEUE_KEY, ~F.col(f"known_{age}").eqNullSafe(F.col("label")), offset + age
        )
        for age in ages
    )
    return repartition_by_size(daily_snapshots, QUEUE_KEY).select(
        *CALLS.key, "label", *lag_cols, revised_count.alias("revised")
    )
