"""Incrementally maintained totals, features and joins of the daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.functions.dates import week_start
from queuecast.operators.features import QUEUE_KEY
from queuecast.operators.versions import get_latest_records
from queuecast.operators.windows import (
    ROLLING_WINDOW_SIZES,
    get_last_n_rows,
    window_feature_names,
    with_window_features,
)
from queuecast.sources.feeds import CALLS, RESERVATIONS, with_date
from queuecast.storage.revision import revise
from queuecast.storage.scratch import cached
from queuecast.storage.weeks import TouchedWeeks
from queuecast.streaming.runner import Pace, StreamJob

MARKET_WEEK_KEY = ["market_id", "week_start"]


def stream_weekly_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain weekly call totals per market, retracting counts that are later corrected.

    A correction can move a day to another market, so the previous market's week is also recomputed. Each
    micro-batch is reduced using its input partition count, regardless of the session configuration, and a
    queue's weeks are summed within that queue's task.
    """
    job = StreamJob(spark, data_dir, store_dir, "weekly_totals", pace)
    calls_table = job.store.table("calls", CALLS.key, by_month="date")
    totals_table = job.store.table("totals", MARKET_WEEK_KEY)

    def process_batch(_batch_id: int, call_batch: DataFrame) -> None:
        with cached(
            CALLS.histories(call_batch, max(1, call_batch.rdd.getNumPartitions()))
        ) as calls_df:
            weeks = TouchedWeeks(calls_df)
            week_col = week_start("date").alias("week_start")
            with revise(calls_table, calls_df, weeks.scope()) as revision:
                affected_df = (
                    revision.changes.unionByName(revision.displaced)
                    .select("market_id", week_col)
                    .distinct()
                )
                totals_df = (
                    revision.result.select("market_id", week_col, "queue_id", "calls")
                    .dropna()
                    .groupBy(*MARKET_WEEK_KEY)
                    .agg(
                        F.count_distinct("queue_id").alias("queues"),
                        F.count("*").alias("queue_days"),
                        F.sum("calls").alias("calls"),
                    )
                    .join(affected_df, MARKET_WEEK_KEY, "left_semi")
                )
                totals_table.rewrite(
                    totals_df,
                    lambda df: df.join(affected_df, MARKET_WEEK_KEY, "semi"),
                    weeks.scope("week_start"),
                )

    job.follow([CALLS.table], process_batch)
    return totals_table.read()


def stream_window_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each queue's latest lag and rolling features for online scoring.

    Each queue's row stores the latest 22 days it was computed from. Days are never deleted, so late-arriving
    reports for older dates cannot affect the features.
    """
    job = StreamJob(spark, data_dir, store_dir, "window_features", pace)
    features_table = job.store.table("features", QUEUE_KEY)
    day_columns = ["date", "calls", "record_id"]

    def process_batch(_batch_id: int, call_batch: DataFrame) -> None:
        reports_df = (
            with_date(call_batch)
            .filter(F.col("date").isNotNull())
            .select("queue_id", *day_columns)
        )
        if features_table.exists():
            existing_df = features_table.read().join(
                call_batch.select("queue_id").distinct(), QUEUE_KEY, "left_semi"
            )
            reports_df = reports_df.unionByName(
                existing_df.select("queue_id", F.inline("recent_days"))
            )
        latest_df = (
            get_last_n_rows(
                get_latest_records(reports_df, CALLS.key, ["calls"]),
                QUEUE_KEY,
                max(ROLLING_WINDOW_SIZES) + 1,
            )
            .transform(with_window_features, QUEUE_KEY, "calls")
            .withColumn(
                "recent_days",
                F.collect_list(F.struct(*day_columns)).over(
                    Window.partitionBy(*QUEUE_KEY)
                ),
            )
            .filter(F.col("age") == 1)
        )
        features_table.merge(
            latest_df.select(
                *CALLS.key, "calls", *window_feature_names("calls"), "recent_days"
            )
        )

    job.follow([CALLS.table], process_batch)
    return features_table.read().drop("recent_days")


def stream_covariate_join(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join the call and reservation streams on market and date, regardless of arrival order.

    Spark's built-in stream-stream join cannot retract rows. Here, a correction on either side updates or
    deletes the joined row.
    """
    job = StreamJob(spark, data_dir, store_dir, "covariate_join", pace)
    joined_table, calls_table = (
        job.store.table(name, CALLS.key, by_month="date")
        for name in ("joined", "calls")
    )
    reservations_table = job.store.table(
        "reservations", RESERVATIONS.key, by_month="date"
    )

    def process_batch(
        _batch_id: int, call_batch: DataFrame, reservation_batch: DataFrame
    ) -> None:
        with (
            cached(CALLS.series(with_date(call_batch))) as calls_df,
            cached(
                RESERVATIONS.series(with_date(reservation_batch))
            ) as reservations_df,
        ):
            week_filter = TouchedWeeks(calls_df, reservations_df).scope()
            with (
                revise(calls_table, calls_df, week_filter) as call_revision,
                revise(
                    reservations_table, reservations_df, week_filter
                ) as reservation_revision,
            ):
                calls_to_rejoin_df = call_revision.kept.join(
                    reservation_revision.changes, RESERVATIONS.key, "left_semi"
                )
                affected_df = call_revision.changes.unionByName(calls_to_rejoin_df)
                joined_df = affected_df.join(
                    reservation_revision.result, RESERVATIONS.key
                )
                joined_table.rewrite(
                    joined_df.select(
                        *CALLS.key, "market_id", "calls", *RESERVATIONS.values
                    ),
                    lambda df: df.join(affected_df, CALLS.key, "left_semi"),
                    week_filter,
                )

    job.follow([CALLS.table, RESERVATIONS.table], process_batch)
    return joined_table.read()
