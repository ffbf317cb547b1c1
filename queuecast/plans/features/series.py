"""Calendar, lag and rolling features of whole series, before any supervised framing or join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.dates import calendar_parts, weekend_flag
from queuecast.operators.features import (
    MARKET_KEY,
    QUEUE_KEY,
    build_reservation_features,
)
from queuecast.operators.windows import (
    ROLLING_WINDOW_SIZES,
    day_range_window,
    lag_by_days,
    with_window_features,
)
from queuecast.sources.feeds import CALLS, RESERVATIONS


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add quarter, month, year and ISO week to every call day, and a weekend flag from the feed's `weekday` column."""
    call_dates = CALLS.load(spark, data_dir).select(*CALLS.key, "weekday")
    return call_dates.withColumns(
        {**calendar_parts("date"), "is_weekend": weekend_flag(F.col("weekday"))}
    )


def calls_window_features(
    spark: SparkSession, data_dir: str, *, spans: Sequence[int] = ROLLING_WINDOW_SIZES
) -> DataFrame:
    """Compute lags and the rolling mean, standard deviation, maximum and minimum of every queue's calls."""
    return with_window_features(
        CALLS.load(spark, data_dir).select(*CALLS.key, "calls"),
        QUEUE_KEY,
        "calls",
        spans,
    )


def reservation_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's covariates: holiday flags, advance bookings, and lags and rolling totals."""
    return build_reservation_features(RESERVATIONS.load(spark, data_dir))


def market_series_features(
    spark: SparkSession, data_dir: str, *, spans: Sequence[int] = ROLLING_WINDOW_SIZES
) -> DataFrame:
    """Aggregate calls into one daily series per market, and add its lags and rolling statistics.

    Calls are attributed to the market that their queue belonged to on that date.
    """
    market_totals = (
        CALLS.load(spark, data_dir)
        .filter(F.col("market_id").isNotNull())
        .groupBy("market_id", "date")
        .agg(F.count("calls").alias("queues"), F.sum("calls").alias("calls"))
    )
    return with_window_features(market_totals, MARKET_KEY, "calls", spans)


def day_based_features(
    spark: SparkSession, data_dir: str, *, spans: Sequence[int] = ROLLING_WINDOW_SIZES
) -> DataFrame:
    """Compute lags and rolling means by calendar days instead of rows, so that gaps don't shift weekdays."""
    columns = {}
    for span in spans:
        frame = day_range_window(QUEUE_KEY).rangeBetween(1 - span, 0)
        columns[f"lag_{span}"] = lag_by_days(QUEUE_KEY, "calls", span)
        columns[f"days_{span}"] = F.count("calls").over(frame)
        columns[f"mean_{span}"] = F.avg("calls").over(frame)
    return CALLS.load(spark, data_dir).select(*CALLS.key, "calls").withColumns(columns)
