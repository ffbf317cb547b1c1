"""Feed coverage across dates, queues and markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.functions.dates import month_start
from queuecast.sources.feeds import CALLS, RESERVATIONS

# 2^14 registers per sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14


def covariate_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched and unmatched data on each side of the calls-to-reservations join, per market and month.

    Calls are pre-aggregated per market and day to avoid join skew from large markets.
    """
    month = month_start("date").alias("month_start")
    calls = CALLS.load(spark, data_dir).filter(F.col("market_id").isNotNull())
    queue_counts = calls.groupBy("market_id", month).agg(
        F.count_distinct("queue_id").alias("queues")
    )
    daily_calls = calls.groupBy(*RESERVATIONS.key).agg(
        F.count("*").alias("rows"), F.sum("calls").alias("calls")
    )
    reservation_keys = RESERVATIONS.load(spark, data_dir).select(
        *RESERVATIONS.key, F.lit(True).alias("reserved")
    )

    has_reservations = F.col("reserved").isNotNull()
    coverage = (
        daily_calls.join(reservation_keys, RESERVATIONS.key, "full")
        .groupBy("market_id", month)
        .agg(
            F.sum("rows").alias("call_rows"),
            F.count("reserved").alias("reservation_rows"),
            F.sum(F.when(has_reservations, F.col("rows"))).alias("matched_rows"),
            F.count_if(F.col("rows").isNull()).alias("unused_reservation_rows"),
            F.sum(F.when(~has_reservations, F.col("calls"))).alias("lost_calls"),
        )
    )
    return queue_counts.join(coverage, ["market_id", "month_start"], "right").fillna(0)


def feed_coverage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of queues, markets and queue-days in the raw call feed.

    HyperLogLog sketches are built in a single pass, so only a few kilobytes per month and task are shuffled.
    `queues_so_far` is cumulative: it merges each month's sketch with those of all earlier months.
    """
    sketch_cols = {
        "queues": "queue_id",
        "markets": "market_id",
        "queue_days": F.xxhash64(*CALLS.key),
    }
    monthly_sketches = (
        CALLS.reports(spark, data_dir)
        .filter(F.col("date").isNotNull())
        .groupBy(month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(column, SKETCH_PRECISION).alias(f"{name}_sketch")
                for name, column in sketch_cols.items()
            ),
        )
    )
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sketches.select(
        "month_start",
        "n_rows",
        *(F.hll_sketch_estimate(f"{name}_sketch").alias(name) for name in sketch_cols),
        F.hll_sketch_estimate(
            F.hll_union_agg("queues_sketch").over(cumulative_window)
        ).alias("queues_so_far"),
    )
