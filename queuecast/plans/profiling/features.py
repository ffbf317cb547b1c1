"""Feature distributions, and correlations of features and lagged values with call volume."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.numeric import correlation
from queuecast.operators.features import QUEUE_KEY, WEEK_AHEAD
from queuecast.operators.partitions import repartition_by_size
from queuecast.operators.splits import in_split, filter_training_dates
from queuecast.operators.stretches import join_market_buckets, find_date_index
from queuecast.operators.windows import day_range_window
from queuecast.plans.features.splits import load_feed_examples, load_queue_examples
from queuecast.sources.feeds import CALLS, RESERVATIONS
from queuecast.storage.scratch import materialize

FEATURES = WEEK_AHEAD.features
# Test values within this tolerance of the training range count as in range.
RANGE_TOLERANCE = 1e-6
# Accuracy for percentile_approx: the relative rank error is at most 1 / BIN_EDGE_ACCURACY.
BIN_EDGE_ACCURACY = 4000


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature distributions between each queue's training and test rows.

    `outside_rows` counts test values outside the training range, where tree models cannot extrapolate.
    Each queue is aggregated to one row before the features are unpivoted. The number of test rows collected
    per queue is bounded by the number of calendar dates.
    """
    values = [F.col(feature).cast("double") for feature in FEATURES]
    is_train = F.col("is_train")

    def aggregate_features(
        agg_fn: Callable[[Column], Column], condition: Column
    ) -> Column:
        return F.array(*(agg_fn(F.when(condition, value)) for value in values))

    examples = (
        load_queue_examples(spark, data_dir)
        .filter(F.col("train_rows") > 0)
        .withColumn("is_train", in_split("train"))
    )
    queue_stats = examples.groupBy("queue_id").agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        aggregate_features(F.avg, is_train).alias("train_means"),
        aggregate_features(F.min, is_train).alias("lows"),
        aggregate_features(F.max, is_train).alias("highs"),
        aggregate_features(F.avg, ~is_train).alias("test_means"),
        F.collect_list(F.when(~is_train, F.array(*values))).alias("tested"),
    )

    def build_drift_stats(feature: Column, index: Column) -> Column:
        train_min = F.get("lows", index)
        train_max = F.get("highs", index)
        bounds = train_min - RANGE_TOLERANCE, train_max + RANGE_TOLERANCE
        out_of_range = F.filter(
            "tested", lambda example: ~F.get(example, index).between(*bounds)
        )
        return F.struct(
            feature.alias("feature"),
            "train_rows",
            "test_rows",
            F.get("train_means", index).alias("train_mean"),
            train_min.alias("train_min"),
            train_max.alias("train_max"),
            F.get("test_means", index).alias("test_mean"),
            F.size(out_of_range).cast("bigint").alias("outside_rows"),
        )

    return queue_stats.select(
        "queue_id", F.inline(F.transform(F.lit(FEATURES), build_drift_stats))
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each feature and the label on each queue's training rows."""
    correlations = (
        _unpivot_features(
            load_queue_examples(spark, data_dir).filter(in_split("train")),
            "queue_id",
            "label",
        )
        .groupBy("queue_id", "index")
        .agg(
            F.count("*").alias("n"),
            correlation(F.col("value"), F.col("label")).alias("correlation"),
        )
    )
    return _with_feature_name(correlations)


def feature_bin_edges(
    spark: SparkSession, data_dir: str, *, bins: int = 256
) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature, over the training dates of all queues."""
    quantiles = [edge_no / bins for edge_no in range(1, bins)]
    feature_quantiles = (
        _unpivot_features(filter_training_dates(load_feed_examples(spark, data_dir)))
        .groupBy("index")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", quantiles, BIN_EDGE_ACCURACY).alias("edges"),
        )
    )
    edges = _with_feature_name(feature_quantiles).select(
        "feature", "n", F.posexplode("edges").alias("position", "edge")
    )
    return edges.select(
        "feature", (F.col("position") + 1).alias("edge_no"), "n", "edge"
    )


def lag_correlations(
    spark: SparkSession, data_dir: str, *, max_lag: int = 21
) -> DataFrame:
    """Compute each queue's call autocorrelation and cross-correlation with market reservations, for lag selection.

    Lags are in calendar days. Lag pairs are only exploded inside the task that aggregates their queue, so
    neither the pairs nor the per-day lookback arrays are shuffled.
    """
    calls = materialize(
        CALLS.load(spark, data_dir).select(*CALLS.key, "market_id", "calls"), "calls"
    )
    non_null_calls = calls.filter(F.col("calls").isNotNull())
    reservations = RESERVATIONS.load(spark, data_dir).select(
        *RESERVATIONS.key, "total_reservations"
    )
    pairs_by_source = {
        "calls": _build_call_lag_pairs(non_null_calls, max_lag),
        "total_reservations": _build_reservation_lag_pairs(
            non_null_calls, reservations, max_lag
        ),
    }
    correlations_by_source = (
        pairs.groupBy("queue_id", "lag_days")
        .agg(
            F.count("*").alias("n"),
            correlation(F.col("calls"), F.col("earlier_value")).alias("correlation"),
        )
        .withColumn("source_no", F.lit(source_no))
        for source_no, pairs in enumerate(pairs_by_source.values())
    )
    correlations = DataFrame.union(*correlations_by_source)
    expected_keys = (
        calls.select("queue_id")
        .distinct()
        .select(
            "queue_id",
            F.posexplode(F.lit(list(pairs_by_source))).alias("source_no", "source"),
        )
        .withColumn("lag_days", F.explode(F.sequence(F.lit(1), F.lit(max_lag))))
    )
    return expected_keys.join(
        correlations, ["queue_id", "source_no", "lag_days"], "left"
    ).select(
        "queue_id",
        "source",
        "lag_days",
        F.coalesce("n", F.lit(0)).alias("n"),
        "correlation",
    )


def _unpivot_features(examples: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per example and feature. Grouping by feature `index` is much faster than by name."""
    values = F.array(*(F.col(feature).cast("double") for feature in FEATURES))
    return examples.select(*id_cols, F.posexplode(values).alias("index", "value"))


def _with_feature_name(df: DataFrame) -> DataFrame:
    return df.withColumn("index", F.get(F.lit(FEATURES), "index")).withColumnRenamed(
        "index", "feature"
    )


def _build_call_lag_pairs(calls: DataFrame, max_lag: int) -> DataFrame:
    """Pair each day's `calls` with `earlier_value`, the queue's call count `lag_days` earlier."""
    lookback_df = repartition_by_size(calls, QUEUE_KEY).withColumn(
        "past", _collect_lookback_values(QUEUE_KEY, "calls", max_lag)
    )
    return lookback_df.select(*CALLS.key, "calls", F.inline("past")).withColumn(
        "lag_days", F.datediff("date", "earlier_date")
    )


def _build_reservation_lag_pairs(
    calls: DataFrame, reservations: DataFrame, max_lag: int
) -> DataFrame:
    """Pair each day's `calls` with `earlier_value`, the market's total reservations `lag_days` earlier."""
    lagged_value = F.get(
        "market.total_reservations",
        find_date_index(F.date_sub("date", "lag_days"), "market"),
    )
    return (
        join_market_buckets(calls, reservations, max_lag, days_back=max_lag)
        .filter(F.col("market").isNotNull())
        .select(
            "queue_id", "own", "market", F.posexplode("own.date").alias("place", "date")
        )
        .withColumn("lag_days", F.explode(F.lit(list(range(1, max_lag + 1)))))
        .select(
            "queue_id",
            "lag_days",
            F.get("own.calls", "place").alias("calls"),
            lagged_value.alias("earlier_value"),
        )
        .filter(F.col("earlier_value").isNotNull())
    )


def _collect_lookback_values(keys: list[str], value_col: str, days: int) -> Column:
    """Collect a series' non-null values and their dates over the preceding `days` calendar days."""
    entry = F.struct(
        F.col("date").alias("earlier_date"), F.col(value_col).alias("earlier_value")
    )
    return F.collect_list(F.when(F.col(value_col).isNotNull(), entry)).over(
        day_range_window(keys).rangeBetween(-days, -1)
    )
