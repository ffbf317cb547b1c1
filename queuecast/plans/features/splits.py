"""Chronological training sets, holdouts and cross-validation folds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.dates import date_literal
from queuecast.operators.features import (
    LEAK_FREE,
    QUEUE_KEY,
    WEEK_AHEAD,
    FeatureConfig,
    filter_complete_examples,
    is_complete,
)
from queuecast.operators.splits import (
    TRAIN_FRACTION,
    Calendar,
    Folds,
    in_split,
    with_folds,
    with_holdout,
)
from queuecast.plans.features.tables import load_feed_features
from queuecast.sources.feeds import CALLS
from queuecast.sources.literals import create_empty_df
from queuecast.sources.tables import read_table
from queuecast.storage.scratch import materialize
from queuecast.storage.store import Store

log = logging.getLogger(__name__)

# Week-ahead folds: the days between a forecast's origin and its target are excluded from training.
GAPPED_FOLDS = Folds(gap=LEAK_FREE.gap)
POOLED_FOLD_SCHEMA = (
    "fold int, train_start bigint, train_end bigint, val_start bigint, val_end bigint, train_end_date date, "
    "val_start_date date, val_end_date date, train_rows bigint, val_rows bigint, new_queues bigint"
)


def load_feed_examples(
    spark: SparkSession, data_dir: str, config: FeatureConfig = WEEK_AHEAD
) -> DataFrame:
    """Lazily load the complete, labelled examples from the feeds."""
    return filter_complete_examples(load_feed_features(spark, data_dir, config), config)


def load_queue_examples(
    spark: SparkSession, data_dir: str, config: FeatureConfig = WEEK_AHEAD
) -> DataFrame:
    """Lazily load the complete, labelled examples with a per-queue train/test split."""
    return with_holdout(
        load_feed_examples(spark, data_dir, config), QUEUE_KEY, gap=config.gap
    )


def report_short_queues(
    store: Store, data_dir: str, examples: DataFrame, folds: Folds
) -> None:
    """Report the feed's queues that have too few training rows for the folds, including those with none."""
    train_sizes = examples.groupBy("queue_id").agg(
        F.max("train_rows").alias("train_rows")
    )
    queue_ids = (
        read_table(store.spark, data_dir, CALLS.table).select("queue_id").distinct()
    )
    queues = queue_ids.join(train_sizes, QUEUE_KEY, "left").fillna(0)
    store.report(
        "queues_too_short_for_folds", queues.filter(~folds.fit_in(F.col("train_rows")))
    )


def train_test_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    window: int = 7,
    offset: int = 6,
) -> DataFrame:
    """Store each queue's complete examples, the earliest 80% as its training set and the rest as its test set."""
    config = FeatureConfig(window, offset)
    store = Store(spark, store_dir)
    examples = load_queue_examples(spark, data_dir, config).select(
        *CALLS.key, "pos", "split", "label", *config.features
    )
    stored = store.save("examples", examples, partition_by="split")
    train_shape = stored.filter(in_split("train")).agg(
        F.count("*").alias("train_rows"),
        F.lit(len(config.features)).alias("n_features"),
    )
    log.info(
        "the training set has %d rows and %d features",
        *store.save("reports/training_set", train_shape).first(),
    )
    return stored


def expanding_folds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    folds: Folds = Folds(),
) -> DataFrame:
    """Assign each queue's training rows to expanding-window cross-validation folds, as 'train' or 'val'."""
    columns = [*CALLS.key, "pos", "split", "train_rows", "label"]
    examples = materialize(
        load_queue_examples(spark, data_dir).select(*columns), "positions"
    )
    report_short_queues(Store(spark, store_dir), data_dir, examples, folds)
    return with_folds(examples, folds).select(
        "queue_id", "fold", "date", "pos", "role", "label"
    )


def fold_bounds(
    spark: SparkSession, data_dir: str, *, folds: Folds = Folds()
) -> DataFrame:
    """Return each queue's fold boundaries, both as row positions (as logged by runs) and as dates."""
    bounds = [
        agg_func(F.when(F.col("role") == role, F.col(column))).alias(
            f"{role}_{bound}{suffix}"
        )
        for column, suffix in (("pos", ""), ("date", "_date"))
        for role in ("train", "val")
        for bound, agg_func in (("start", F.min), ("end", F.max))
    ]
    return (
        with_folds(load_queue_examples(spark, data_dir), folds)
        .groupBy("queue_id", "fold")
        .agg(*bounds)
    )


def split_summary(
    spark: SparkSession, data_dir: str, *, folds: Folds = Folds()
) -> DataFrame:
    """Return each queue's row count after every preparation stage, and whether it can be cross-validated."""
    feature_stats = (
        load_feed_features(spark, data_dir)
        .select(
            "queue_id",
            F.when(is_complete(WEEK_AHEAD), F.col("date")).alias("complete_date"),
        )
        .groupBy("queue_id")
        .agg(
            F.count("*").alias("joined_rows"),
            F.count("complete_date").alias("complete_rows"),
            F.sort_array(F.collect_list("complete_date")).alias("complete_dates"),
        )
    )
    day_counts = (
        CALLS.reports(spark, data_dir)
        .groupBy("queue_id")
        .agg(F.count_distinct("date").alias("days"))
    )
    queue_stats = day_counts.join(feature_stats, QUEUE_KEY, "left").fillna(0)
    train_rows = F.floor(F.col("complete_rows") * TRAIN_FRACTION)
    return queue_stats.select(
        "queue_id",
        "days",
        F.greatest(
            F.col("days") - (WEEK_AHEAD.window + WEEK_AHEAD.offset), F.lit(0)
        ).alias("framed_rows"),
        "joined_rows",
        "complete_rows",
        train_rows.alias("train_rows"),
        (F.col("complete_rows") - train_rows).alias("test_rows"),
        F.lit(len(WEEK_AHEAD.features)).alias("n_features"),
        F.get("complete_dates", train_rows.cast("int")).alias("first_test_date"),
        folds.fit_in(train_rows).alias("can_cross_validate"),
    )


def pooled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all queues at the same date, so that future data cannot leak across queues in a pooled model."""
    examples = materialize(
        load_feed_examples(spark, data_dir).select(*CALLS.key, "label"), "labels"
    )
    calendar = Calendar.of(examples)
    split = F.when(F.col("date_pos") < calendar.train_length(), "train").otherwise(
        "test"
    )
    return calendar.with_positions(examples).select(
        *CALLS.key, "date_pos", split.alias("split"), "label"
    )


def pooled_fold_bounds(
    spark: SparkSession, data_dir: str, *, folds: Folds = GAPPED_FOLDS
) -> DataFrame:
    """Return the bounds and sizes of leak-free folds on the calendar shared by all queues.

    `new_queues` counts the queues that are in a fold's validation set but not in its training set.
    """
    example_keys = materialize(
        load_feed_examples(spark, data_dir, LEAK_FREE).select(*CALLS.key),
        "example-days",
    )
    calendar = Calendar.of(example_keys)
    empty_df = create_empty_df(spark, POOLED_FOLD_SCHEMA)
    splits = calendar.folds(folds)
    if not splits:
        return empty_df
    new_queue_flags = example_keys.groupBy("queue_id").agg(
        *(
            (F.max(val.holds()) & ~F.max(train.holds())).alias(f"new_in_{fold}")
            for fold, (train, val) in splits.items()
        )
    )
    fold_structs = [
        F.struct(
            F.lit(fold),
            *map(F.lit, folds.bounds(calendar.train_length(), fold)),
            *map(date_literal, (train.last, val.first, val.last)),
            *map(F.lit, (train.rows, val.rows)),
            F.count_if(f"new_in_{fold}"),
        ).cast(empty_df.schema)
        for fold, (train, val) in splits.items()
    ]
    return new_queue_flags.agg(F.array(*fold_structs).alias("folds")).select(
        F.inline("folds")
    )
