"""Batch scoring and inspection of the tree models saved by tracked runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.errors import METRICS, error_metrics
from queuecast.functions.numeric import count_true
from queuecast.models.explaining import explain_by_series
from queuecast.models.scoring import predict, predict_by_series
from queuecast.operators.features import (
    QUEUE_KEY,
    WEEK_AHEAD,
    filter_complete_examples,
    is_complete,
    select_model_columns,
)
from queuecast.operators.splits import in_split, with_holdout
from queuecast.plans.features.tables import load_feed_features
from queuecast.sources.tables import read_table
from queuecast.storage.store import Store
from queuecast.tracking.experiment import Experiment


def batch_predict(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score each queue's feature rows, including incomplete ones, with all its saved models and save the result."""
    trees = _read_saved_trees(spark, data_dir)
    features_df = select_model_columns(
        load_feed_features(spark, data_dir, queues=trees), WEEK_AHEAD
    )
    predictions = predict_by_series(
        features_df, trees, QUEUE_KEY, ["run_id"], WEEK_AHEAD.features
    )
    return Store(spark, store_dir).save(
        "predictions",
        predictions.select("run_id", "date", "queue_id", "label", "prediction"),
    )


def forecast_explanations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decompose every saved model's holdout forecasts into a base value and per-feature contributions.

    The base value is the model's mean prediction on its queue's training rows. The result is saved to the store.
    """
    trees = _read_saved_trees(spark, data_dir)
    examples = with_holdout(
        filter_complete_examples(load_feed_features(spark, data_dir, queues=trees)),
        QUEUE_KEY,
    )
    explanations = explain_by_series(
        examples, trees, QUEUE_KEY, ["run_id"], WEEK_AHEAD.features
    )
    output_cols = [
        "run_id",
        "date",
        "feature",
        "queue_id",
        "contribution",
        "base_value",
        "prediction",
    ]
    return Store(spark, store_dir).save(
        "explanations", explanations.select(*output_cols)
    )


def score_feeds(
    spark: SparkSession, data_dir: str, store_dir: str, *, experiment: str, run_id: str
) -> DataFrame:
    """Score the feeds with a model saved by this library, using the feature configuration it was trained with.

    A per-queue model scores only its queue; a pooled model scores all queues. Rows with missing features are dropped.
    """
    tracker = Experiment(Store(spark, store_dir), experiment)
    model = tracker.load_model(run_id)
    feature_config = tracker.load_framing(run_id).without_covariates()
    features_df = select_model_columns(
        load_feed_features(spark, data_dir, feature_config), feature_config
    )
    features_df = features_df.filter(
        is_complete(
            feature_config,
            [name for name in model.features if name in feature_config.features],
        )
    )
    queue_id = tracker.run(run_id)["queue_id"]
    if queue_id is not None:
        features_df = features_df.filter(F.col("queue_id") == queue_id)
    return predict(features_df, model, ["queue_id", "date", "label"])


def staged_model_errors(
    spark: SparkSession, data_dir: str, *, stages: Sequence[int] = (100, 200, 300)
) -> DataFrame:
    """Evaluate every saved model on its queue's holdout at each boosting stage, to help choose the number of trees.

    Each tree is evaluated once, in the first stage that includes it, and stage predictions are summed cumulatively.
    """
    stages = sorted(stages)

    def cumulative_sum_by_stage(value: Column) -> Column:
        return F.array(
            *(
                F.sum(F.when(F.col("stage") <= stage, value).otherwise(0))
                for stage in range(len(stages))
            )
        )

    trees = _read_saved_trees(spark, data_dir).withColumn(
        "stage", count_true(F.col("tree_no") > n_trees for n_trees in stages)
    )
    examples = with_holdout(
        filter_complete_examples(load_feed_features(spark, data_dir, queues=trees)),
        QUEUE_KEY,
    )
    errors = (
        predict_by_series(
            examples.filter(in_split("test")),
            trees,
            QUEUE_KEY,
            ["run_id", "stage"],
            WEEK_AHEAD.features,
        )
        .groupBy("run_id", "queue_id", "date", "label")
        .agg(cumulative_sum_by_stage(F.col("prediction")).alias("predictions"))
        .select(
            "run_id",
            "queue_id",
            "label",
            F.posexplode("predictions").alias("stage", "prediction"),
        )
        .groupBy("run_id", "queue_id", "stage")
        .agg(F.count("*").alias("n"), *error_metrics())
    )
    tree_counts = trees.groupBy("run_id").agg(
        cumulative_sum_by_stage(F.lit(1)).alias("sizes")
    )
    return errors.join(tree_counts, "run_id").select(
        "run_id",
        F.get(F.lit(stages), "stage").alias("n_estimators"),
        "queue_id",
        F.get("sizes", "stage").alias("trees"),
        "n",
        *METRICS,
    )


def model_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each experiment's saved models split on each feature."""
    is_first_in_tree = (
        F.array_position("features", F.col("feature")) == F.col("position") + 1
    )
    usage_per_model = (
        read_table(spark, data_dir, "model_trees")
        .select("run_id", F.col("nodes.feature").alias("features"))
        .select(
            "run_id", "features", F.posexplode("features").alias("position", "feature")
        )
        .filter(F.col("feature").isNotNull())
        .groupBy("run_id", "feature")
        .agg(
            F.count("*").alias("splits"),
            F.count_if(F.col("position") == 0).alias("root_splits"),
            F.count_if(is_first_in_tree).alias("trees"),
        )
    )
    usage = (
        usage_per_model.join(read_table(spark, data_dir, "search_runs"), "run_id")
        .groupBy("experiment", "feature")
        .agg(
            *(F.sum(name).alias(name) for name in ("splits", "root_splits", "trees")),
            F.count("*").alias("models"),
        )
    )
    totals = usage.groupBy("experiment").agg(F.sum("splits").alias("total"))
    return usage.join(totals, "experiment").select(
        *usage.columns, (F.col("splits") / F.col("total")).alias("share")
    )


def _read_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "search_runs").select("run_id", "queue_id")
    return read_table(spark, data_dir, "model_trees").join(runs, "run_id")
