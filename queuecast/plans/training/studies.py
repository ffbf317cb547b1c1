"""Experiments that measure how each input affects the accuracy of a pooled model.

All experiments train on the earliest 80% of the dates, excluding a gap of days that would not yet be available
to a week-ahead forecast, and test on the last 20%.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.errors import error_metrics
from queuecast.models.mllib import fit_gbt, fits_at_once
from queuecast.models.scoring import predict
from queuecast.models.sensitivity import loss_growths
from queuecast.models.settings import SEED, Settings
from queuecast.operators.features import (
    CALENDAR_FEATURES,
    LEAK_FREE,
    WEEK_AHEAD,
    build_features,
    filter_complete_examples,
)
from queuecast.operators.partitions import run_concurrently
from queuecast.operators.ranking import permuted_among
from queuecast.operators.splits import Calendar, Split
from queuecast.plans.features.splits import load_feed_examples
from queuecast.session import default_settings
from queuecast.sources.feeds import CALLS, RESERVATIONS
from queuecast.sources.literals import create_local_df, create_empty_df
from queuecast.storage.scratch import materialize, temporary

FEATURES = LEAK_FREE.features
CALL_FEATURES = [name for name in FEATURES if name.startswith("calls_")]
FEATURE_SETS = {
    "calls": CALL_FEATURES,
    "calls_calendar": [*CALL_FEATURES, *CALENDAR_FEATURES],
    "all": FEATURES,
}
VARIANT_SCHEMA = "variant string, n_features int, train_rows bigint, test_rows bigint, mae double, mse double, mape double"
IMPORTANCE_SCHEMA = (
    "feature string, test_rows bigint, base_mse double, permuted_mse double, place int"
)
# Allows two tables that are co-partitioned by queue to be joined on queue and date without a shuffle.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def leakage_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = Settings(),
    seed: int = SEED,
) -> DataFrame:
    """Compare holdout error with and without target leakage in the rolling features.

    Both variants use the days that are complete in both feature tables.
    """
    calls_df = CALLS.load(spark, data_dir)
    reservations_df = RESERVATIONS.load(spark, data_dir)
    feature_configs = {"unshifted": WEEK_AHEAD, "leak_free": LEAK_FREE}
    unshifted_df, leak_free_df = (
        filter_complete_examples(
            build_features(calls_df, reservations_df, config), config
        ).select(*CALLS.key, F.struct("label", *FEATURES).alias(name))
        for name, config in feature_configs.items()
    )
    with default_settings(spark, COPARTITIONED_JOIN_SETTINGS), temporary(
        unshifted_df.join(leak_free_df, CALLS.key), "examples"
    ) as joined_df:
        variants = {
            name: (joined_df.select(*CALLS.key, f"{name}.*"), FEATURES)
            for name in feature_configs
        }
        return _compare_variants(
            spark, variants, _get_holdout_split(joined_df), settings, seed
        ).drop("n_features")


def covariate_ablation(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = Settings(),
    seed: int = SEED,
) -> DataFrame:
    """Measure the effect of adding calendar and reservation features to a model trained on call history alone."""
    with temporary(
        load_feed_examples(spark, data_dir, LEAK_FREE), "examples"
    ) as examples_df:
        variants = {
            name: (examples_df, features) for name, features in FEATURE_SETS.items()
        }
        return _compare_variants(
            spark, variants, _get_holdout_split(examples_df), settings, seed
        ).withColumnRenamed("variant", "feature_set")


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = Settings(),
    seed: int = SEED,
) -> DataFrame:
    """Rank the leak-free features by the increase in a pooled model's holdout error when each is permuted."""
    with temporary(
        load_feed_examples(spark, data_dir, LEAK_FREE), "examples"
    ) as examples_df:
        split = _get_holdout_split(examples_df)
        if not split:
            return create_empty_df(spark, IMPORTANCE_SCHEMA)
        model = fit_gbt(examples_df, FEATURES, split.train, settings, seed)
        predictions_df = predict(
            examples_df.filter(split.test.holds()),
            model,
            [*CALLS.key, "label", *FEATURES],
        )
        values_col = F.array(*(F.col(name).cast("double") for name in FEATURES)).alias(
            "values"
        )
        errors_df = predictions_df.select(
            *CALLS.key,
            (F.col("prediction") - F.col("label")).alias("error"),
            values_col,
        )
        with permuted_among(errors_df, CALLS.key, "values", seed) as permuted_df:
            loss_increases = loss_growths(
                permuted_df, model, "values", "permuted"
            ).collect()

    base_mse = min(loss_increases)["base"]
    ranking = sorted(
        (-(base_mse + increase), FEATURES[index])
        for index, _, increase in loss_increases
    )
    rows = [
        (name, split.test.rows, base_mse, -neg_mse, rank)
        for rank, (neg_mse, name) in enumerate(ranking, start=1)
    ]
    return create_local_df(spark, rows, IMPORTANCE_SCHEMA)


def _get_holdout_split(examples_df: DataFrame) -> Split | None:
    return Calendar.of(examples_df).holdout(LEAK_FREE.gap)


def _compare_variants(
    spark: SparkSession,
    variants: Mapping[str, tuple[DataFrame, Sequence[str]]],
    split: Split | None,
    settings: Settings,
    seed: int,
) -> DataFrame:
    """Train one model per variant, an (examples, feature names) pair, and return the holdout error metrics."""
    if not split:
        return create_empty_df(spark, VARIANT_SCHEMA)

    def evaluate_variant(
        name: str, examples_df: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        model = fit_gbt(examples_df, features, split.train, settings, seed)
        return predict(examples_df.filter(split.test.holds()), model, ["label"]).agg(
            F.lit(name).alias("variant"),
            F.lit(len(features)).alias("n_features"),
            F.lit(split.train.rows).cast("bigint").alias("train_rows"),
            F.count("*").alias("test_rows"),
            *error_metrics(),
        )

    evaluations = [
        partial(evaluate_variant, name, *variant) for name, variant in variants.items()
    ]
    metric_dfs = run_concurrently(
        spark, evaluations, fits_at_once(spark, split.train.rows)
    )
    return materialize(reduce(DataFrame.union, metric_dfs), "variants")
