"""Build the wide feature table from the feeds or from uploaded files."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.operators.features import (
    WEEK_AHEAD,
    FeatureConfig,
    build_features,
    select_model_columns,
    build_forecast_features,
)
from queuecast.plans.ingest.feeds import save_with_quarantines
from queuecast.plans.ingest.uploads import ingest_uploads
from queuecast.sources.feeds import CALLS, RESERVATIONS, Feed
from queuecast.sources.uploads import CALL_UPLOADS, RESERVATION_UPLOADS, scan_csv
from queuecast.storage.store import Store


def load_feed_features(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = WEEK_AHEAD,
    queues: DataFrame | None = None,
) -> DataFrame:
    """Lazily build the feature table from the feeds, for use by downstream jobs.

    If `queues` is given, features are computed only for the queues in its `queue_id` column.
    """
    calls = CALLS.load_histories(spark, data_dir)
    if queues is not None:
        calls = calls.join(
            queues.select("queue_id").distinct(), "queue_id", "left_semi"
        )
    return build_features(calls, RESERVATIONS.load_histories(spark, data_dir), config)


def write_features_from_files(
    store: Store,
    data_dir: str | None,
    calls_path: str | None,
    reservations_path: str | None,
    config: FeatureConfig,
    exports: bool = False,
) -> tuple[DataFrame, FeatureConfig]:
    """Store the feature table built from uploads (ingested first) or exports, and return it with its feature config."""
    if exports:
        features, config = build_features_from_exports(
            store.spark, calls_path, reservations_path, config
        )
    else:
        calls = ingest_uploads(store, data_dir, CALL_UPLOADS, calls_path)
        reservations = ingest_uploads(
            store, data_dir, RESERVATION_UPLOADS, reservations_path
        )
        features = build_features(calls, reservations, config)
    return store.save("uploaded_features", features), config


def build_features_from_exports(
    spark: SparkSession,
    calls_path: str | None,
    reservations_path: str | None,
    config: FeatureConfig,
) -> tuple[DataFrame, FeatureConfig]:
    """Return the lazy feature table for both exports, and `config` with the extra reservation columns as covariates.

    Rows with a null series key or date are dropped. Duplicates per series and date resolve to the row with
    the greatest values, compared in column order.
    """
    if not (calls_path and reservations_path):
        raise ValueError("give the paths of both exports")
    calls = _deduplicate_daily(scan_csv(spark, calls_path, CALL_UPLOADS), CALLS)
    reservations = _deduplicate_daily(
        scan_csv(spark, reservations_path, RESERVATION_UPLOADS, True), RESERVATIONS
    )
    extra_cols = [
        name
        for name in reservations.columns
        if name not in (*RESERVATIONS.key, *RESERVATIONS.values)
    ]
    config = dataclasses.replace(config, covariates=tuple(extra_cols))
    return build_features(calls, reservations, config), config


def feature_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    window: int = 7,
    offset: int = 6,
) -> DataFrame:
    """Store the feature table for all queues, built from the call and reservation feeds.

    The rolling statistics include the target day and so leak the label. Use `leak_free_features` to measure accuracy.
    """
    features = load_feed_features(spark, data_dir, FeatureConfig(window, offset))
    return save_with_quarantines(
        Store(spark, store_dir), "features", features, data_dir, CALLS, RESERVATIONS
    )


def features_from_files(
    spark: SparkSession,
    data_dir: str | None = None,
    store_dir: str | None = None,
    *,
    calls_path: str | None = None,
    reservations_path: str | None = None,
    exports: bool = False,
    window: int = 7,
    offset: int = 6,
    leak_free: bool = False,
) -> DataFrame:
    """Store the feature table built from semicolon-separated call and reservation files.

    The inputs are the uploads in `data_dir`, or the CSV files or directories at the two paths. If `exports` is set,
    they are treated as large, clean multi-series files, and every extra reservation column becomes a feature.
    """
    config = FeatureConfig(window, offset, leak_free)
    return write_features_from_files(
        Store(spark, store_dir),
        data_dir,
        calls_path,
        reservations_path,
        config,
        exports,
    )[0]


def leak_free_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    window: int = 7,
    offset: int = 6,
) -> DataFrame:
    """Store labelled features whose rolling statistics end at the forecast origin, as they do at inference time."""
    config = FeatureConfig(window, offset, leak_free=True)
    features = select_model_columns(load_feed_features(spark, data_dir, config), config)
    return Store(spark, store_dir).save("leak_free_features", features)


def future_features(
    spark: SparkSession, data_dir: str, *, window: int = 7, offset: int = 6
) -> DataFrame:
    """Build the unlabelled, leak-free feature rows for the days after each queue's last report."""
    config = FeatureConfig(window, offset, leak_free=True)
    return build_forecast_features(
        CALLS.load(spark, data_dir), RESERVATIONS.load(spark, data_dir), config
    )


def _deduplicate_daily(df: DataFrame, feed: Feed) -> DataFrame:
    value_struct = F.struct(
        *(F.col(f"`{name}`") for name in df.columns if name not in feed.key)
    )
    return (
        df.dropna(subset=feed.key)
        .groupBy(*feed.key)
        .agg(F.max(value_struct).alias("day"))
        .select(*feed.key, "day.*")
    )
