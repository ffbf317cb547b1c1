"""Storing, listing and auditing tracked runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.errors import METRICS
from queuecast.functions.numeric import count_true, is_finite
from queuecast.operators.splits import FoldBounds, Folds
from queuecast.operators.tuning import VAL_AVG_METRICS
from queuecast.operators.versions import get_latest_records
from queuecast.sources.tables import read_table
from queuecast.storage.store import Store
from queuecast.tracking.experiment import Experiment
from queuecast.tracking.history import (
    SETTING_KEYS,
    compare_runs,
    fold_keys,
    is_finished_trial,
    compute_trial_averages,
)
from queuecast.tracking.records import fold_bound_key
from queuecast.tracking.store import RUN_KEY, TABLES, RunStore

ROW_POSITION_PATTERN = r"\A[0-9]{1,9}\z"


def run_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import tracked runs with their parameters and latest metrics, and summarize all imported runs in the store.

    Parameters and metrics with an unknown run ID are quarantined. The import is idempotent.
    """
    run_store = import_runs(Store(spark, store_dir), data_dir)
    summary = read_tracked_runs(run_store)
    for name in ("params", "metrics"):
        records = run_store.read(name).withColumn(
            "run_id", F.col("run_id").try_cast("bigint")
        )
        counts = records.groupBy(*RUN_KEY).agg(F.count("*").alias(f"n_{name}"))
        summary = summary.join(counts, RUN_KEY, "left").fillna(0, [f"n_{name}"])
    duration_seconds = (
        (F.col("ended_at") - F.col("started_at")).cast("decimal(24, 6)").cast("double")
    )
    output_cols = [
        "run_id",
        "experiment",
        "search_id",
        "queue_id",
        "run_name",
        "status",
        "n_params",
        "n_metrics",
    ]
    return summary.select(*output_cols, duration_seconds.alias("seconds"))


def import_runs(store: Store, data_dir: str, **extra_tables: DataFrame) -> RunStore:
    """Write the tracked runs, their parameters and metrics, and any extra tables to the run store."""
    spark, run_store = store.spark, RunStore(store)
    runs = read_table(spark, data_dir, "search_runs").withColumn(
        "trial_id", F.lit(None)
    )
    tables = {
        "params": _read_distinct_params(spark, data_dir),
        "metrics": _read_latest_metrics(spark, data_dir),
        **extra_tables,
    }
    run_keys = runs.select(*RUN_KEY)
    for name, df in tables.items():
        quarantine = store.table(
            f"quarantine/run_{name}", ["run_id", *TABLES[name].key]
        )
        quarantine.upsert(df.join(run_keys, "run_id", "left_anti"))
    run_store.write(
        runs, **{name: df.join(run_keys, "run_id") for name, df in tables.items()}
    )
    return run_store


def read_tracked_runs(run_store: RunStore) -> DataFrame:
    """Read the imported runs, which have numeric IDs. This library's own searches log non-numeric IDs."""
    numeric_ids = {
        name: F.col(name).try_cast("bigint") for name in ("run_id", "search_id")
    }
    return (
        run_store.read("runs")
        .withColumns(numeric_ids)
        .filter(F.col("run_id").isNotNull())
    )


def cv_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each finished trial's validation errors over its four folds; null unless all four are finite."""
    trials = compute_trial_averages(
        read_table(spark, data_dir, "search_runs"),
        read_table(spark, data_dir, "run_metrics"),
    )
    return trials.select("run_id", "search_id", "mse_folds", *VAL_AVG_METRICS)


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all tracked runs by hyperparameters, mean validation errors, test errors and rank within their search."""
    return compare_runs(
        *(
            read_table(spark, data_dir, name)
            for name in ("search_runs", "run_params", "run_metrics")
        )
    )


def stored_runs(
    spark: SparkSession, store_dir: str, *, experiment: str, folds: Folds = Folds()
) -> DataFrame:
    """Compare the runs of a stored experiment, listing each search's refit and then its trials from best to worst."""
    tracker = Experiment(Store(spark, store_dir), experiment)
    params = tracker.read("params").withColumn(
        "param_key", F.regexp_replace("param_key", "^best_", "")
    )
    return compare_runs(
        tracker.read("runs"), params, tracker.read("metrics"), folds
    ).orderBy("search_id", "place")


def run_log_audit(
    spark: SparkSession, data_dir: str, *, folds: Folds = Folds()
) -> DataFrame:
    """Find runs with orphaned or incomplete logs, or with fold bounds that allow train/validation leakage.

    `n` counts an orphaned run's keys, or a finished trial's missing hyperparameters, missing or non-finite
    fold metrics, or invalid folds.
    """
    fold_metrics = fold_keys(*METRICS, folds=folds)
    params = (
        _read_distinct_params(spark, data_dir)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("params"),
            F.count_if(
                F.col("param_key").isin(*SETTING_KEYS)
                & F.col("param_value").isNotNull()
            ).alias("settings"),
            count_true(_is_valid_fold(fold) for fold in folds.numbers).alias(
                "sound_folds"
            ),
        )
    )
    is_valid_fold_metric = F.col("metric_key").isin(*fold_metrics) & is_finite(
        F.col("metric_value")
    )
    metrics = (
        _read_latest_metrics(spark, data_dir)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("metrics"),
            F.count_if(is_valid_fold_metric).alias("fold_errors"),
        )
    )
    runs = read_table(spark, data_dir, "search_runs").select(
        "run_id", is_finished_trial().alias("is_trial")
    )

    is_trial = F.col("is_trial")
    problem_counts = {
        "orphan": F.when(is_trial.isNull(), F.col("params") + F.col("metrics")),
        "missing_setting": F.when(is_trial, len(SETTING_KEYS) - F.col("settings")),
        "bad_metric": F.when(is_trial, len(fold_metrics) - F.col("fold_errors")),
        "bad_fold": F.when(is_trial, folds.count - F.col("sound_folds")),
    }
    problem_map = F.map_from_arrays(
        F.lit(list(problem_counts)), F.array(*problem_counts.values())
    )
    return (
        runs.join(params, "run_id", "full")
        .join(metrics, "run_id", "full")
        .fillna(0)
        .select("run_id", F.explode(problem_map).alias("problem", "n"))
        .filter(F.col("n") > 0)
    )


def _read_distinct_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_params").distinct()


def _read_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_records(
        read_table(spark, data_dir, "run_metrics"),
        ["run_id", "metric_key"],
        ["metric_value"],
    )


def _is_valid_fold(fold: int) -> Column:
    """Aggregate a run's parameters to check that the fold's training rows all precede its validation rows."""
    position = F.when(
        F.col("param_value").rlike(ROW_POSITION_PATTERN),
        F.col("param_value").try_cast("int"),
    )
    bounds = FoldBounds._make(
        F.max(F.when(F.col("param_key") == fold_bound_key(fold, name), position))
        for name in FoldBounds._fields
    )
    return (
        (bounds.train_start <= bounds.train_end)
        & (bounds.train_end < bounds.val_start)
        & (bounds.val_start <= bounds.val_end)
    )
