"""Apply a retention policy to the run store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.operators.partitions import prepare_for_skew_join
from queuecast.plans.history.runs import import_runs, read_tracked_runs
from queuecast.sources.literals import create_local_df
from queuecast.sources.tables import read_table
from queuecast.storage.scratch import materialize, temporary
from queuecast.storage.store import Store
from queuecast.tracking.history import get_scored_trials, select_best_trial_per_search
from queuecast.tracking.records import BEST_MODEL, FINISHED
from queuecast.tracking.store import RUN_KEY, RunStore

COUNTED_TABLES = ("runs", "params", "metrics", "trees")


def run_expiry(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: str = "2022-01-01 00:00:00",
) -> DataFrame:
    """Import tracked runs, delete expired runs and their logged data, and count kept and deleted rows per search.

    A search is old if all its runs started before `cutoff` and none is running. Its runs expire, except for the best
    trial and the latest finished refit. Deleted runs are not reimported. Table versions written and superseded
    by this job are removed; those from earlier jobs are listed in the `superseded_folders` report.
    """
    store = Store(spark, store_dir)
    run_store = import_runs(
        store, data_dir, trees=read_table(spark, data_dir, "model_trees")
    )
    runs = read_tracked_runs(run_store)
    is_expirable = (F.col("started_at") < F.lit(cutoff).cast("timestamp_ntz")) & (
        F.col("status") != "RUNNING"
    )
    expiry_flags = runs.groupBy("search_id").agg(
        F.bool_and(is_expirable).alias("is_old")
    )

    with temporary(
        expiry_flags.join(_count_rows_per_search(run_store, "before"), "search_id"),
        "searches",
    ) as searches_before:
        old_runs = runs.join(
            prepare_for_skew_join(searches_before.filter("is_old")),
            "search_id",
            "left_semi",
        )
        expired_runs = old_runs.join(
            _select_retained_runs(old_runs, run_store.read("metrics")),
            "run_id",
            "left_anti",
        )
        run_store.delete(
            expired_runs.select("experiment", F.col("run_id").cast("string"))
        )
        store.report(
            "superseded_folders",
            create_local_df(
                spark, [(folder,) for folder in store.expire()], "folder string"
            ),
        )

        search_ids = (
            read_table(spark, data_dir, "search_runs").select("search_id").distinct()
        )
        counts = search_ids.join(searches_before, "search_id", "left").join(
            _count_rows_per_search(run_store, "kept"), "search_id", "left"
        )
        kept_cols = (f"{table}_kept" for table in COUNTED_TABLES)
        deleted_exprs = (
            f"{table}_before - {table}_kept AS {table}_deleted"
            for table in COUNTED_TABLES
        )
        # A null `is_old` means an earlier expiry deleted all of the search's runs, so the search must be old.
        return materialize(
            counts.fillna(0)
            .fillna(True)
            .selectExpr("search_id", "is_old", *kept_cols, *deleted_exprs),
            "expiry",
        )


def _select_retained_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    best_trials = select_best_trial_per_search(
        get_scored_trials(
            runs, metrics.withColumn("run_id", F.col("run_id").try_cast("bigint"))
        )
    )
    refits = runs.filter(
        (F.col("run_name") == BEST_MODEL) & (F.col("status") == FINISHED)
    )
    latest_refits = refits.groupBy("search_id").agg(
        F.max(F.struct("started_at", "run_id")).alias("latest")
    )
    return best_trials.select("run_id").union(latest_refits.select("latest.run_id"))


def _count_rows_per_search(run_store: RunStore, suffix: str) -> DataFrame:
    """Count the rows per tracked search in each run store table, as `{table}_{suffix}` columns."""
    tagged_dfs = (
        run_store.read(table).select(*RUN_KEY, F.lit(table).alias("table"))
        for table in COUNTED_TABLES
    )
    run_counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*RUN_KEY)
        .pivot("table", list(COUNTED_TABLES))
        .count()
    )
    run_to_search = run_store.read("runs").select(
        *RUN_KEY, F.col("search_id").try_cast("bigint")
    )
    totals = (F.sum(table).alias(f"{table}_{suffix}") for table in COUNTED_TABLES)
    return run_counts.join(run_to_search, RUN_KEY).groupBy("search_id").agg(*totals)
