"""Tracking tables for runs and their parameters, metrics and models."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuecast.models.ensemble import NODES_SCHEMA
from queuecast.operators.partitions import run_concurrently
from queuecast.sources.literals import create_empty_df
from queuecast.storage.revision import upsert_records
from queuecast.storage.store import Store
from queuecast.storage.table import RowFilter, Table


class TableSpec(NamedTuple):
    """A table's key columns and DDL schema, excluding the shared `experiment` and `run_id` columns."""

    key: list[str]
    columns: str


RUN_KEY = ["experiment", "run_id"]
TABLES = {
    "runs": TableSpec(
        [],
        "search_id string, queue_id bigint, trial_id int, run_name string, status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz",
    ),
    "params": TableSpec(["param_key"], "param_key string, param_value string"),
    "metrics": TableSpec(
        ["metric_key"], "metric_key string, metric_value double, record_id bigint"
    ),
    "models": TableSpec(
        [],
        "features array<string>, seed bigint, max_depth int, learning_rate double, n_estimators int, "
        "colsample_bytree double, reg_lambda double, reg_alpha double, "
        "framing struct<window:int,offset:int,leak_free:boolean,spans:array<int>,covariates:array<string>>, "
        "is_pipeline boolean, model_path string",
    ),
    "trees": TableSpec(
        ["tree_id"], f"tree_id bigint, tree_no int, nodes {NODES_SCHEMA}"
    ),
}
# Experiment names are arbitrary strings, so partition directories use a hash bucket of the name.
BUCKET, BUCKETS = "experiment_bucket", 64


class RunStore:
    """Run storage for multiple experiments. Reading one experiment prunes the partitions of most others.

    The `runs` row is written last and child tables are semi-joined to it on read, so a run becomes visible
    atomically. Writes are upserts, so retries create no duplicates and an older metric never overwrites
    a newer one.
    """

    def __init__(self, store: Store):
        self.store = store
        self._deleted = store.table("tracking/deleted_runs", RUN_KEY)

    def write(
        self, runs: DataFrame, experiment: str | None = None, **child_dfs: DataFrame
    ) -> None:
        """Upsert `runs` and any provided `params`, `metrics`, `models` and `trees`.

        Rows are assigned to `experiment` if given; otherwise their own `experiment` column is used.
        Previously deleted runs are skipped.
        """
        run_concurrently(
            self.store.spark,
            [
                partial(self._upsert, name, df, experiment)
                for name, df in child_dfs.items()
            ],
        )
        self._upsert("runs", runs, experiment)

    def read(self, table_name: str, experiment: str | None = None) -> DataFrame:
        """Read a tracking table's rows for committed runs, optionally filtered to one experiment."""
        table = self._table(table_name)
        if not table.exists():
            return create_empty_df(self.store.spark, _get_schema(table_name))
        df = table.read().filter(_experiment_filter(experiment)).drop(BUCKET)
        return (
            df
            if table_name == "runs"
            else df.join(self.read("runs", experiment), RUN_KEY, "left_semi")
        )

    def delete(self, runs: DataFrame) -> None:
        """Delete runs and their logged data by `experiment` and `run_id`, then compact the tables.

        Tombstones are written first and the `runs` rows are deleted next, so rows orphaned by an interruption
        are hidden from readers and purged by the next delete.
        """

        def purge(table_name: str) -> None:
            self._table(table_name).delete(self._deleted.read())
            self._table(table_name).compact()

        self._deleted.merge(runs.select(*RUN_KEY))
        purge("runs")
        run_concurrently(
            self.store.spark,
            [partial(purge, name) for name in TABLES if name != "runs"],
        )

    def _upsert(self, table_name: str, df: DataFrame, experiment: str | None) -> None:
        if experiment is not None:
            df = df.withColumn("experiment", F.lit(experiment))
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(_get_schema(table_name))
        ]
        df = df.select(*columns, _experiment_bucket(F.col("experiment")).alias(BUCKET))
        if self._deleted.exists():
            df = df.join(self._deleted.read(), RUN_KEY, "left_anti")
        if "record_id" in df.columns:
            upsert_records(
                self._table(table_name), df, RowFilter(_experiment_filter(experiment))
            )
        else:
            self._table(table_name).upsert(
                df, RowFilter(_experiment_filter(experiment))
            )

    def _table(self, table_name: str) -> Table:
        return self.store.table(
            f"tracking/{table_name}",
            [BUCKET, *RUN_KEY, *TABLES[table_name].key],
            [BUCKET],
        )


def _get_schema(table_name: str) -> str:
    return f"experiment string, run_id string, {TABLES[table_name].columns}"


def _experiment_bucket(experiment: Column) -> Column:
    return F.pmod(F.xxhash64(experiment), F.lit(BUCKETS))


def _experiment_filter(experiment: str | None) -> Column:
    if experiment is None:
        return F.lit(True)
    return (F.col(BUCKET) == _experiment_bucket(F.lit(experiment))) & (
        F.col("experiment") == experiment
    )
