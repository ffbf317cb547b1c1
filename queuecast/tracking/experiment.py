"""A named group of runs, to which jobs log their trials and save their models."""

from __future__ import annotations

import dataclasses
import datetime
import hashlib
import uuid
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from queuecast.models.ensemble import Model
from queuecast.models.mllib import PipelineFit
from queuecast.models.settings import Settings, build_candidate_table
from queuecast.operators.features import WEEK_AHEAD, FeatureConfig
from queuecast.operators.tuning import VAL_AVG_METRICS, TEST_METRICS
from queuecast.storage.scratch import temporary
from queuecast.storage.store import Store
from queuecast.tracking.history import pivot_metrics
from queuecast.tracking.records import BEST_MODEL, FINISHED, as_map, build_trial_run_id
from queuecast.tracking.store import RunStore


class ModelTables(NamedTuple):
    """Models in tabular form: metadata (features, seed and hyperparameters) in `cards`, plus their `trees`.

    Both are joined to run records on the `key` columns. Pipelines have a `model_path` in their metadata
    and no trees.
    """

    key: list[str]
    cards: DataFrame
    trees: DataFrame | None


class Experiment:
    """A named group of runs in a store.

    The feature config (`framing`) is saved with every model, since leak-free and unshifted features share
    column names and a model is only valid for the variant it was trained on.
    """

    def __init__(self, store: Store, name: str, framing: FeatureConfig = WEEK_AHEAD):
        self.store = store
        self.name = name
        self.framing = framing
        self._runs = RunStore(store)
        self._started_at = _utc_now()

    def read(self, table_name: str) -> DataFrame:
        """Read this experiment's `runs`, `params`, `metrics`, `models` or `trees`."""
        return self._runs.read(table_name, self.name)

    def log(self, records_df: DataFrame, models: ModelTables | None = None) -> None:
        """Log finished runs and their models. Existing runs are left unchanged."""
        with temporary(
            records_df.join(self.read("runs"), "run_id", "left_anti"), "runs"
        ) as new_records_df:
            self._store(new_records_df, models)

    def model_rows(self, models: Mapping[int, Model | PipelineFit]) -> ModelTables:
        """Convert models keyed by `trial_id` to tables for logging.

        Pipelines are saved immediately, each to a new directory in the store.
        """
        spark = self.store.spark
        metadata_rows = []
        tree_tables = []
        for trial_id, model in models.items():
            metadata_rows.append(
                dict(
                    model.settings._asdict(),
                    trial_id=trial_id,
                    features=model.features,
                    seed=model.seed,
                )
            )
            if isinstance(model, PipelineFit):
                metadata_rows[-1][
                    "model_path"
                ] = f"{self.store.folder}/tracking/pipelines/{uuid.uuid4().hex}"
                model.pipeline.save(metadata_rows[-1]["model_path"])
            else:
                indices = dict.fromkeys(
                    ["tree_id", "tree_no"], np.arange(len(model.trees))
                )
                tree_tables.append(
                    pa.table(
                        {
                            "trial_id": np.full(len(model.trees), trial_id),
                            **indices,
                            "nodes": model.trees,
                        }
                    )
                )
        trees_df = (
            spark.createDataFrame(pa.concat_tables(tree_tables).combine_chunks())
            if tree_tables
            else None
        )
        return ModelTables(
            ["trial_id"],
            spark.createDataFrame(pa.Table.from_pylist(metadata_rows)),
            trees_df,
        )

    def save_model(self, model: Model | PipelineFit, **metrics: float) -> str:
        """Log a model as a standalone run, outside any search, and return the run id.

        The id is a hash of the model's contents and metrics, so saving is idempotent.
        """
        spark = self.store.spark
        contents = repr(
            (
                model.features,
                model.settings,
                model.seed,
                _describe_trees(model),
                metrics,
            )
        )
        run_id = f"model-{hashlib.sha256(contents.encode()).hexdigest()[:16]}"
        if not self.read("runs").filter(F.col("run_id") == run_id).isEmpty():
            return run_id
        record_df = build_candidate_table(spark, [model.settings]).select(
            F.lit(run_id).alias("search_id"),
            F.lit(None).cast("bigint").alias("queue_id"),
            "trial_id",
            F.lit(run_id).alias("run_id"),
            F.lit("model").alias("run_name"),
            F.col("settings").alias("params"),
            as_map(
                {name: F.lit(value) for name, value in metrics.items()}, "double"
            ).alias("metrics"),
        )
        self.log(record_df, self.model_rows({0: model}))
        return run_id

    def load_model(self, run_id: str) -> Model | PipelineFit:
        """Load a run's model. Its size is bounded by its hyperparameters, so it is read into memory."""
        metadata = self._card(run_id)
        model_args = (
            metadata["features"],
            Settings(*(metadata[name] for name in Settings._fields)),
            metadata["seed"],
        )
        if metadata["is_pipeline"]:
            return PipelineFit(*model_args, PipelineModel.load(metadata["model_path"]))
        trees = (
            self.read("trees")
            .filter(F.col("run_id") == run_id)
            .toArrow()
            .sort_by("tree_no")
        )
        return Model(*model_args, trees["nodes"].combine_chunks())

    def load_framing(self, run_id: str) -> FeatureConfig:
        """Load the feature config that a run's model was trained with."""
        window, offset, leak_free, spans, covariates = self._card(run_id)["framing"]
        return FeatureConfig(window, offset, leak_free, tuple(spans), tuple(covariates))

    def saved_models(self) -> DataFrame:
        """Return the `models` rows that are pipelines or have stored trees."""
        runs_with_trees_df = (
            self.read("trees")
            .select("run_id", F.lit(True).alias("has_trees"))
            .distinct()
        )
        return (
            self.read("models")
            .join(runs_with_trees_df, "run_id", "left")
            .filter("is_pipeline OR has_trees")
        )

    def run(self, run_id: str) -> Row:
        run = self.read("runs").filter(F.col("run_id") == run_id).first()
        if run is None:
            raise KeyError(f"experiment {self.name!r} has no run {run_id!r}")
        return run

    def winners(self) -> DataFrame:
        """Return the `best_model` runs, one per finished search."""
        return self.read("runs").filter(F.col("run_name") == BEST_MODEL)

    def outcomes(self) -> DataFrame:
        """Return each finished search's best `trial_id` with its validation and holdout errors."""
        metrics_df = self.read("metrics")
        return (
            self.winners()
            .join(pivot_metrics(metrics_df, TEST_METRICS), "run_id", "left")
            .withColumn("run_id", build_trial_run_id())
            .join(pivot_metrics(metrics_df, VAL_AVG_METRICS), "run_id")
            .select("search_id", "trial_id", *VAL_AVG_METRICS, *TEST_METRICS)
        )

    def _store(self, records_df: DataFrame, models: ModelTables | None) -> None:
        child_dfs = {
            "params": records_df.select(
                "run_id", F.explode("params").alias("param_key", "param_value")
            ),
            "metrics": records_df.select(
                "run_id",
                F.explode("metrics").alias("metric_key", "metric_value"),
                F.lit(0).alias("record_id"),
            ),
        }
        if models:
            run_keys_df = records_df.select("run_id", *models.key)
            child_dfs["models"] = self._completed(
                models.cards.join(run_keys_df, models.key)
            )
            if models.trees is not None:
                child_dfs["trees"] = models.trees.join(run_keys_df, models.key)
        runs_df = records_df.withColumns(
            {
                "status": F.lit(FINISHED),
                "started_at": self._started_at,
                "ended_at": _utc_now(),
            }
        )
        self._runs.write(runs_df, self.name, **child_dfs)

    def _completed(self, metadata_df: DataFrame) -> DataFrame:
        """Add the feature config and storage location to model metadata. Trees share one table, keyed by run id."""
        config_values = (
            list(value) if isinstance(value, tuple) else value
            for value in dataclasses.astuple(self.framing)
        )
        is_pipeline = "model_path" in metadata_df.columns
        path = (
            F.col("model_path")
            if is_pipeline
            else F.concat(F.lit(f"{self.store.folder}/tracking/trees#"), "run_id")
        )
        columns = {
            "framing": F.struct(*map(F.lit, config_values)),
            "is_pipeline": F.lit(is_pipeline),
            "model_path": path,
        }
        return metadata_df.withColumns(columns)

    def _card(self, run_id: str) -> Row:
        metadata = self.read("models").filter(F.col("run_id") == run_id).first()
        if metadata is None:
            raise KeyError(f"run {run_id!r} of experiment {self.name!r} has no model")
        return metadata


def _describe_trees(model: Model | PipelineFit) -> object:
    if isinstance(model, PipelineFit):
        # Skip the first line, which contains a random UID.
        return model.pipeline.stages[-1].toDebugString.partition("\n")[2]
    return model.trees.to_pylist()


def _utc_now() -> Column:
    """Return the current UTC time as a `timestamp_ntz` literal."""
    return F.lit(
        datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None).isoformat()
    ).cast("timestamp_ntz")
