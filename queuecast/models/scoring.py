"""Batch scoring with trained or stored models."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.models.ensemble import Ensemble, Model, to_feature_matrix
from queuecast.models.mllib import PipelineFit
from queuecast.operators.partitions import repartition_by_keys
from queuecast.sources.tables import SchemaError
from queuecast.storage.scratch import materialize

TREES_PER_TASK = 4096


def predict_each(
    df: DataFrame, models: Sequence[Model], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return `passthrough_cols` and a `predictions` array column with one value per model.

    The models must use the same features. They are sent to every task; their size depends on their
    hyperparameters, not on the data. A model that extends another reuses that model's partial sums.
    """
    features = list(models[0].features)
    num_models = len(models)
    prefix_groups = _group_models_by_prefix([model.trees for model in models])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ensembles = [
            (Ensemble(trees, features), prefixes) for trees, prefixes in prefix_groups
        ]
        for batch in batches:
            matrix = to_feature_matrix(batch, features)
            predictions = np.empty((len(batch), num_models))
            for ensemble, prefixes in ensembles:
                start, total = 0, 0.0
                for end, model_idx in prefixes:
                    total = total + ensemble.predict(matrix, start, end)
                    start, predictions[:, model_idx] = end, total
            yield batch.select(passthrough_cols).append_column(
                "predictions", to_list_array(predictions)
            )

    schema = f"{df.select(*passthrough_cols).schema.toDDL()}, predictions array<double>"
    return df.select(*dict.fromkeys([*passthrough_cols, *features])).mapInArrow(
        score_batches, schema
    )


def predict(
    df: DataFrame,
    model: Model | PipelineFit,
    passthrough_cols: Sequence[str],
    output_col: str = "prediction",
) -> DataFrame:
    """Return `passthrough_cols` and the model's prediction. Feature columns are resolved by name."""
    missing = [name for name in model.features if name not in df.columns]
    if missing:
        raise SchemaError(
            f"the input lacks features of the model: {', '.join(missing)}"
        )
    if isinstance(model, PipelineFit):
        scored_df = model.pipeline.transform(
            df.select(F.struct(*passthrough_cols).alias("kept"), *model.features)
        )
        return scored_df.select("kept.*", F.col("prediction").alias(output_col))
    return predict_each(df, [model], passthrough_cols).select(
        *passthrough_cols, F.col("predictions")[0].alias(output_col)
    )


def predict_by_series(
    df: DataFrame,
    trees_df: DataFrame,
    series_keys: Sequence[str],
    model_keys: Sequence[str],
    features: Sequence[str],
    trees_per_task: int = TREES_PER_TASK,
) -> DataFrame:
    """Score each series' labelled rows with all models stored for that series.

    `trees_df` has the `series_keys`, the `model_keys` that identify a model within a series, a `tree_id` that
    is unique within a model, and `nodes`. The result has a `label` and a `prediction` per model and date.
    """

    def score_series(examples: pa.Table, nodes: pa.ListArray) -> pa.Table:
        sums = Ensemble(nodes, features).predict(to_feature_matrix(examples, features))
        return examples.select(["date", "label"]).append_column(
            "prediction", pa.array(sums)
        )

    examples_df = df.select(*series_keys, "date", "label", *features)
    schema = df.select("date", "label").schema.toDDL()
    partial_sums_df = apply_trees(
        examples_df,
        trees_df,
        series_keys,
        model_keys,
        score_series,
        f"{schema}, prediction double",
        trees_per_task,
    )
    return partial_sums_df.groupBy(*series_keys, *model_keys, "date", "label").agg(
        F.sum("prediction").alias("prediction")
    )


def apply_trees(
    df: DataFrame,
    trees_df: DataFrame,
    series_keys: Sequence[str],
    model_keys: Sequence[str],
    evaluate: Callable[[pa.Table, pa.ListArray], pa.Table],
    schema: str,
    trees_per_task: int = TREES_PER_TASK,
) -> DataFrame:
    """Apply `evaluate(examples, nodes)` to each series' rows and each chunk of a model's trees.

    A series' row count is bounded by its date range, but its tree count is not. Trees are therefore hashed into
    enough buckets to keep tasks small, and rows are replicated to each bucket. The caller sums the partial results.
    """
    series_model_keys = [*series_keys, *model_keys]
    bucket_keys = [*series_keys, "bucket"]
    tree_counts_df = materialize(
        trees_df.groupBy(*series_model_keys).agg(F.count("*").alias("trees")),
        "model-sizes",
    )
    bucket_counts_df = tree_counts_df.groupBy(*series_keys).agg(
        F.ceil(F.sum("trees") / trees_per_task).alias("buckets")
    )
    chunk_id = F.pmod(F.xxhash64("tree_id"), F.ceil(F.col("trees") / trees_per_task))
    bucketed_trees_df = (
        trees_df.join(
            tree_counts_df.join(bucket_counts_df, list(series_keys)), series_model_keys
        )
        .withColumn("bucket", F.pmod(F.hash(*model_keys) + chunk_id, "buckets"))
        .select(*bucket_keys, *model_keys, "tree_id", "nodes")
    )
    replicated_df = (
        df.join(bucket_counts_df, list(series_keys))
        .repartition(*series_keys, "date")
        .withColumn(
            "bucket",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("buckets") - 1)),
        )
    )

    def evaluate_bucket(examples: pa.Table, trees: pa.Table) -> pa.Table:
        trees = trees.sort_by(
            [(name, "ascending") for name in (*model_keys, "tree_id")]
        )
        results = []
        model_starts = np.flatnonzero(
            ~trees.select(series_model_keys).to_pandas().duplicated()
        )
        for start, end in zip(model_starts, [*model_starts[1:], len(trees)]):
            result = evaluate(examples, trees["nodes"][start:end].combine_chunks())
            key_table = trees.select(series_model_keys).take(
                np.full(len(result), start)
            )
            results.append(
                pa.table(
                    [*key_table.columns, *result.columns],
                    [*series_model_keys, *result.column_names],
                )
            )
        return pa.concat_tables(results or [pa.table({})])

    grouped = [
        repartition_by_keys(side.toDF(*side.columns), bucket_keys).groupBy(*bucket_keys)
        for side in (replicated_df, bucketed_trees_df)
    ]
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(
            evaluate_bucket,
            f"{trees_df.select(*series_model_keys).schema.toDDL()}, {schema}",
        )
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert `matrix` to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _group_models_by_prefix(
    models: Sequence[pa.ListArray],
) -> list[tuple[pa.ListArray, list[tuple[int, int]]]]:
    """Return the models that no other extends, each with the (length, index) of its prefixes, shortest first."""
    groups = []
    for model_idx, trees in sorted(enumerate(models), key=lambda item: -len(item[1])):
        prefixes = next(
            (
                prefixes
                for group_trees, prefixes in groups
                if group_trees[: len(trees)].equals(trees)
            ),
            None,
        )
        if prefixes is None:
            groups.append((trees, prefixes := []))
        prefixes.insert(0, (len(trees), model_idx))
    return groups
