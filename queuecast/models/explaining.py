"""Decompose a tree model's predictions into a base value and per-feature contributions.

A split node's value is the mean leaf value of the training rows that reach it. Each step on a row's decision path
attributes the change in value to the split feature, so the contributions sum to the prediction minus the base value.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.models.ensemble import Ensemble, to_feature_matrix
from queuecast.models.scoring import TREES_PER_TASK, apply_trees
from queuecast.models.trees import WORKING_SET_SIZE

ZERO_TOLERANCE = 1e-9
SUM_COLUMNS = ["contribution", "base_value", "prediction"]


def explain_by_series(
    df: DataFrame,
    trees: DataFrame,
    series_keys: Sequence[str],
    model_keys: Sequence[str],
    features: Sequence[str],
    trees_per_task: int = TREES_PER_TASK,
) -> DataFrame:
    """Explain each series' 'test' `split` with its own models, using its 'train' split as background data.

    `trees` is as for `predict_by_series`. Returns one row per model, `date` and `feature` on any decision path,
    with its `contribution`, the `base_value` and the `prediction`. Series without training rows are omitted.
    """
    examples = df.select(
        *series_keys, "date", (F.col("split") == "train").alias("trains"), *features
    )
    schema = ", ".join(
        ["date date", "feature string", *(f"{name} double" for name in SUM_COLUMNS)]
    )
    partial_sums = apply_trees(
        examples,
        trees,
        series_keys,
        model_keys,
        lambda *args: _compute_contributions(*args, features),
        schema,
        trees_per_task,
    )
    prediction_keys = [*series_keys, *model_keys, "date"]
    totals = partial_sums.groupBy(*prediction_keys, "feature").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    columns = {
        name: F.sum(name).over(Window.partitionBy(*prediction_keys))
        for name in SUM_COLUMNS[1:]
    }
    columns["contribution"] = F.when(
        F.abs("contribution") > ZERO_TOLERANCE, F.col("contribution")
    ).otherwise(0.0)
    return totals.withColumns(columns).filter(F.col("feature").isNotNull())


def _compute_contributions(
    examples: pa.Table, trees: pa.ListArray, features: Sequence[str]
) -> pa.Table:
    """Compute feature contributions per test date. A null-feature row holds these trees' base value and prediction."""
    ensemble = Ensemble(trees, features)
    matrix = to_feature_matrix(examples, features)
    is_train = examples["trains"].to_numpy()
    test_idx = np.flatnonzero(~is_train & is_train.any())
    names = ensemble.names.dictionary_encode(null_encoding="encode")
    is_split = ensemble.names.is_valid().to_numpy(zero_copy_only=False)
    node_features = names.indices.to_numpy()
    sums = np.zeros((len(SUM_COLUMNS), len(names.dictionary), len(test_idx)))
    null_feature_idx = node_features[-1]
    is_on_path = np.zeros(sums.shape[1:], bool)
    trees_per_chunk = WORKING_SET_SIZE // max(len(examples), 1) + 1
    is_on_path[null_feature_idx] = True

    for start in range(0, len(ensemble.roots) if len(test_idx) else 0, trees_per_chunk):
        path = list(
            islice(
                ensemble.steps(matrix, ensemble.roots[start : start + trees_per_chunk]),
                ensemble.depth + 2,
            )
        )
        train_nodes = np.ravel([nodes[:, is_train] for nodes in path])
        leaf_values = np.tile(ensemble.leaves[path[-1][:, is_train]].ravel(), len(path))
        counts, totals = (
            np.bincount(train_nodes, weights, len(is_split))
            for weights in (None, leaf_values)
        )
        node_values = np.where(is_split, totals / counts.clip(1), ensemble.leaves)
        use_parent = is_split & (counts == 0)

        value = node_values[path[0][:, test_idx]]
        sums[1, null_feature_idx] += value.sum(axis=0)
        for parent, child in pairwise(nodes[:, test_idx] for nodes in path):
            index = (node_features[parent], np.arange(len(test_idx)))
            child_value = np.where(use_parent[child], value, node_values[child])
            np.add.at(sums[0], index, child_value - value)
            is_on_path[index], value = True, child_value
        sums[2, null_feature_idx] += value.sum(axis=0)

    feature_idx, row_idx = is_on_path.nonzero()
    columns = [
        examples["date"].take(test_idx[row_idx]),
        names.dictionary.take(feature_idx),
        *sums[:, is_on_path],
    ]
    return pa.table(columns, ["date", "feature", *SUM_COLUMNS])
