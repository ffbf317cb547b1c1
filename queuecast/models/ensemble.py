"""Model serialization and batch prediction.

A model is a list of trees whose outputs sum to the prediction; in a trained model, the first tree is a single leaf
holding the mean label. A tree is a list of nodes: the root is at index 0, and the children of node i are at
2i+1 (values below the threshold) and 2i+2. Split nodes have a `feature` and a `threshold`, leaf nodes have only
`leaf`, and unused nodes have no fields set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from queuecast.models.settings import Settings
from queuecast.models.trees import NO_FEATURE, WORKING_SET_SIZE, Splits

NODES_SCHEMA = "array<struct<feature:string,threshold:double,leaf:double>>"
# Sized so that a batch's features stay in the CPU cache while all trees are evaluated.
ROWS_PER_BATCH = 1024


class Model(NamedTuple):
    features: list[str]
    settings: Settings
    seed: int
    trees: pa.ListArray


def to_feature_matrix(
    batch: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    """Convert the feature columns to a float64 array of shape (features, rows), with nulls as NaN."""
    return np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in features], np.float64
    )


def serialize_trees(
    base_score: float,
    splits: Splits,
    leaf_values: np.ndarray,
    edges: np.ndarray,
    features: Sequence[str],
) -> pa.ListArray:
    """Serialize fitted trees, mapping bin indices to thresholds and feature indices to names."""
    positions = np.arange(2 ** (splits.depth + 1) - 1)
    padding = ((0, 0), (0, 2**splits.depth))
    feature_idx = np.pad(splits.feature, padding, constant_values=NO_FEATURE)
    bin_idx = np.pad(splits.cut, padding)
    is_split = feature_idx != NO_FEATURE
    is_used = (positions == 0) | is_split[:, (positions - 1) // 2]
    levels_below = splits.depth - np.log2(positions + 1).astype(int)
    leftmost_leaf = ((positions + 1) << levels_below) - 2**splits.depth
    sizes = (is_used * positions).max(axis=1) + 1
    is_stored = positions < sizes[:, None]

    is_split, is_leaf = is_split[is_stored], (is_used & ~is_split)[is_stored]
    feature_idx = feature_idx[is_stored] * is_split
    bin_idx = bin_idx[is_stored] * is_split
    fields = {
        "feature": pa.array(features, pa.string()).take(
            pa.array(feature_idx, mask=~is_split)
        ),
        "threshold": pa.array(edges[feature_idx, bin_idx], mask=~is_split),
        "leaf": pa.array(leaf_values[:, leftmost_leaf][is_stored], mask=~is_leaf),
    }
    nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    trees = pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), nodes)
    return pa.concat_arrays([pa.array([[{"leaf": base_score}]], trees.type), trees])


class Ensemble:
    """Serialized trees flattened into arrays for vectorized traversal across rows and trees.

    Malformed models can still be scored: a row goes right unless its value is known to be below the threshold,
    and a missing node or a leaf without a finite value contributes 0.
    """

    def __init__(self, trees: pa.ListArray, features: Sequence[str]):
        sizes = pc.list_value_length(trees).fill_null(0).to_numpy().astype(np.intp)
        names, thresholds, leaves = pc.list_flatten(trees).flatten()
        is_split = names.is_valid().to_numpy(zero_copy_only=False)
        node_idx = np.arange(len(names))
        sentinel_idx = len(names)
        offsets = sizes.cumsum() - sizes
        tree_offset = np.repeat(offsets, sizes)[:, None]
        tree_size = np.repeat(sizes, sizes)[:, None]
        right_then_left = 2 * (node_idx[:, None] - tree_offset) + [2, 1]
        children = np.where(
            right_then_left < tree_size, tree_offset + right_then_left, sentinel_idx
        )
        leaves = leaves.to_numpy(zero_copy_only=False)
        columns = pc.index_in(names, pa.array(features, names.type)).fill_null(
            len(features)
        )

        # Leaves point to themselves, and a trailing sentinel leaf represents every missing node.
        self.children = np.append(
            np.where(is_split[:, None], children, node_idx[:, None]),
            [sentinel_idx, sentinel_idx],
        )
        self.columns = np.append(columns.to_numpy().astype(np.intp), 0)
        self.names = pa.concat_arrays([names, pa.nulls(1, names.type)])
        self.thresholds = np.append(thresholds.to_numpy(zero_copy_only=False), 0)
        self.leaves = np.append(np.where(np.isfinite(leaves) & ~is_split, leaves, 0), 0)
        self.roots = np.where(sizes > 0, offsets, sentinel_idx)
        self.depth = int(sizes.max(initial=1)).bit_length() - 1

    def predict(
        self, matrix: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Sum the outputs of the trees in [`start`, `end`) for each column of `matrix`."""
        batches = np.array_split(matrix, matrix.shape[1] // ROWS_PER_BATCH + 1, axis=1)
        return np.concatenate(
            [self._walk(batch, self.roots[start:end]) for batch in batches]
        )

    def steps(self, matrix: np.ndarray, roots: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's node in each tree, level by level, with shape (trees, rows). The iterator is infinite."""
        num_rows = matrix.shape[1]
        # Splits on an unknown feature read the appended row of NaNs.
        flat_values = np.append(matrix, np.full(num_rows, np.nan))
        row_idx = np.arange(num_rows)
        node = np.broadcast_to(roots[:, None], (len(roots), num_rows))
        while True:
            yield node
            is_below = flat_values.take(
                self.columns.take(node) * num_rows + row_idx
            ) < self.thresholds.take(node)
            node = self.children.take(2 * node + is_below)

    def _walk(self, matrix: np.ndarray, roots: np.ndarray) -> np.ndarray:
        predictions = np.zeros(matrix.shape[1])
        trees_per_chunk = WORKING_SET_SIZE // max(matrix.shape[1], 1)
        for start in range(0, len(roots), trees_per_chunk):
            leaf_nodes = next(
                islice(
                    self.steps(matrix, roots[start : start + trees_per_chunk]),
                    self.depth,
                    None,
                )
            )
            # Accumulate one tree at a time so that floating-point results do not depend on the batch size.
            for values in self.leaves.take(leaf_nodes):
                predictions += values
        return predictions
