"""NumPy routines for growing boosted trees on a task's block of rows.

Splits and leaf values follow the regularized squared-loss objective of Chen and Guestrin (KDD 2016).

Features are binned into `codes` with shape (features, rows). The splits of a tree of depth d are two arrays
of 2^d - 1 nodes in level order: a row goes right if its code for `feature` exceeds `cut`. A node that
does not split sends every row left, so each row ends in one of 2^d leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from queuecast.models.settings import Settings

NO_FEATURE, NO_CUT = -1, 255
MIN_SPLIT_GAIN = 1e-6
TINY = np.finfo(np.float32).tiny
# Arrays of about this many elements fit in the CPU cache and are still large enough to amortize call overhead.
WORKING_SET_SIZE = 1 << 15


class Splits(NamedTuple):
    """Split features and bin thresholds. Both arrays are indexed by tree on the first axis and node on the last."""

    feature: np.ndarray
    cut: np.ndarray

    @classmethod
    def none(cls, *shape: int, depth: int) -> Splits:
        shape = (*shape, 2**depth - 1)
        return cls(
            np.full(shape, NO_FEATURE, np.int16), np.full(shape, NO_CUT, np.uint8)
        )

    @property
    def depth(self) -> int:
        return self.feature.shape[-1].bit_length()

    def at(self, *index) -> Splits:
        return Splits(self.feature[index], self.cut[index])


def get_level_slice(level: int) -> slice:
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def get_edge_quantiles(bins: int) -> np.ndarray:
    """Return the bin edge quantiles, spaced more densely in the tails, where the largest series fall."""
    if not 2 <= bins <= NO_CUT + 1:
        raise ValueError(f"need 2 to {NO_CUT + 1} bins, got {bins}")
    return np.sin(np.arange(1, bins) / bins * np.pi / 2) ** 2


def compute_bin_edges(matrix: np.ndarray, bins: int) -> np.ndarray:
    return np.quantile(matrix, get_edge_quantiles(bins), axis=1).T


def encode(matrix: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin code: the number of edges at or below it."""
    return np.array(
        [np.searchsorted(*feature, side="right") for feature in zip(edges, matrix)],
        np.uint8,
    )


def compute_leaf_values(
    residual_sum, row_count, learning_rate, reg_lambda, reg_alpha
) -> np.ndarray:
    """Return the regularized mean residual scaled by the learning rate, or 0 for an empty leaf."""
    thresholded_sum = np.sign(residual_sum) * np.maximum(
        np.abs(residual_sum) - reg_alpha, 0
    )
    return learning_rate * thresholded_sum / (np.maximum(row_count, 1) + reg_lambda)


def sample_columns(num_features: int, settings: Settings, seed: int) -> np.ndarray:
    """Sample the features for each tree. A tree's sample is the same in every task and for any number of trees."""
    shuffled = (
        np.random.default_rng(seed)
        .random((settings.n_estimators, num_features))
        .argsort(axis=1)
    )
    return np.sort(
        shuffled[:, : max(1, int(num_features * settings.colsample_bytree))], axis=1
    )


def find_leaves(codes: np.ndarray, splits: Splits) -> np.ndarray:
    """Return the leaf index of every row in every tree, with shape (trees, rows).

    Evaluating all nodes on all rows and combining the results bottom-up needs only byte-wide vector
    operations. For shallow trees that is several times faster than traversing each row's path.
    """
    leaves = np.zeros(
        (len(splits.feature), codes.shape[1]), np.min_scalar_type(2**splits.depth)
    )
    batch_size = max(1, WORKING_SET_SIZE // codes.shape[1])
    for start in range(0, len(leaves) if splits.depth else 0, batch_size):
        feature, cut = splits.at(slice(start, start + batch_size))
        goes_right = (codes[feature] > cut[:, :, None]).view(np.uint8)
        subtree_leaves = goes_right[:, get_level_slice(splits.depth - 1)].astype(
            leaves.dtype
        )
        for height in range(1, splits.depth):
            left = subtree_leaves[:, 0::2]
            right = subtree_leaves[:, 1::2] + 2**height
            subtree_leaves = left + goes_right[
                :, get_level_slice(splits.depth - 1 - height)
            ] * (right - left)
        leaves[start : start + batch_size] = subtree_leaves[:, 0]
    return leaves


def fit_boosted_trees(
    codes: Sequence[np.ndarray],
    residuals: Sequence[np.ndarray],
    model_settings: Sequence[Settings],
    splits: Splits,
    columns: Sequence[np.ndarray],
) -> np.ndarray:
    """Fit several small boosted models in one vectorized batch, each on its own codes and initial residuals.

    `columns` lists the features sampled for each tree. Fills `splits`, shape (trees, models, nodes), in place
    and returns the leaf values.
    """
    model_ids = np.repeat(
        np.arange(len(model_settings)), [len(residual) for residual in residuals]
    )
    codes, residual, row_indices = (
        np.concatenate(codes, axis=1),
        np.concatenate(residuals),
        np.arange(len(model_ids)),
    )
    params = Settings(*(np.array(values)[:, None] for values in zip(*model_settings)))
    penalties = np.array([params.reg_alpha, params.reg_lambda], np.float32)[:, :, 0]
    bins = int(codes.max()) + 1
    has_uniform_penalties = (penalties == penalties[:, :1]).all()
    values = np.zeros((len(splits.feature), len(model_settings), 2**splits.depth))
    for tree_idx, (sampled_cols, leaf_values) in enumerate(zip(columns, values)):
        bin_indices, node_ids, is_active = (
            _compute_histogram_indices(codes[sampled_cols], bins),
            model_ids,
            params.max_depth > 0,
        )
        # One complex sum per bin gives both the residual sum (real part) and the row count (imaginary part).
        packed_weights = residual.astype(np.complex64) + 1j
        for level in range(splits.depth):
            active_model_ids = is_active.nonzero()[0]
            if not len(active_model_ids):
                node_ids = node_ids << (splits.depth - level)
                break
            cumulative = _compute_cumulative_totals(
                _build_histograms(
                    bin_indices, bins, packed_weights, node_ids, is_active.ravel()
                )
            )
            node_penalties = (
                penalties[:, 0]
                if has_uniform_penalties
                else penalties[:, active_model_ids].repeat(len(sampled_cols), axis=1)
            )
            best_column, best_cut, gain = _find_best_splits(cumulative, *node_penalties)
            (feature, cut), should_split = (
                splits.at(tree_idx, slice(None), get_level_slice(level)),
                gain > MIN_SPLIT_GAIN,
            )
            feature[is_active] = np.where(
                should_split, sampled_cols[best_column], NO_FEATURE
            )
            cut[is_active] = np.where(should_split, best_cut, NO_CUT)
            row_codes = codes.take(
                (feature.astype(np.intp) * len(row_indices)).take(node_ids)
                + row_indices
            )
            node_ids = 2 * node_ids + (row_codes > cut.take(node_ids))
            is_active = (
                (feature != NO_FEATURE) & (params.max_depth > level + 1)
            ).repeat(2, axis=1)
        sums, counts = (
            np.bincount(node_ids, weights, leaf_values.size).reshape(leaf_values.shape)
            for weights in (residual, None)
        )
        leaf_values[:] = compute_leaf_values(
            sums, counts, params.learning_rate, params.reg_lambda, params.reg_alpha
        )
        residual -= leaf_values.take(node_ids)
    return values


def _compute_histogram_indices(codes: np.ndarray, bins: int) -> np.ndarray:
    """Return each value's index into a flattened (bins, features) histogram, with shape (rows, features).

    The indices are reread at every level, so they use the smallest possible dtype to stay in the CPU cache.
    """
    index_dtype = np.min_scalar_type(bins * len(codes))
    return (
        codes.astype(index_dtype) * len(codes)
        + np.arange(len(codes), dtype=index_dtype)[:, None]
    ).T.copy()


def _build_histograms(
    bin_indices: np.ndarray,
    bins: int,
    weights: np.ndarray,
    node_ids: np.ndarray,
    is_active: np.ndarray,
) -> np.ndarray:
    """Sum the weights for each active node, with shape (nodes, bins, features). Rows in finished leaves are skipped."""
    slots = is_active.cumsum()
    num_features = bin_indices.shape[1]
    histograms = np.zeros((slots[-1], bins, num_features), np.complex64)
    offsets = (slots - 1) * (bins * num_features)
    active_rows = is_active.take(node_ids).nonzero()[0]
    offsets = offsets.astype(np.min_scalar_type(histograms.size))
    batch_size = max(1, WORKING_SET_SIZE // num_features)
    for start in range(0, len(active_rows), batch_size):
        rows = active_rows[start : start + batch_size]
        flat_indices = offsets.take(node_ids.take(rows)).repeat(num_features)
        flat_indices += bin_indices.take(rows, axis=0).ravel()
        np.add.at(
            histograms.ravel(),
            flat_indices.astype(np.intp),
            weights.take(rows).repeat(num_features),
        )
    return histograms


def _compute_cumulative_totals(histograms: np.ndarray) -> np.ndarray:
    """Return cumulative residual sums and row counts over the bins, with shape (2, bins, nodes, features).

    Moving the bin axis forward lets all later steps operate on long contiguous runs of memory.
    """
    by_bin = histograms.swapaxes(0, 1)
    if histograms.size < WORKING_SET_SIZE // 4:
        cumulative = by_bin.cumsum(axis=0)
    else:
        cumulative = by_bin.copy()
        for previous, current in pairwise(cumulative.view(np.float32)):
            current += previous
    return np.array([cumulative.real, cumulative.imag])


def _find_best_splits(
    cumulative: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature, cut and gain of each node's best split. Penalties are given per node and feature."""
    shape = cumulative.shape[1:]
    cumulative = cumulative.reshape(2, cumulative.shape[1], -1)
    score = _score(*(cumulative[:, -1:] - cumulative), l1, l2)
    score += _score(*cumulative, l1, l2)
    score = score.reshape(shape)
    node_indices = np.arange(shape[1])
    # The last cut sends every row left, so its score is the no-split baseline.
    gains = score.max(axis=0) - score[-1]
    best_column = gains.argmax(axis=1)
    return (
        best_column,
        score[:, node_indices, best_column].argmax(axis=0),
        gains[node_indices, best_column],
    )


def _score(
    sums: np.ndarray, counts: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> np.ndarray:
    """Return the loss reduction at the optimal leaf value. Overwrites `sums` and `counts` for speed."""
    score = np.abs(sums, out=sums)
    np.maximum(score, l1, out=score)
    score -= l1
    score *= score
    counts += l2 + TINY
    score /= counts
    return score
