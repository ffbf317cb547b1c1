"""Level-wise, histogram-based tree growth, and histogram construction from a block of rows.

Histograms have shape (2, nodes, features, bins) and hold residual sums, then row counts. They are additive
across blocks, so the trained model does not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from queuecast.models.settings import Settings
from queuecast.models.trees import (
    MIN_SPLIT_GAIN,
    NO_FEATURE,
    Splits,
    compute_leaf_values,
    get_level_slice,
    sample_columns,
)


class HistogramRequest(NamedTuple):
    """The histograms a model needs next: those of the `wanted` nodes at `level`, for the features in `columns`.

    Residuals are quantized to multiples of `quantum`, which is just coarse enough for all sums to be exact. Row
    counts are the same at every root, so only the sums are needed when `knows_counts` is set.
    """

    level: int
    wanted: np.ndarray
    columns: np.ndarray
    quantum: float
    knows_counts: bool = False


class BoosterProgress(NamedTuple):
    """Model state sent to a task: the trees added since the residuals were stored, with the unfinished tree last."""

    trees: Splits
    values: np.ndarray
    request: HistogramRequest

    def question(self) -> tuple:
        """Return a grouping key shared by models that request the same histograms over the same rows."""
        level, requested_nodes, columns, *rest = self.request
        upper_splits = self.trees.at(-1, slice(2**level - 1))
        return (
            level,
            *rest,
            *(array.tobytes() for array in (requested_nodes, columns, *upper_splits)),
        )


class Booster:
    """Training state of a model. `totals`, shape (2, trees, leaves), holds per-leaf residual sums and row counts."""

    def __init__(
        self,
        settings: Settings,
        features: int,
        seed: int,
        quantum: float,
        shrink_first: bool = True,
    ):
        num_trees = settings.n_estimators
        num_leaves = 2**settings.max_depth
        self.arguments = (settings, features, seed, quantum, shrink_first)
        self.rates = np.array(
            [
                [settings.learning_rate if tree or shrink_first else 1.0]
                for tree in range(num_trees)
            ]
        )
        self.settings = settings
        self.quantum = quantum
        self.columns = sample_columns(features, settings, seed)
        self.splits = Splits.none(num_trees, depth=settings.max_depth)
        self.totals = np.zeros((2, num_trees, num_leaves))
        self.root_counts: dict[int, np.ndarray] = {}
        self._begin_tree(0)

    @property
    def is_done(self) -> bool:
        return self.tree == self.settings.n_estimators

    def request(self) -> HistogramRequest:
        columns = self.columns[self.tree]
        has_cached_counts = not self.level and self.root_counts.keys() >= set(
            columns.tolist()
        )
        return HistogramRequest(
            self.level, self.wanted, columns, self.quantum, has_cached_counts
        )

    def values(self, trees: int | slice) -> np.ndarray:
        settings = self.settings
        return compute_leaf_values(
            *self.totals[:, trees],
            self.rates[trees],
            settings.reg_lambda,
            settings.reg_alpha,
        )

    def advance(self, histograms: np.ndarray) -> None:
        """Split the current level. Only each smaller child is requested; histogram subtraction gives its sibling."""
        if not self.level:
            for column, counts in zip(
                self.columns[self.tree].tolist(), histograms[1, 0]
            ):
                counts[:] = self.root_counts.setdefault(column, counts)
        cumulative = histograms.cumsum(axis=3)
        nodes = self.wanted
        if self.level:
            cumulative = np.concatenate([cumulative, self.parents - cumulative], axis=1)
            nodes = np.concatenate([nodes, nodes ^ 1])
        scores = self._score(*cumulative)
        scores += self._score(*(cumulative[:, :, :1, -1:] - cumulative))
        column, cut = np.divmod(
            scores.reshape(len(nodes), -1).argmax(axis=1), scores.shape[2]
        )
        # The last cut sends every row left, so its score is the no-split baseline.
        (split_idx,) = np.nonzero(
            scores[np.arange(len(nodes)), column, cut] - scores[:, 0, -1]
            > MIN_SPLIT_GAIN
        )

        features, cuts = self.splits.at(self.tree, get_level_slice(self.level))
        features[nodes[split_idx]], cuts[nodes[split_idx]] = (
            self.columns[self.tree, column[split_idx]],
            cut[split_idx],
        )
        left_totals = cumulative[:, split_idx, column[split_idx], cut[split_idx]]
        right_totals = cumulative[:, split_idx, 0, -1] - left_totals
        child_totals = self.totals[
            :, self.tree, :: 2 ** (self.settings.max_depth - self.level - 1)
        ]
        child_totals[:, 2 * nodes] = cumulative[:, :, 0, -1]
        (
            child_totals[:, 2 * nodes[split_idx]],
            child_totals[:, 2 * nodes[split_idx] + 1],
        ) = (left_totals, right_totals)

        self.level += 1
        self.wanted, self.parents = (
            2 * nodes[split_idx] + (right_totals[1] < left_totals[1]),
            cumulative[:, split_idx],
        )
        if self.level == self.settings.max_depth or not len(split_idx):
            self._begin_tree(self.tree + 1)

    def _begin_tree(self, tree_idx: int) -> None:
        self.tree, self.level, self.wanted, self.parents = (
            tree_idx,
            0,
            np.zeros(1, np.intp),
            None,
        )

    def _score(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the loss reduction at the optimal leaf value, given residual sums and row counts."""
        score = np.abs(sums)
        score -= self.settings.reg_alpha
        score.clip(0, out=score)
        score *= score
        score /= counts + (self.settings.reg_lambda + np.finfo(float).tiny)
        return score


class BinnedBlock:
    """A task's binned rows, stored as `codes` with shape (features, rows)."""

    def __init__(self, codes: np.ndarray, bins: int):
        self.codes, self.bins = codes, bins
        self.counted: dict[int, np.ndarray] = {}
        self.walked: dict[bytes, np.ndarray] = {}

    def bin_counts(self, column: int) -> np.ndarray:
        """Return a feature's row count per bin, cached because it is the same at the root of every tree."""
        if column not in self.counted:
            self.counted[column] = np.bincount(self.codes[column], minlength=self.bins)
        return self.counted[column]

    def descend(
        self, tree: Splits, levels: range, node_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's node after traversing `levels` of a tree, starting from `node_ids` or the root."""
        node_ids = (
            np.zeros(self.codes.shape[1], np.min_scalar_type(2**tree.depth))
            if node_ids is None
            else node_ids
        )
        for level in levels:
            goes_right = np.zeros(len(node_ids), bool)
            for node_id, (feature, cut) in enumerate(
                zip(*tree.at(get_level_slice(level)))
            ):
                if feature != NO_FEATURE:
                    goes_right |= (node_ids == node_id) & (self.codes[feature] > cut)
            node_ids = node_ids + node_ids + goes_right
        return node_ids

    def leaves(self, tree: Splits) -> np.ndarray:
        """Return each row's leaf index, cached across all models that have a tree with these splits."""
        cache_key = tree.feature.tobytes() + tree.cut.tobytes()
        if cache_key not in self.walked:
            self.walked[cache_key] = self.descend(tree, range(tree.depth))
        return self.walked[cache_key]

    def remaining(
        self, residual: np.ndarray, trees: Splits, values: np.ndarray
    ) -> np.ndarray:
        """Return `residual` minus the predictions of the `trees` that already have leaf `values`."""
        for tree_idx, leaf_values in enumerate(values):
            residual = residual - leaf_values.take(self.leaves(trees.at(tree_idx)))
        return residual

    def count(
        self,
        histograms: np.ndarray,
        models: Sequence[BoosterProgress],
        residuals: Sequence[np.ndarray],
    ) -> None:
        """Accumulate `histograms`, shape (pairs, features, nodes * bins), for models that share a request.

        The weights are each model's residuals, followed by ones for the row counts. They are summed in pairs, as
        the real and imaginary parts of a complex number. Rows outside the requested nodes (most rows, below the
        root) are filtered out before any residuals are updated.
        """
        (trees, _, request), block = models[0], self
        if request.level:
            node_ids = self.descend(trees.at(-1), range(request.level))
            is_requested = np.zeros(len(node_ids), bool)
            offsets = np.zeros(
                2**request.level, np.min_scalar_type(histograms.shape[-1] - 1)
            )
            for position, node_id in enumerate(request.wanted.tolist()):
                offsets[node_id] = position * self.bins
                is_requested |= node_ids == node_id
            (row_indices,) = is_requested.nonzero()
            block = BinnedBlock(self.codes.take(row_indices, axis=1), self.bins)
            offsets, residuals = offsets.take(node_ids.take(row_indices)), [
                residual.take(row_indices) for residual in residuals
            ]
        updated_residuals = (
            block.remaining(residual, model.trees, model.values)
            for model, residual in zip(models, residuals)
        )
        weight_arrays = [
            np.rint(residual / request.quantum) * request.quantum
            for residual in updated_residuals
        ]
        if not request.knows_counts:
            weight_arrays.append(np.ones(block.codes.shape[1]))
        updates = [
            (histogram, _as_complex(*pair))
            for histogram, *pair in zip(
                histograms, weight_arrays[::2], weight_arrays[1::2]
            )
        ]
        if len(weight_arrays) % 2:
            updates.append((histograms[len(updates)].real, weight_arrays[-1]))
        for feature_idx, column in enumerate(request.columns):
            bin_indices = (
                offsets + block.codes[column] if request.level else block.codes[column]
            ).astype(np.intp)
            for histogram, weights in updates:
                np.add.at(histogram[feature_idx], bin_indices, weights)

    def grow(self, booster: Booster, residual: np.ndarray) -> None:
        """Train a model to completion when all of its training rows are in this block."""
        depth = booster.settings.max_depth
        for tree_idx in range(booster.settings.n_estimators):
            tree = booster.splits.at(tree_idx)
            view = TreeBlockView(self, booster.request(), residual)
            node_ids = self.descend(tree, range(0))
            for level in range(depth):
                if booster.tree == tree_idx:
                    booster.advance(view.histograms(booster.request(), node_ids))
                node_ids = self.descend(tree, range(level, level + 1), node_ids)
            residual = residual - booster.values(tree_idx).take(node_ids)


class TreeBlockView:
    """A per-tree view of a block: the tree's sampled features and the quantized residuals.

    Large nodes are aggregated two features at a time, in a joint histogram whose marginals give each feature's.
    """

    def __init__(
        self, block: BinnedBlock, request: HistogramRequest, residual: np.ndarray
    ):
        self.block = block
        self.bins = block.bins
        self.codes = block.codes[request.columns]
        self.weights = np.rint(residual / request.quantum) * request.quantum
        # With an odd number of features, the middle one is in two pairs.
        num_pairs = -(-len(self.codes) // 2)
        self.pairs = (
            self.codes[:num_pairs] * np.uint16(self.bins) + self.codes[-num_pairs:]
        )

    def histograms(self, request: HistogramRequest, node_ids: np.ndarray) -> np.ndarray:
        """Build the histograms for `request`, given each row's node at the requested level."""
        if not request.level:
            counts = [
                self.block.bin_counts(column) for column in request.columns.tolist()
            ]
            return np.array([self._totals(None, [self.weights]), [counts]])
        rows_by_node = (
            np.flatnonzero(node_ids == node_id) for node_id in request.wanted.tolist()
        )
        return np.stack(
            [
                self._totals(rows, [self.weights.take(rows), None])
                for rows in rows_by_node
            ],
            axis=1,
            dtype=float,
        )

    def _totals(
        self, rows: np.ndarray | None, weight_arrays: list[np.ndarray | None]
    ) -> np.ndarray:
        """Sum each weight array by feature and bin over `rows` (all if None). A None weight array counts rows."""
        num_features = len(self.codes)
        bins = self.bins
        is_large = len(weight_arrays[0]) >= self.bins**2
        codes = self.pairs if is_large else self.codes
        codes = codes if rows is None else codes.take(rows, axis=1)
        if not is_large:
            bin_indices = (codes + bins * np.arange(num_features)[:, None]).ravel()
            tiled = (
                weights if weights is None else np.tile(weights, num_features)
                for weights in weight_arrays
            )
            return np.reshape(
                [
                    np.bincount(bin_indices, weights, num_features * bins)
                    for weights in tiled
                ],
                (-1, num_features, bins),
            )

        totals = np.empty((len(weight_arrays), num_features, bins))
        for pair_idx, pair_codes in enumerate(codes):
            bin_indices = pair_codes.astype(np.intp)
            for histogram, row_weights in zip(totals, weight_arrays):
                joint = np.bincount(bin_indices, row_weights, bins**2).reshape(
                    bins, bins
                )
                histogram[pair_idx], histogram[pair_idx - len(codes)] = np.einsum(
                    "ab->a", joint
                ), np.einsum("ab->b", joint)
        return totals


def _as_complex(real: np.ndarray, imaginary: np.ndarray) -> np.ndarray:
    result = np.empty(len(real), complex)
    result.real, result.imag = real, imaginary
    return result
