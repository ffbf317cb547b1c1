"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints, for finding all pairs within a Hamming radius.

Distances between unrelated fingerprints concentrate around 32 bits, so a single tree over all bits must search
both branches for two in three queries. Instead, each tree measures distance on one band of bits. Two
fingerprints within the radius differ by at most one bit in some band, which tightens that tree's triangle
inequality bound so that only one in three queries searches both branches. Both approaches are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

ALL_BITS = (1 << 64) - 1
NUM_VANTAGE_CANDIDATES = 4
LEAF_SIZE = 96
PROBES_PER_BATCH = 2048
NO_POINTS = np.zeros(0, np.intp)


class Band(NamedTuple):
    """A bit mask and the Hamming search radius (`reach`) within the masked bits."""

    mask: int
    reach: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask)).astype(
            np.int16
        )


class Split(NamedTuple):
    """An internal node. Points within `boundary` of `vantage` go to child `inner`, and the rest to `inner + 1`."""

    band: Band
    vantage: np.uint64
    boundary: int
    inner: int


def build_bands(radius: int) -> list[Band]:
    """Build disjoint bands such that any pair within `radius` is within the search radius of at least one band."""
    radii = [1] * ((radius + 1) // 2) + [0] * (1 - radius % 2)
    edges = [64 * index // len(radii) for index in range(len(radii) + 1)]
    return [
        Band((1 << high) - (1 << low), band_radius)
        for (low, high), band_radius in zip(pairwise(edges), radii)
    ]


class VantageTree:
    """A tree over distinct points for finding pairs within `radius` overall and within `band.reach` in `band`."""

    def __init__(self, points: np.ndarray, band: Band, radius: int, leaf_points: int):
        # Near-duplicates can be identical within the band, in which case only the full distance separates them.
        metrics = (band, Band(ALL_BITS, radius))
        self.splits: dict[int, Split] = {}
        stack = [(0, points)]
        while stack:
            node, members = stack.pop()
            if len(members) > leaf_points:
                split = self.splits[node] = Split(
                    *_find_best_split(members, metrics), inner=2 * len(self.splits) + 1
                )
                is_inside = (
                    split.band.distances(members, split.vantage) <= split.boundary
                )
                stack += [
                    (split.inner, members[is_inside]),
                    (split.inner + 1, members[~is_inside]),
                ]

    def route(
        self, points: np.ndarray, at_home: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each leaf reached, with the indices of points assigned to it (residents) and probing it (visitors).

        By the triangle inequality, a point can only match across a boundary if it is within `band.reach` of it.
        In a self-join (`at_home`), only the inner point of a pair split by a boundary needs to probe across it.
        """
        all_indices = np.arange(len(points))
        stack = [
            (0, all_indices, NO_POINTS) if at_home else (0, NO_POINTS, all_indices)
        ]
        while stack:
            node, residents, visitors = stack.pop()
            if not len(residents) + len(visitors):
                continue
            if node not in self.splits:
                yield node, residents, visitors
                continue
            band, vantage, boundary, inner = self.splits[node]
            resident_margins = band.distances(points[residents], vantage) - boundary
            visitor_margins = band.distances(points[visitors], vantage) - boundary
            near_boundary = residents[
                (-band.reach < resident_margins) & (resident_margins <= 0)
            ]
            outer_visitors = np.concatenate(
                [visitors[visitor_margins > -band.reach], near_boundary]
            )
            stack.append(
                (
                    inner,
                    residents[resident_margins <= 0],
                    visitors[visitor_margins <= band.reach],
                )
            )
            stack.append((inner + 1, residents[resident_margins > 0], outer_visitors))


class ShardIndex:
    """A vantage-point tree over one shard, with leaves small enough for brute-force comparison."""

    def __init__(self, points: np.ndarray, band: Band, radius: int):
        self.points, self.radius = points, radius
        self.tree = VantageTree(points, band, radius, LEAF_SIZE)
        self.members = {
            leaf: residents
            for leaf, residents, _ in self.tree.route(points, at_home=True)
        }

    def close_pairs(
        self, probes: np.ndarray, at_home: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe indices, point indices) for pairs within the radius, in batches of bounded size."""
        for leaf, residents, visitors in self.tree.route(probes, at_home):
            members = self.members[leaf]
            leaf_probes = np.concatenate([residents, visitors])
            for start in range(0, len(leaf_probes), PROBES_PER_BATCH):
                batch = leaf_probes[start : start + PROBES_PER_BATCH]
                probe_idx, member_idx = np.nonzero(
                    np.bitwise_count(probes[batch, None] ^ self.points[members])
                    <= self.radius
                )
                yield batch[probe_idx], members[member_idx]


def _find_best_split(
    points: np.ndarray, metrics: tuple[Band, ...]
) -> tuple[Band, np.uint64, int]:
    """Return the best band, vantage point and boundary, scored by pruned comparisons and split balance."""
    candidates = []
    for band in metrics:
        for vantage in points[:: -(-len(points) // NUM_VANTAGE_CANDIDATES)]:
            cum_counts = np.bincount(band.distances(points, vantage)).cumsum()
            balance = cum_counts * (len(points) - cum_counts)
            boundary = int(balance.argmax())
            num_inner_only = (
                cum_counts[boundary - band.reach] if boundary >= band.reach else 0
            )
            num_outer_only = (
                len(points)
                - cum_counts[min(boundary + band.reach, len(cum_counts) - 1)]
            )
            num_pruned = (
                num_inner_only * (len(points) - cum_counts[boundary])
                + num_outer_only * cum_counts[boundary]
            )
            candidates.append(
                (num_pruned + balance[boundary] / 4, (band, vantage, boundary))
            )
    return max(candidates, key=lambda candidate: candidate[0])[1]
