import re
import string

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from queuecast.llm.near_duplicates.components import LINK_SCHEMA, connected_components
from queuecast.llm.near_duplicates.grouping import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from queuecast.llm.near_duplicates.vantage import (
    ALL_BITS,
    Band,
    ShardIndex,
    VantageTree,
    build_bands,
)
from tests.helpers import values
from tests.llm.corpus import generate_text, table

ORIGINAL_TEXT = generate_text("original", 3000)
EDGE_CASE_ROWS = [
    (5, ORIGINAL_TEXT),
    (5, ORIGINAL_TEXT),
    (7, ORIGINAL_TEXT.upper().replace(" ", "\t\x0b ")),
    (9, f"{ORIGINAL_TEXT} more"),
    (None, ORIGINAL_TEXT),
    (-3, None),
    (2, ""),
    (4, " \n"),
    (10, "É two\xa0words"),
    (11, "é two\xa0words"),
    (12, generate_text("long", 70_000)),
]


def reference_simhash(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_points(count: int) -> np.ndarray:
    """Generate fingerprints as random walks of a few bit flips per step, plus a dense cluster varying in only 12 bits."""
    rng = np.random.default_rng(1)
    points = rng.integers(2**64, size=count, dtype=np.uint64)
    for index in range(1, count):
        if index % 7:
            flip_mask = sum(
                1 << int(bit)
                for bit in rng.choice(64, rng.integers(1, 7), replace=False)
            )
            points[index] = points[index - 1] ^ np.uint64(flip_mask)
    dense_cluster = points[0] ^ rng.integers(2**12, size=count // 2, dtype=np.uint64)
    return rng.permutation(np.unique([*points, *dense_cluster]))


def reference_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, propagated := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = propagated
    return labels


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 6])
def test_sharded_trees_find_exactly_the_pairs_within_radius(radius):
    points, pairs = make_clustered_points(900), set()
    for band in build_bands(radius):
        for _, members, cross_shard_probes in VantageTree(
            points[:100], band, radius, 20
        ).route(points, at_home=True):
            assert len(members) < len(points) / 3
            index = ShardIndex(points[members], band, radius)
            for probes in (members, cross_shard_probes):
                for probe_idx, member_idx in index.close_pairs(
                    points[probes], at_home=probes is members
                ):
                    pairs |= set(
                        map(frozenset, zip(probes[probe_idx], members[member_idx]))
                    )
    assert pairs == set(
        map(
            frozenset,
            zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= radius)),
        )
    )


def test_triangle_inequality_prunes_most_shards_and_banding_prunes_more():
    points = np.random.default_rng(2).integers(2**64, size=8192, dtype=np.uint64)

    def compute_fan_out(band: Band) -> float:
        shards = VantageTree(points, band, 4, leaf_points=len(points) // 256).route(
            points, at_home=True
        )
        return sum(
            len(cross_shard_probes) for _, _, cross_shard_probes in shards
        ) / len(points)

    assert (
        2 * sum(map(compute_fan_out, build_bands(4)))
        < compute_fan_out(Band(ALL_BITS, 4))
        < 256 / 4
    )


def test_groups_across_many_shards_match_brute_force(spark):
    points = make_clustered_points(700)
    fingerprints_df = table(
        spark,
        list(enumerate(points.view(np.int64).tolist())),
        "doc_id long, fingerprint long",
    )
    groups_df = group_fingerprints(
        fingerprints_df, max_distance=4, shard_rows=64, max_sample=400
    ).orderBy("doc_id")
    assert values(groups_df, "component_id") == list(
        reference_connected_components(np.bitwise_count(points[:, None] ^ points) <= 4)
    )


def test_connected_components_converge_over_multiple_passes(spark):
    path = np.random.default_rng(3).permutation(60).tolist()
    edges = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 130))]
    components = dict(
        values(
            connected_components(table(spark, edges, LINK_SCHEMA), links_per_task=25)
        )
    )
    assert components == {
        node: 0 if node < 100 else 100 for edge in edges for node in edge
    }


def test_edge_case_rows_get_expected_fingerprints_and_groups(spark):
    groups = values(
        group_near_duplicates(
            table(spark, EDGE_CASE_ROWS, clashing="fingerprint component_id node")
        )
    )
    expected_components = {
        5: 5,
        7: 5,
        9: 5,
        None: None,
        -3: -3,
        2: -3,
        4: -3,
        10: 10,
        11: 11,
        12: 12,
    }
    assert len(groups) == len(EDGE_CASE_ROWS)
    assert {
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in groups
    } == {
        (doc_id, reference_simhash(text), expected_components[doc_id])
        for doc_id, text in EDGE_CASE_ROWS
    }


def test_deduplication_keeps_one_document_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        table(spark, EDGE_CASE_ROWS, clashing="leads n")
    )
    assert values(deduplicated_df.orderBy("doc_id"), "doc_id", "leads") == [
        (doc_id, "extra") for doc_id in (None, -3, 5, 10, 11, 12)
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
