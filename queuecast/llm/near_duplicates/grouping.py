"""Group documents whose fingerprints are within a small Hamming distance of each other.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The top levels of the vantage-point
trees are built from a bounded sample and partition the distinct fingerprints into shards. Each fingerprint is
indexed in one shard per tree (`RESIDENT`) and probes shards whose boundaries its search radius overlaps
(`VISITOR`). The sample affects only shard balance, never the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.near_duplicates.components import (
    LINK_SCHEMA,
    connected_components,
    build_spanning_stars,
)
from queuecast.llm.near_duplicates.simhash import simhash
from queuecast.llm.near_duplicates.vantage import ShardIndex, VantageTree, build_bands
from queuecast.llm.sampling import hashed_sample
from queuecast.llm.shards import (
    RESIDENT,
    VISITOR,
    broadcast_if_small,
    search_shards,
    exclude_documents,
)
from queuecast.storage.scratch import materialize, temporary

SAMPLES_PER_SHARD = 32
PAIRS_PER_BATCH = 500_000


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_rows: int = 8192,
    max_sample: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the document's connected component.

    Documents are linked if their fingerprints differ by at most `max_distance` bits. The output has one row per
    input row, including duplicates, and only `doc_id` and the full `text` are read. Null and blank texts have
    fingerprint 0 and are matched like any other. Rows with a null id are not linked and have no component. At
    most `max_sample` fingerprints are sampled to plan shards of about `shard_rows` rows.
    """
    hashed_df = docs.select(
        F.col("doc_id").cast("long"),
        simhash(F.col("text"), shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(
        materialize(hashed_df, "fingerprints"), max_distance, shard_rows, max_sample
    )


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, shard_rows: int, max_sample: int
) -> DataFrame:
    """Group a materialized table of `doc_id` and `fingerprint` as in `group_near_duplicates`."""
    valid_df = fingerprints_df.filter(F.col("doc_id").isNotNull())
    with temporary(
        valid_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct"
    ) as nodes_df:
        roots_df = connected_components(
            _find_near_duplicate_links(nodes_df, max_distance, shard_rows, max_sample)
        )
        resolved_df = nodes_df.join(roots_df, "node", "left").select(
            "fingerprint", F.coalesce("root", "node").alias("root")
        )
        # Materialize so that adaptive query execution can split the join below if it is skewed on one fingerprint.
        components_df = materialize(resolved_df, "classes")
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("root")).alias(
        "component_id"
    )
    return fingerprints_df.join(components_df, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id belong to no group and are kept.
    """
    groups_df = group_near_duplicates(docs, shingle_words, max_distance).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats_df = groups_df.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = component_id) AS leads"), F.count("*").alias("n")
    )
    duplicates_df = materialize(id_stats_df.filter("NOT leads OR n > 1"), "duplicates")
    root_ids_df = duplicates_df.filter("leads").select("doc_id")
    root_docs_df = docs.join(
        broadcast_if_small(root_ids_df, root_ids_df.count()),
        docs["doc_id"] == root_ids_df["doc_id"],
        "semi",
    )
    return exclude_documents(docs, duplicates_df).union(
        root_docs_df.dropDuplicates(["doc_id", "text"])
    )


def _find_near_duplicate_links(
    nodes_df: DataFrame, radius: int, shard_rows: int, max_sample: int
) -> DataFrame:
    """Return links that form the same connected components as the set of all pairs within `radius`."""
    fraction = min(
        SAMPLES_PER_SHARD / shard_rows, max_sample / max(nodes_df.count(), 1)
    )
    sample = _to_fingerprint_array(
        hashed_sample(
            nodes_df.select("fingerprint"), F.col("fingerprint"), fraction, max_sample
        )
    )
    tree_bands = build_bands(radius)
    routing_trees = [
        VantageTree(sample, band, radius, SAMPLES_PER_SHARD) for band in tree_bands
    ]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_index, tree in enumerate(routing_trees):
                assignments = [
                    (leaf * len(routing_trees) + tree_index, role, members)
                    for leaf, residents, visitors in tree.route(
                        _to_fingerprint_array(batch), at_home=True
                    )
                    for role, members in ((RESIDENT, residents), (VISITOR, visitors))
                ]
                shards, roles, members = zip(*assignments)
                counts = [len(indices) for indices in members]
                routed = batch.take(np.concatenate(members)).append_column(
                    "shard", pa.array(np.repeat(shards, counts))
                )
                yield routed.append_column("role", pa.array(np.repeat(roles, counts)))

    def search(
        shard: int, residents: pa.RecordBatch, visitors: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        index = ShardIndex(
            _to_fingerprint_array(residents),
            tree_bands[shard % len(tree_bands)],
            radius,
        )
        resident_nodes = residents["node"].to_numpy()

        def find_pairs() -> Iterator[np.ndarray]:
            for probes in chain([residents], visitors):
                probe_nodes = probes["node"].to_numpy()
                for probe_idx, member_idx in index.close_pairs(
                    _to_fingerprint_array(probes), at_home=probes is residents
                ):
                    pairs = np.array(
                        [probe_nodes[probe_idx], resident_nodes[member_idx]]
                    )
                    yield pairs[:, pairs[0] != pairs[1]]

        return build_spanning_stars(find_pairs(), PAIRS_PER_BATCH)

    routed_df = nodes_df.mapInArrow(
        route_to_shards, "fingerprint long, node long, shard long, role long"
    )
    return (
        search_shards(routed_df, search, LINK_SCHEMA).filter("node != root").distinct()
    )


def _to_fingerprint_array(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
