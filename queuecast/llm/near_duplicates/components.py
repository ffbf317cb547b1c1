"""Connected components by repeated local contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.storage.scratch import materialize, temporary

LINK_SCHEMA = "node long, root long"
LINKS_PER_TASK = 1_000_000


def connected_components(
    links_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return every `node` in the edge list (`node`, `root`), with the smallest node in its component as `root`.

    Links are partitioned evenly regardless of node degree, and each task contracts its partition to star graphs.
    A node that appears in several partitions links their roots, forming a smaller graph for the next pass.
    """
    with temporary(links_df, "links") as stored_df:
        num_tasks = -(-stored_df.count() // links_per_task)
        if num_tasks <= 1:
            return materialize(
                stored_df.coalesce(1).mapInArrow(_contract_links, LINK_SCHEMA),
                "components",
            )
        stars_df = stored_df.repartitionByRange(num_tasks, "node", "root").mapInArrow(
            _contract_links, LINK_SCHEMA
        )
        # A node has at most one row from each task.
        node_window = Window.partitionBy("node").orderBy("root")
        window_cols = {
            "parent": F.first("root").over(node_window),
            "is_first": F.row_number().over(node_window) == 1,
        }
        with temporary(stars_df.withColumns(window_cols), "stars") as parents_df:
            root_links_df = (
                parents_df.filter("root != parent")
                .selectExpr("root AS node", "parent AS root")
                .distinct()
            )
            parent_roots_df = connected_components(root_links_df, links_per_task).toDF(
                "parent", "top"
            )
            resolved_df = parents_df.filter("is_first").join(
                parent_roots_df, "parent", "left"
            )
            return materialize(
                resolved_df.select("node", F.coalesce("top", "parent").alias("root")),
                "components",
            )


def build_spanning_stars(
    pair_batches: Iterable[np.ndarray], max_pairs: float = np.inf
) -> Iterator[pa.RecordBatch]:
    """Yield links from each node to the smallest node it reaches, given batches of pairs with shape (2, n).

    The links preserve connectivity, but their count scales with the number of nodes rather than pairs. About
    `max_pairs` pairs are buffered at a time.
    """
    buffer, num_pairs = [], 0
    for batch in pair_batches:
        buffer.append(batch)
        num_pairs += batch.shape[1]
        if num_pairs >= max_pairs:
            yield _link_nodes_to_roots(np.hstack(buffer))
            buffer, num_pairs = [], 0
    if num_pairs:
        yield _link_nodes_to_roots(np.hstack(buffer))


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return build_spanning_stars(
        np.array([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    )


def _link_nodes_to_roots(pairs: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[root]})
