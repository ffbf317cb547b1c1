"""Build and query an inverted multi-index for approximate nearest neighbour search.

Consecutive cells are grouped into shards of bounded size, and oversized cells are salted across several shards.
Each query selects its probe cells once, is replicated to every shard containing any of them, and is compared
only with the entries in those cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.batches import expand_ranges, find_run_boundaries
from queuecast.llm.neighbours.cells import Codebooks
from queuecast.llm.sampling import hashed_sample
from queuecast.llm.shards import RESIDENT, VISITOR, search_shards
from queuecast.operators.ranking import top_rows
from queuecast.sources.literals import create_empty_df
from queuecast.storage.scratch import materialize

ROWS_PER_CELL = 16
# Caps the cell size table, which is broadcast to every task, at about a million entries.
MAX_CENTROIDS = 1024
MAX_SHARD_VALUES = 1 << 22
# Sized so that a batch of vector differences fits in the CPU cache.
VALUES_PER_BATCH = 1 << 15
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"
SHARDED_VECTOR_SCHEMA = (
    "shard long, role long, vec_id long, embedding array<double>, cells array<long>"
)


class MultiIndex(NamedTuple):
    """An index of `entries` with their cell assignments and cell sizes. `share` is the fraction reranked per query."""

    entries: DataFrame
    dimensions: int
    codebooks: Codebooks
    cell_sizes: np.ndarray
    share: float


def build_index(
    vectors: DataFrame,
    max_sample: int = 20_000,
    count: int = 10,
    recall: float = 0.98,
    seed: int = 0,
) -> MultiIndex | None:
    """Index all valid (`vec_id`, `embedding`) rows, or return None if there are none.

    Centroids are trained on at most `max_sample` rows. The same sample is used to calibrate the search depth
    against brute force, targeting `recall` for the `count` nearest neighbours. A row is invalid if its id is
    null, or if its vector is null, is all zeros, contains a null or non-finite value, or differs from the most
    common length. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    most_common_size = (
        valid_df.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if most_common_size is None:
        return None
    dimensions, num_rows = most_common_size
    valid_df = valid_df.filter(F.size("embedding") == dimensions)
    sample = _to_embedding_matrix(
        hashed_sample(
            valid_df, F.struct("vec_id", "embedding"), max_sample / num_rows, max_sample
        ),
        dimensions,
    )
    sample = (
        sample
        if len(sample)
        else _to_embedding_matrix(valid_df.limit(1).toArrow(), dimensions)
    )
    codebooks = Codebooks.train(
        sample, min(MAX_CENTROIDS, math.isqrt(num_rows // ROWS_PER_CELL) + 1), seed
    )

    @F.arrow_udf("long")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            codebooks.assign(embeddings.flatten().to_numpy().reshape(-1, dimensions))
        )

    entries = materialize(
        valid_df.withColumn("cell", assign_cells("embedding")), "multi-index"
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(
        entries,
        dimensions,
        codebooks,
        cell_sizes,
        codebooks.share_for_recall(sample, count, recall),
    )


def search_index(
    index: MultiIndex | None, queries: DataFrame, count: int = 10
) -> DataFrame:
    """Return each query's `count` approximate nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the exact Euclidean distance in double precision, with ties broken by the smaller id. Entries
    with the query's own id are excluded. Queries are validated like entries, and invalid ones return no rows.
    Duplicate (`query_id`, `vec_id`) pairs are deduplicated, keeping the minimum distance.
    """
    spark = queries.sparkSession
    if index is None:
        return create_empty_df(spark, NEIGHBOUR_SCHEMA)
    entries, dimensions, codebooks, cell_sizes, rerank_fraction = index
    num_rows = int(cell_sizes.sum())
    min_candidates = math.ceil(rerank_fraction * num_rows) + count + 1
    rows_per_partition = num_rows // int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_shard = max(
        ROWS_PER_CELL, min(rows_per_partition, MAX_SHARD_VALUES // dimensions)
    )
    first_shards = (cell_sizes.cumsum() - cell_sizes) // rows_per_shard
    shard_counts = -(-cell_sizes // rows_per_shard)
    broadcast_layout = spark.sparkContext.broadcast(
        (cell_sizes, first_shards, shard_counts)
    )

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, first_shards, shard_counts = broadcast_layout.value
        for batch in batches:
            cells = batch["cell"].to_numpy()
            shards = (
                first_shards[cells] + batch["salt"].to_numpy() % shard_counts[cells]
            )
            yield _build_shard_batch(
                shards,
                RESIDENT,
                batch,
                pa.ListArray.from_arrays(np.arange(len(cells) + 1), cells),
            )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, first_shards, shard_counts = broadcast_layout.value
        for batch in batches:
            for row_index, query in enumerate(_to_embedding_matrix(batch, dimensions)):
                cells = np.sort(
                    _select_probe_cells(
                        codebooks.traverse(query), sizes, min_candidates
                    )
                )
                shards = expand_ranges(first_shards[cells], shard_counts[cells])
                cells = cells.repeat(shard_counts[cells])
                bounds = find_run_boundaries(shards)
                replicas = batch.take(np.full(len(bounds) - 1, row_index))
                yield _build_shard_batch(
                    shards[bounds[:-1]],
                    VISITOR,
                    replicas,
                    pa.ListArray.from_arrays(bounds, cells),
                )

    def rerank(
        _: int, entry_batch: pa.RecordBatch, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        entry_batch = entry_batch.take(
            np.argsort(entry_batch["cells"].flatten().to_numpy())
        )
        entry_cells = entry_batch["cells"].flatten().to_numpy()
        ids = entry_batch["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(entry_batch, dimensions)
        num_duplicates = len(ids) - len(np.unique(ids))
        for batch in query_batches:
            results = []
            for query_id, query, cells in zip(
                batch["vec_id"].to_numpy(),
                _to_embedding_matrix(batch, dimensions),
                batch["cells"],
            ):
                starts, ends = (
                    entry_cells.searchsorted(cells.values.to_numpy(), side)
                    for side in ("left", "right")
                )
                candidates = expand_ranges(starts, ends - starts)
                candidates = candidates[ids[candidates] != query_id]
                results.append(
                    _select_top_k(
                        query_id,
                        ids[candidates],
                        _distances(vectors, candidates, query),
                        count,
                        num_duplicates,
                    )
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))),
                ["query_id", "vec_id", "score"],
            )

    sharded_entries = entries.withColumn("salt", F.xxhash64("vec_id")).mapInArrow(
        shard_entries, SHARDED_VECTOR_SCHEMA
    )
    sharded_queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("embedding") == dimensions)
        .mapInArrow(route_queries, SHARDED_VECTOR_SCHEMA)
    )
    shard_results = search_shards(
        sharded_entries.union(sharded_queries),
        rerank,
        "query_id long, vec_id long, score double",
    )
    unique_pairs = shard_results.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked_df = top_rows(unique_pairs, ["query_id"], ["score", "vec_id"], count)
    return ranked_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def measure_recall(index: MultiIndex, queries: DataFrame, count: int = 10) -> float:
    """Return recall at `count`, using an exhaustive search as ground truth."""
    retrieved_df = search_index(index, queries, count).select(
        "query_id", "vec_id", F.lit(1).alias("hit")
    )
    ground_truth = search_index(index._replace(share=1.0), queries, count).join(
        retrieved_df, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return typed_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _to_embedding_matrix(
    batch: pa.RecordBatch | pa.Table, dimensions: int
) -> np.ndarray:
    return pc.list_flatten(batch["embedding"]).to_numpy().reshape(-1, dimensions)


def _build_shard_batch(
    shards: np.ndarray, role: int, batch: pa.RecordBatch, cells: pa.Array
) -> pa.RecordBatch:
    vector_columns = {name: batch[name] for name in ("vec_id", "embedding")}
    return pa.record_batch(
        {
            "shard": shards,
            "role": np.full(len(shards), role),
            **vector_columns,
            "cells": cells,
        }
    )


def _select_probe_cells(
    cells: Iterator[int], cell_sizes: np.ndarray, candidates_needed: int
) -> list[int]:
    probe_cells = []
    for cell in filter(cell_sizes.item, cells):
        probe_cells.append(cell)
        candidates_needed -= cell_sizes.item(cell)
        if candidates_needed <= 0:
            break
    return probe_cells


def _distances(
    vectors: np.ndarray, indices: np.ndarray, query: np.ndarray
) -> np.ndarray:
    squared_distances = np.empty(len(indices))
    batch_size = VALUES_PER_BATCH // len(query) + 1
    for start in range(0, len(indices), batch_size):
        differences = vectors.take(indices[start : start + batch_size], axis=0)
        differences -= query
        np.square(differences, out=differences).sum(
            axis=1, out=squared_distances[start : start + batch_size]
        )
    return np.sqrt(squared_distances)


def _select_top_k(
    query_id: int,
    ids: np.ndarray,
    distances: np.ndarray,
    count: int,
    num_duplicates: int,
) -> tuple[np.ndarray, ...]:
    """Return the `count` nearest distinct ids, sorting only the closest candidates.

    Assumes that at most `num_duplicates` rows repeat an id.
    """
    if len(ids) > count + num_duplicates:
        within_cutoff = (
            distances
            <= np.partition(distances, count + num_duplicates)[count + num_duplicates]
        )
        ids = ids[within_cutoff]
        distances = distances[within_cutoff]
    order = np.lexsort((ids, distances))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:count]]
    return np.full(len(top_indices), query_id), ids[top_indices], distances[top_indices]
