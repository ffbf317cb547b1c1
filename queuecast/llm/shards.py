"""Joins and sharded searches that keep task memory bounded regardless of either table's size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.batches import iter_sorted_groups
from queuecast.operators.partitions import repartition_by_keys
from queuecast.storage.scratch import materialize

MAX_BROADCAST_VALUES = 1_000_000
RESIDENT, VISITOR = 0, 1

ShardSearch = Callable[
    [int, pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def broadcast_if_small(df: DataFrame, num_values: int) -> DataFrame:
    """Add a broadcast hint if the table's `num_values` is within the limit. Larger tables are left to a shuffle join."""
    return F.broadcast(df) if num_values <= MAX_BROADCAST_VALUES else df


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_docs` on `doc_id`, preserving column order and rows with a null id."""
    ids = materialize(excluded_docs.select("doc_id").distinct(), "unwanted-documents")
    return docs.join(
        broadcast_if_small(ids, ids.count()),
        docs["doc_id"] == ids["doc_id"],
        "left_anti",
    )


def search_shards(df: DataFrame, search: ShardSearch, schema: str) -> DataFrame:
    """Call `search(shard, resident_rows, query_batches)` for every `shard` of `df` that has `RESIDENT` rows.

    The `role` column marks each row as `RESIDENT` or `VISITOR` (a query). Only resident rows are held in memory,
    and the caller must bound their count. Query rows are streamed in batches, so there can be any number of them.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in iter_sorted_groups(batches, "shard"):
            role_groups = iter_sorted_groups(shard_batches, "role")
            role, first_group = next(role_groups)
            if role == RESIDENT:
                resident_rows = pa.concat_batches(list(first_group))
                yield from search(
                    shard,
                    resident_rows,
                    chain.from_iterable(
                        query_batches for _, query_batches in role_groups
                    ),
                )

    return (
        repartition_by_keys(df, ["shard"])
        .sortWithinPartitions("shard", "role")
        .mapInArrow(search_partition, schema)
    )
