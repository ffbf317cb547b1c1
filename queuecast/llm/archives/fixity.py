"""Audit the integrity of WARC file replicas using Merkle trees.

Each record in a file is a leaf. Each internal node hashes, in order, the children that start within a fixed
offset range, so trees stay aligned across replicas even when records are corrupt or missing. Each file is read
once and hashed without shuffling its content. Only digests are shuffled, in groups bounded by the offset ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.llm.archives.warc import split_records
from queuecast.llm.shards import broadcast_if_small
from queuecast.storage.scratch import materialize

# Domain separation: distinct prefixes prevent collisions between leaf and internal node hashes.
LEAF_PREFIX, NODE_PREFIX = b"\x00", "\x01"
LEAF_SCHEMA = "replica string, archive string, offset long, length long, uri string, digest string"
# Conservative size of an (archive, position) key, in numeric values, for the broadcast size estimate.
VALUES_PER_NODE = 16


class MerkleTrees(NamedTuple):
    """Materialized nodes for each level, from leaves to roots, and each level's offset range size in bytes."""

    levels: list[DataFrame]
    spans: list[int]

    @property
    def roots(self) -> DataFrame:
        """Return the `replica`, `archive`, `length` and `digest` of each root.

        The digest depends only on the file content, range size and fan-out.
        """
        return self.levels[-1].select("replica", "archive", "length", "digest")


def build_merkle_trees(
    archives: DataFrame, range_bytes: int = 1 << 18, fan_out: int = 16
) -> MerkleTrees:
    """Build a Merkle tree from the `content` of each (`replica`, `archive`) pair.

    Null content and null names are treated as empty. Duplicate rows count once, and other columns
    are ignored.
    """
    if range_bytes < 2 or fan_out < 2:
        raise ValueError("ranges must grow from level to level")
    key_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("replica", "archive")
    )
    levels = [
        materialize(
            archives.select(*key_cols, "content").mapInArrow(
                _hash_records, LEAF_SCHEMA
            ),
            "leaves",
        )
    ]
    spans = [1]
    max_offset = levels[0].agg(F.max("offset")).first()[0] or 0
    while len(levels) == 1 or spans[-1] <= max_offset:
        spans.append(range_bytes * fan_out ** (len(levels) - 1))
        levels.append(
            materialize(_build_parent_nodes(levels[-1], spans[-1]), "merkle-level")
        )
    return MerkleTrees(levels, spans)


def audit_replicas(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Compare the roots of `replicas`, then traverse only the mismatched branches down to the records.

    An archive whose root matches across all replicas produces one row with `status` "intact". Otherwise there is
    one row per `replica` and `offset` that differs from the majority, with ties going to the replica listed first.
    Its status is "changed", "missing", "extra", or "moved" if the same bytes appear at another offset. Rows also
    include the record's `length` and `uri`, and the `expected` and `found` digests.
    """
    compared_roots = materialize(
        _compare_replica_nodes(trees.levels[-1], trees.spans[-1], replicas),
        "compared-roots",
    )
    mismatched_nodes = compared_roots.filter("NOT agreed")
    for level in reversed(range(len(trees.levels) - 1)):
        parent_keys = broadcast_if_small(
            mismatched_nodes.select("archive", "position"),
            VALUES_PER_NODE * mismatched_nodes.count(),
        )
        nodes = trees.levels[level].withColumn(
            "position", _node_position(trees.spans[level + 1])
        )
        children = _compare_replica_nodes(
            nodes.join(parent_keys, ["archive", "position"], "semi"),
            trees.spans[level],
            replicas,
        )
        mismatched_nodes = materialize(children.filter("NOT agreed"), "disputed-nodes")

    intact = compared_roots.filter("agreed").withColumn(
        "root", F.map_values("versions")[0]
    )
    intact = intact.selectExpr(
        "archive",
        "'intact' AS status",
        "root.offset",
        "root.length",
        "root.digest AS expected",
    )
    return _classify_mismatches(mismatched_nodes, replicas).unionByName(
        intact.withColumn("found", F.col("expected")), True
    )


def _hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, content_scalar in enumerate(batch["content"]):
            content = content_scalar.as_py() or b""
            records = list(split_records(content))
            digests = [
                sha256(LEAF_PREFIX + content[start : start + size]).hexdigest()
                for start, size, _ in records
            ]
            yield pa.record_batch(
                {
                    **{
                        name: pa.repeat(batch[name][row_index], len(records))
                        for name in ("replica", "archive")
                    },
                    "offset": [record.offset for record in records],
                    "length": [record.length for record in records],
                    "uri": pa.array([record.uri for record in records], pa.string()),
                    "digest": digests,
                }
            )


def _node_position(span: int) -> Column:
    return F.expr(f"offset DIV {span}").alias("position")


def _build_parent_nodes(nodes: DataFrame, span: int) -> DataFrame:
    """Build the next tree level. A node with one child inherits its digest, so roots do not depend on tree height."""
    children_agg = F.sort_array(
        F.collect_set(F.struct("offset", "length", "digest"))
    ).alias("children")
    children = F.col("children")
    hash_input = F.array_join(
        F.transform(
            children, lambda child: F.concat_ws(":", child["offset"], child["digest"])
        ),
        ",",
    )
    digest = F.when(
        F.size(children) > 1, F.sha2(F.concat(F.lit(NODE_PREFIX), hash_input), 256)
    )
    return (
        nodes.groupBy("replica", "archive", _node_position(span))
        .agg(children_agg)
        .select(
            "replica",
            "archive",
            children[0]["offset"].alias("offset"),
            F.aggregate(
                children["length"], F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("length"),
            F.lit(None).cast("string").alias("uri"),
            digest.otherwise(children[0]["digest"]).alias("digest"),
        )
    )


def _compare_replica_nodes(
    nodes: DataFrame, span: int, replicas: Sequence[str]
) -> DataFrame:
    """Collect node `versions` by replica per archive and position, setting `agreed` if all are present and equal."""
    version = F.struct("offset", "length", "uri", "digest")
    replica_versions = (
        F.max(F.when(F.col("replica") == replica, version)) for replica in replicas
    )
    grouped = nodes.filter(F.col("replica").isin(*replicas)).groupBy(
        "archive", _node_position(span)
    )
    compared = grouped.agg(
        F.array(*replica_versions).alias("held"),
        (F.min(version) == F.max(version)).alias("alike"),
    )
    all_match = F.col("alike") & F.forall("held", lambda x: x.isNotNull())
    versions = F.map_from_arrays(F.lit(list(replicas)), "held")
    return compared.select(
        "archive", "position", versions.alias("versions"), all_match.alias("agreed")
    )


def _classify_mismatches(
    mismatched_nodes: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    versions = F.array(*(F.col("versions")[replica] for replica in replicas))
    votes = F.transform(
        versions,
        lambda version: F.size(
            F.filter(versions, lambda other: other.eqNullSafe(version))
        ),
    )
    majority = F.element_at(
        versions, F.array_position(votes, F.array_max(votes)).cast("int")
    )
    pairs = mismatched_nodes.select(
        "archive",
        majority.alias("should"),
        F.explode("versions").alias("replica", "has"),
    )
    mismatches = pairs.filter("NOT should <=> has").withColumn(
        "record", F.coalesce("should", "has")
    )

    is_extra = F.col("should").isNull()
    is_missing = F.col("has").isNull()
    digest_window = Window.partitionBy("archive", "replica", "record.digest")
    is_moved = F.bool_or(is_extra).over(digest_window) & F.bool_or(is_missing).over(
        digest_window
    )
    status = (
        F.when(is_moved, "moved")
        .when(is_extra, "extra")
        .when(is_missing, "missing")
        .otherwise("changed")
    )
    digest_cols = F.col("should.digest").alias("expected"), F.col("has.digest").alias(
        "found"
    )
    record_cols = ("record.offset", "record.length", "record.uri", *digest_cols)
    return mismatches.select("archive", "replica", status.alias("status"), *record_cols)
