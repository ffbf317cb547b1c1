"""Keyed Parquet tables with atomic, idempotent updates.

Every write creates a new numbered commit directory. It becomes visible once the manifest with the same number,
which lists the commits in each partition, is published. A failed write therefore leaves the previous version intact,
and the second of two concurrent writers fails. Reads and compactions only access the relevant partitions.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuecast.operators.versions import get_latest_records
from queuecast.sources.literals import create_empty_df
from queuecast.storage import files

# A snapshot contains whole partitions, an append contains only new keys, and a merge contains upserts and deletes.
SNAPSHOT = "snapshot"
APPEND = "append"
MERGE = "merge"
COMMIT = "commit"
DELETED = "row_deleted"
MONTH = "partition_month"
# Readers open every commit in a partition, so partitions with more commits than this are compacted.
COMPACT_AFTER = 32


class Commit(NamedTuple):
    number: int
    kind: str
    attempt: str

    @classmethod
    def parse(cls, folder_name: str) -> Commit:
        number, kind, attempt = folder_name.removeprefix(f"{COMMIT}=").split("-")
        return cls(int(number), kind, attempt)

    @property
    def folder_name(self) -> str:
        return f"{COMMIT}={self.number:010d}-{self.kind}-{self.attempt}"


class Manifest(NamedTuple):
    """One version of a table. `parts` maps each partition directory name (empty if unpartitioned) to its commits."""

    number: int = 0
    schema: dict | None = None
    key: Sequence[str] = ()
    batch_id: int | None = None
    parts: Mapping[str, list[Commit]] = {}

    @property
    def file_name(self) -> str:
        return f"{COMMIT}={self.number:010d}.json"


class RowFilter(NamedTuple):
    """A predicate with date ranges for partition pruning. `stretches` must cover all rows matching `condition`."""

    condition: Column
    stretches: Sequence[tuple[datetime.date, datetime.date]] = (
        (datetime.date.min, datetime.date.max),
    )

    def reaches(self, partition: str) -> bool:
        if not partition.startswith(f"{MONTH}="):
            return True
        year_month = divmod(int(partition.removeprefix(f"{MONTH}=")), 100)
        return any(
            (start.year, start.month) <= year_month <= (end.year, end.month)
            for start, end in self.stretches
        )


class Table:
    """A directory of commits, read as one table with one row per `key`. Key columns must not be null.

    It can be partitioned by a column, or `by_month` of a date column. In a keyed table, that column must be in the key.
    `written` tracks the commit directories created by this run, which are the only ones it may delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        by_month: str | None = None,
        written: set[str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition_by = MONTH if by_month else partition_by
        self.by_month = by_month
        self.written = set() if written is None else written

    def exists(self) -> bool:
        return self._manifest().number > 0

    def commits(self) -> list[Commit]:
        """Return the commits in the current table version, oldest first."""
        return sorted(
            {
                commit
                for commits in self._manifest().parts.values()
                for commit in commits
            }
        )

    def read(self, within: RowFilter | None = None) -> DataFrame:
        """Read the current table version, optionally filtered by `within`. Later writes don't affect the result."""
        manifest = self._manifest()
        if not manifest.number:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        if within is None:
            return self._resolve(manifest, manifest.parts)
        matching_parts = {
            name: commits
            for name, commits in manifest.parts.items()
            if within.reaches(name)
        }
        return self._resolve(manifest, matching_parts).filter(within.condition)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        self._commit(self._manifest()._replace(parts={}), rows, SNAPSHOT)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append rows with new keys. Replaying the latest `batch_id`, as a restarted stream does, is a no-op."""
        manifest = self._manifest()
        if manifest.batch_id != batch_id:
            self._commit(manifest._replace(batch_id=batch_id), rows, APPEND)

    def merge(self, rows: DataFrame) -> None:
        """Insert or overwrite `rows` by key without reading the existing data."""
        manifest = self._manifest()
        self._commit(manifest, rows, MERGE if manifest.number else SNAPSHOT)

    def upsert(self, rows: DataFrame, within: RowFilter | None = None) -> None:
        """Write only new or changed rows. A `within` filter that matches all of `rows` avoids a full table scan."""
        self._store_differences(rows, lambda df: df, within, "left")

    def rewrite(
        self,
        rows: DataFrame,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        within: RowFilter | None = None,
    ) -> None:
        """Replace the existing rows selected by `within` and `filter_fn` with `rows`, writing only the differences."""
        self._store_differences(rows, filter_fn, within, "full")

    def delete(self, deletes_df: DataFrame) -> None:
        """Delete the rows that match a row of `deletes_df` on all of its columns."""
        if self.exists():
            self.merge(
                self.read()
                .join(deletes_df, deletes_df.columns, "left_semi")
                .withColumn(DELETED, F.lit(True))
            )

    def compact(self, max_commits: int = 1) -> None:
        """Compact partitions with more than `max_commits` eligible commits. Append-only data is compacted only once."""
        manifest, parts_to_compact = self._manifest(), {}
        retained_parts = dict(manifest.parts)
        for name, commits in manifest.parts.items():
            has_merges = any(commit.kind == MERGE for commit in commits)
            eligible = [
                commit for commit in commits if has_merges or commit.kind == APPEND
            ]
            if len(eligible) > max_commits:
                parts_to_compact[name], retained_parts[name] = eligible, [
                    c for c in commits if c not in eligible
                ]
        if parts_to_compact:
            self._commit(
                manifest._replace(parts=retained_parts),
                self._resolve(manifest, parts_to_compact),
                SNAPSHOT,
            )

    def expire(self) -> list[str]:
        """Delete obsolete directories written by this run, and return those from other runs for the owner to delete.

        DataFrames read before the last compaction or overwrite can no longer be evaluated afterwards.
        """
        manifest, unowned_paths = self._manifest(), []
        live_refs = {
            (commit, name)
            for name, commits in manifest.parts.items()
            for commit in commits
        }
        names = files.list_names(self.spark, self.path)
        for commit in (
            Commit.parse(name)
            for name in names
            if name.startswith(f"{COMMIT}=") and "." not in name
        ):
            if commit.number > manifest.number:
                continue
            is_live = any(commit == live_commit for live_commit, _ in live_refs)
            stale = (
                [
                    name
                    for name in self._partitions(commit)
                    if (commit, name) not in live_refs
                ]
                if is_live
                else [""]
            )
            for stale_path in (self._folder(commit, name) for name in stale):
                if self._folder(commit) in self.written:
                    files.remove_owned_folder(self.spark, stale_path)
                else:
                    unowned_paths.append(stale_path)
        return unowned_paths

    def _manifest(self) -> Manifest:
        names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.endswith(".json")
        ]
        if not names:
            return Manifest()
        latest = Manifest(
            **json.loads(files.read_text(self.spark, f"{self.path}/{names[-1]}"))
        )
        return latest._replace(
            parts={
                name: [Commit(*c) for c in commits]
                for name, commits in latest.parts.items()
            }
        )

    def _resolve(
        self, manifest: Manifest, parts: Mapping[str, list[Commit]]
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        key = list(manifest.key)
        base_paths = []
        delta_paths = []
        for name, (first_commit, *later_commits) in parts.items():
            pre_merge_commits = list(
                takewhile(lambda commit: commit.kind != MERGE, later_commits)
            )
            base_paths += [
                self._folder(commit, name)
                for commit in (first_commit, *pre_merge_commits)
            ]
            delta_paths += [
                self._folder(commit, name)
                for commit in later_commits[len(pre_merge_commits) :]
            ]
        df = self._scan(base_paths, schema)
        if delta_paths:
            changes_df = self._scan(delta_paths, schema)
            value_cols = [name for name in schema.names if name not in key]
            latest_df = get_latest_records(
                changes_df, key, [*value_cols, DELETED], COMMIT
            ).filter(~F.col(DELETED).eqNullSafe(True))
            df = df.join(changes_df, key, "left_anti").unionByName(latest_df)
        return df.select(*schema.names)

    def _store_differences(
        self,
        rows: DataFrame,
        filter_fn: Callable[[DataFrame], DataFrame],
        within: RowFilter | None,
        how: str,
    ) -> None:
        if not self.exists():
            self.replace(rows)
            return
        value_struct = F.struct(
            *(name for name in rows.columns if name not in self.key)
        )
        changes_df = (
            rows.select(*self.key, value_struct.alias("new"))
            .join(
                filter_fn(self.read(within)).select(
                    *self.key, value_struct.alias("old")
                ),
                self.key,
                how,
            )
            .filter(~F.col("new").eqNullSafe(F.col("old")))
            .select(*self.key, "new.*", F.col("new").isNull().alias(DELETED))
        )
        self.merge(changes_df.select(*rows.columns, DELETED))

    def _commit(self, base: Manifest, rows: DataFrame, kind: str) -> None:
        commit = Commit(base.number + 1, kind, uuid.uuid4().hex[:12])
        schema = StructType.fromJson(base.schema) if kind == MERGE else rows.schema
        self._write(rows, self._folder(commit))
        affected_parts = self._partitions(commit) if self.partition_by else [""]
        if kind == MERGE and (
            not affected_parts
            or affected_parts == [""]
            and self._scan([self._folder(commit)], schema).isEmpty()
        ):
            files.remove_owned_folder(self.spark, self._folder(commit))
            return
        parts = {
            **base.parts,
            **{name: [*base.parts.get(name, []), commit] for name in affected_parts},
        }
        parts = {name: commits for name, commits in parts.items() if commits}
        manifest = Manifest(
            commit.number, schema.jsonValue(), self.key, base.batch_id, parts
        )
        files.publish_text(
            self.spark,
            f"{self.path}/{manifest.file_name}",
            json.dumps(manifest._asdict()),
        )
        if kind != SNAPSHOT and any(
            len(parts[name]) > COMPACT_AFTER for name in affected_parts
        ):
            self.compact(COMPACT_AFTER)

    def _write(self, rows: DataFrame, commit_dir: str) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.by_month:
            rows = rows.withColumn(
                MONTH, 100 * F.year(self.by_month) + F.month(self.by_month)
            ).hint("rebalance", MONTH)
        if "date" in self.key:
            # Sort by date so that queries for recent days can skip older data using Parquet statistics.
            rows = rows.sortWithinPartitions(*partition_cols, "date", *self.key)
        self.written.add(commit_dir)
        rows.write.partitionBy(*partition_cols).parquet(commit_dir, compression="zstd")

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        read_schema = (
            StructType(list(schema))
            .add(DELETED, "boolean")
            .add(COMMIT, "string")
            .toNullable()
        )
        if not paths:
            return create_empty_df(self.spark, read_schema.toDDL())
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop(MONTH)
        )

    def _partitions(self, commit: Commit) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self._folder(commit))
            if "=" in name
        ]

    def _folder(self, commit: Commit, partition: str = "") -> str:
        return f"{self.path}/{commit.folder_name}/{partition}".rstrip("/")
