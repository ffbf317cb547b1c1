"""Versioned upserts that keep the record with the highest version for each key."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.storage.scratch import cached
from queuecast.storage.table import RowFilter, Table


class ChangeSet(NamedTuple):
    """A pending upsert: new or updated records, the rows they replace, the unchanged rows and the resulting table."""

    changes: DataFrame
    displaced: DataFrame
    kept: DataFrame
    result: DataFrame


@contextmanager
def revise(
    table: Table,
    records: DataFrame,
    within: RowFilter | None = None,
    version: str = "record_id",
) -> Iterator[ChangeSet]:
    """Yield the change set for `records`, which must be unique by key, and commit it when the block succeeds.

    Update derived tables inside the block. If the job fails there, the records are still treated as new on
    retry, so no derived table misses them. The `within` filter must match all of `records`, and also limits
    the result.
    """
    existing_df = _read_existing(table, records, within)
    with cached(
        _filter_newer_records(records, existing_df, table.key, version)
    ) as changes_df:
        replaced_df, unchanged_df = (
            existing_df.join(changes_df, table.key, how)
            for how in ("left_semi", "left_anti")
        )
        yield ChangeSet(
            changes_df, replaced_df, unchanged_df, unchanged_df.unionByName(changes_df)
        )
        table.merge(changes_df)


def upsert_records(
    table: Table,
    records: DataFrame,
    within: RowFilter | None = None,
    version: str = "record_id",
) -> None:
    """Upsert records with a new key or a higher version. Use this when no derived table must be updated first."""
    table.merge(
        _filter_newer_records(
            records, _read_existing(table, records, within), table.key, version
        )
    )


def _read_existing(
    table: Table, records: DataFrame, within: RowFilter | None
) -> DataFrame:
    return table.read(within) if table.exists() else records.limit(0)


def _filter_newer_records(
    records: DataFrame, existing_df: DataFrame, key_cols: list[str], version: str
) -> DataFrame:
    stored_versions_df = existing_df.select(
        *key_cols, F.col(version).alias("stored_version")
    )
    is_newer = F.col("stored_version").isNull() | (
        F.col(version) > F.col("stored_version")
    )
    return (
        records.join(stored_versions_df, key_cols, "left")
        .filter(is_newer)
        .select(*records.columns)
    )
