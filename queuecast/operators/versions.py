"""Deduplicate records, keeping the latest version of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    version_col: str = "record_id",
) -> DataFrame:
    """Return `value_cols`, including nulls, from the row with the highest `version_col` for each key.

    Rows with the same key and version must be exact duplicates. Unlike a ranking window, the aggregation
    partially reduces skewed keys within each task before the shuffle.
    """
    return df.groupBy(*keys).agg(*latest_value_aggs(value_cols, version_col))


def latest_value_aggs(
    value_cols: Sequence[str], version_col: str = "record_id"
) -> list[Column]:
    """Return aggregates that select `value_cols` and `version_col` from a group's latest row."""
    return [
        *(F.max_by(name, version_col).alias(name) for name in value_cols),
        F.max(version_col).alias(version_col),
    ]


def latest_value_where(
    value_col: str, condition: Column, version_col: str = "record_id"
) -> Column:
    """Return an aggregate that selects `value_col` from the latest row matching `condition`, or null if none match."""
    return F.max_by(value_col, F.when(condition, F.col(version_col)))
