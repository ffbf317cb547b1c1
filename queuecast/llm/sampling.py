"""Deterministic, size-limited sampling that is independent of row order and partitioning."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BUCKETS = 2**52


def hashed_sample(
    df: DataFrame, key: Column, fraction: Column | float, max_rows: int
) -> pa.Table:
    """Sample about `fraction` of the rows, up to `max_rows`, selected and ordered by a hash of `key`."""
    normalized_hash = (
        F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(HASH_BUCKETS)) / HASH_BUCKETS
    )
    return (
        df.filter(normalized_hash < fraction)
        .orderBy(normalized_hash)
        .limit(max_rows)
        .toArrow()
    )
