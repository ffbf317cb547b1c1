"""Partitioning and parallelism helpers for work whose cost Spark cannot estimate from input size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.session import default_settings
from queuecast.storage.files import get_input_bytes

TASKS_PER_CORE = 4
# A daily record takes only about seven bytes in Parquet, so this is roughly a million records.
STORED_BYTES_PER_TASK = 6 << 20
Result = TypeVar("Result")


def ensure_min_partitions(source_df: DataFrame) -> DataFrame:
    """Repartition a freshly read table that has too few splits to use the cores. Large tables are unchanged."""
    cores = source_df.sparkSession.sparkContext.defaultParallelism
    return (
        source_df.repartition(cores)
        if 2 * source_df.rdd.getNumPartitions() <= cores
        else source_df
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` for compute-heavy work. The explicit partition count prevents AQE from coalescing."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
        *keys,
    )


def estimate_partition_count(spark: SparkSession, stored_bytes: int) -> int:
    """Estimate the partition count for files of this total size, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(stored_bytes / STORED_BYTES_PER_TASK / cores))


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with input file size to keep task size bounded.

    AQE sizes partitions by their compressed input, which makes them too large when rows widen later.
    DataFrames with no input files are left to AQE.
    """
    input_bytes = get_input_bytes(df)
    return (
        df.repartition(estimate_partition_count(df.sparkSession, input_bytes), *keys)
        if input_bytes
        else df.repartition(*keys)
    )


def exceeds_shuffle_partitions(df: DataFrame) -> bool:
    """Return whether the input files of `df` need more partitions than `spark.sql.shuffle.partitions`."""
    return get_input_bytes(df) > STORED_BYTES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def needs_multiple_partitions(df: DataFrame) -> bool:
    """Return whether the input files of `df` need more than one partition."""
    return get_input_bytes(df) > STORED_BYTES_PER_TASK


def is_skewed_key(source_df: DataFrame, key: str, num_partitions: int) -> Column:
    """Return a predicate matching every `key` that hashes to a partition with over twice the average row count.

    Rows are counted eagerly. This reads only the key column and collects one count per partition.
    """
    bucket = F.pmod(F.hash(key), F.lit(num_partitions))
    bucket_sizes = dict(source_df.groupBy(bucket).count().collect())
    skew_threshold = 2 * sum(bucket_sizes.values()) / num_partitions
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


def use_small_partitions(
    spark: SparkSession, stored_bytes: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes partitions for narrow rows read from files of this total size.

    Such rows take ten times more space in memory than in a file or a shuffle. Explicit session settings are kept.
    """
    min_partitions = estimate_partition_count(spark, stored_bytes)
    initial_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), min_partitions
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.minPartitionNum": str(min_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            initial_partitions
        ),
    }
    return default_settings(spark, settings)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to potentially skewed data.

    AQE splits a skewed join partition only if both sides come directly from a shuffle. Without the hint, the
    join would reuse the aggregate's existing partitioning.
    """
    return aggregated_df.hint("rebalance")


def run_concurrently(
    spark: SparkSession,
    steps: Sequence[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent steps concurrently, by default all at once, so their jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers or max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
