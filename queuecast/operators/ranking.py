"""Ranks, running minimums and permutations within groups of any size."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.operators.partitions import estimate_partition_count
from queuecast.storage.files import get_input_bytes
from queuecast.storage.scratch import materialize, temporary


def top_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `place`.

    Spark applies the per-group limit in every task before the shuffle, so a huge group costs
    no more than a small one.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= limit)


def rank_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running_min: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each row's 1-based rank within its group as `place`, along with the given running minimums.

    A plain window would process each group in a single task. Instead, rows are range-partitioned into evenly
    sized blocks, so a large group spans many of them. Each block is ranked independently and then adjusted
    using a one-row summary of each preceding block. Keys must not be null.
    """
    return _rank_blocks(
        materialize(_range_partition(rows, keys, order_by), "blocks"),
        keys,
        order_by,
        running_min or {},
    )


@contextmanager
def permuted_among(
    rows: DataFrame, identity: Sequence[str], column: str, seed: int
) -> Iterator[DataFrame]:
    """Yield `rows` with `permuted`, a random permutation of `column`. The result is valid only inside the context.

    Rows are ranked in two seeded random orders, and each takes the value of the row with the same rank in the other
    order. Only row identifiers are ranked. Values are then joined directly to their target rows in bounded-size tasks.
    """

    def partition_in_random_order(stored_df: DataFrame, salt: int) -> DataFrame:
        sort_key = F.xxhash64(*identity, F.lit(seed), F.lit(salt))
        return _range_partition(
            stored_df.select("row", *identity).withColumns(
                {"group": F.lit(0), "lot": sort_key}
            ),
            ["group"],
            order_by,
        )

    order_by = ["lot", *identity]
    with (
        temporary(
            rows.withColumn("row", F.monotonically_increasing_id()), "unpermuted"
        ) as stored_df,
        temporary(
            partition_in_random_order(stored_df, 0), "blocks"
        ) as target_blocks_df,
        temporary(
            partition_in_random_order(stored_df, 1), "blocks"
        ) as source_blocks_df,
    ):
        num_partitions = estimate_partition_count(
            rows.sparkSession, get_input_bytes(stored_df)
        )
        target_ranks_df, source_ranks_df = (
            _rank_blocks(df, ["group"], order_by, {}).select("place", "row")
            for df in (target_blocks_df, source_blocks_df)
        )
        mapping_df = target_ranks_df.withColumnRenamed("row", "taker").join(
            source_ranks_df, "place"
        )
        source_values_df = (
            stored_df.select("row", F.col(column).alias("permuted"))
            .repartition(num_partitions, "row")
            .join(mapping_df, "row")
        )
        permuted_df = source_values_df.select(
            F.col("taker").alias("row"), "permuted"
        ).repartition(num_partitions, "row")
        yield stored_df.repartition(num_partitions, "row").join(
            permuted_df, "row"
        ).select(*rows.columns, "permuted")


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into blocks. Range bounds are randomly sampled, so materialize the result before ranking."""
    return rows.repartitionByRange(*keys, *order_by).withColumn(
        "block", F.spark_partition_id()
    )


def _rank_blocks(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running_min: Mapping[str, Column],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats_df = blocks_df.groupBy(*keys, "block").agg(
        F.count("*").alias("rows"),
        *(F.min(value).alias(name) for name, value in running_min.items()),
    )
    preceding_stats = F.struct(
        F.coalesce(F.sum("rows").over(preceding_window), F.lit(0)).alias("rows"),
        *(F.min(name).over(preceding_window).alias(name) for name in running_min),
    )

    block_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {
        "place": F.col("carried.rows") + F.row_number().over(block_window),
        **{
            name: F.least(f"carried.{name}", F.min(value).over(block_window))
            for name, value in running_min.items()
        },
    }
    return (
        blocks_df.join(
            block_stats_df.select(*keys, "block", preceding_stats.alias("carried")),
            [*keys, "block"],
        )
        .withColumns(columns)
        .drop("block", "carried")
    )
