"""Mix sources by target weight into shards that each approximate a random sample of the full mix.

Each source's documents are hashed into blocks of roughly equal size. A source's quota is the exact number of
blocks needed to reach its target, over as many epochs as required; the final blocks are trimmed to fit. A binary
tree over the shards splits the quotas with one multivariate hypergeometric draw per node, assigning each shard a
disjoint range of each source's permuted blocks. Texts are then shuffled once, directly to their shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.llm.batches import expand_ranges
from queuecast.llm.shards import broadcast_if_small
from queuecast.sources.literals import create_local_df
from queuecast.storage.scratch import materialize, temporary

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 100_000
# Beyond this count the block size grows with the corpus instead, which bounds the per-source window partitions.
MAX_BLOCKS = 1 << 22
BLOCKS_PER_SHARD = 64
SOURCE_SCHEMA = (
    "source string, source_no long, source_size long, target double, blocks long"
)

Weights = Mapping[str | None, float] | Sequence[float]


class MixPlan(NamedTuple):
    """Per-source targets and each sampled block's `draws`: `epoch`, `shard` and an optional key filter, `only`."""

    sources: DataFrame
    blocks: DataFrame
    seed: int


def measure_documents(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `source`, `size` (word count) and `key`. Null texts have size 0."""
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    return materialize(
        docs.select("doc_id", "source", word_count.alias("size"), _key()),
        "document-sizes",
    )


def plan_mix(
    doc_sizes_df: DataFrame,
    weights: Weights,
    max_epochs: int = 3,
    shards: int | None = None,
    block_words: int = 1 << 15,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with the same total word count as the corpus.

    `weights` is either a mapping by source name, which excludes unlisted sources, or a sequence cycled over the
    sources in code-point order. Null counts as a separate source and sorts last. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed by weight. Shards default to about 64
    blocks. The plan depends only on the rows and `seed`. Documents without words are never sampled. Duplicate
    rows are counted individually but sampled together.
    """
    spark = doc_sizes_df.sparkSession
    totals = (
        doc_sizes_df.groupBy("source")
        .agg(F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"cannot weigh more than {MAX_SOURCES} sources")
    sizes = dict(sorted(totals, key=lambda row: (row["source"] is None, row["source"])))
    source_weights = (
        weights if isinstance(weights, Mapping) else dict(zip(sizes, cycle(weights)))
    )
    targets = compute_capped_targets(
        list(sizes.values()),
        [source_weights.get(name, 0) for name in sizes],
        max_epochs,
    )
    block_words = max(block_words, sum(sizes.values()) / MAX_BLOCKS)
    source_rows = [
        (name, source_no, size, target, max(1, round(size / block_words)))
        for source_no, ((name, size), target) in enumerate(zip(sizes.items(), targets))
    ]
    sources_df = create_local_df(spark, source_rows, SOURCE_SCHEMA)

    block_docs_df = _with_block(doc_sizes_df.filter("size > 0"), sources_df, seed)
    with (
        temporary(
            _permute_blocks(block_docs_df, seed), "permuted-blocks"
        ) as permuted_df,
        temporary(
            _trim_to_targets(block_docs_df, permuted_df), "quota-blocks"
        ) as slots_df,
    ):
        counts = dict(slots_df.groupBy("source_no").count().collect())
        quotas = np.array(
            [counts.get(source_no, 0) for source_no in range(len(sizes))], np.int64
        )
        shards = shards or max(1, math.ceil(quotas.sum() / BLOCKS_PER_SHARD))
        draws_df = slots_df.join(
            _assign_slots_to_shards(spark, quotas, shards, seed), ["source_no", "slot"]
        )
        draws_agg = F.collect_list(F.struct("epoch", "shard", "only")).alias("draws")
        blocks_df = materialize(
            draws_df.groupBy("source_no", "block").agg(draws_agg), "mix-plan"
        )
    num_values = (
        blocks_df.select(F.inline("draws"))
        .agg(F.sum(4 + F.coalesce(F.array_size("only"), F.lit(0))))
        .first()[0]
    )
    return MixPlan(sources_df, broadcast_if_small(blocks_df, num_values or 0), seed)


def report_mix(doc_sizes_df: DataFrame, plan: MixPlan) -> DataFrame:
    """Report each row's `doc_id`, `size`, `source_size`, `target`, sampled words (`taken`), `source` and `shards`."""
    draws_df = _with_draws(doc_sizes_df, plan, F.col("size") > 0)
    sampled_words = (F.col("size") * F.size("draws")).alias("taken")
    shards = F.array_join(F.sort_array("draws.shard").cast("array<string>"), ",").alias(
        "shards"
    )
    return draws_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", shards
    )


def sample_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs` once per draw, with its `epoch` and `shard`, in random order within each shard.

    All input columns are preserved, except that existing `epoch` and `shard` columns are overwritten.
    """
    packed_df = docs.select("source", _key(), F.struct("*").alias("row"))
    draws_df = _with_draws(
        packed_df, plan, F.col("row.text").rlike(WORD_PATTERN)
    ).select("row", "key", F.inline("draws"))
    shuffled_df = draws_df.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64("key", "epoch", F.lit(plan.seed))
    )
    row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("shard", F.col("shard"))
    )
    return shuffled_df.select(row.alias("row")).select("row.*")


def mix_sources(docs: DataFrame, weights: Weights, **plan_kwargs) -> DataFrame:
    """Measure, plan and sample a mix in one call. `plan_kwargs` are passed to `plan_mix`."""
    return sample_mix(docs, plan_mix(measure_documents(docs), weights, **plan_kwargs))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], max_epochs: int
) -> list[float]:
    """Allocate the total size by weight, capping each source at `max_epochs` times its own size."""
    targets = [0.0] * len(sizes)
    order = sorted(
        (index for index, weight in enumerate(weights) if weight > 0),
        key=lambda i: sizes[i] / weights[i],
    )
    remaining_words = sum(sizes)
    remaining_weight = sum(weights[index] for index in order)
    for position, index in enumerate(order):
        if (
            remaining_words * weights[index]
            <= max_epochs * sizes[index] * remaining_weight
        ):
            for uncapped_index in order[position:]:
                targets[uncapped_index] = (
                    remaining_words * weights[uncapped_index] / remaining_weight
                )
            break
        targets[index] = float(max_epochs * sizes[index])
        remaining_words = remaining_words - max_epochs * sizes[index]
        remaining_weight = remaining_weight - weights[index]
    return targets


def compute_shard_allocation(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source start offsets and block counts for one shard.

    Each tree node seeds its own draw, so a shard can compute its allocation independently along one path.
    """
    total, low, high = int(quotas.sum()), 0, shards
    offsets, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // shards - total * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def _key() -> Column:
    return F.xxhash64("doc_id", "text").alias("key")


def _with_block(df: DataFrame, sources_df: DataFrame, seed: int) -> DataFrame:
    joined_df = df.join(
        F.broadcast(sources_df.withColumnRenamed("source", "name")),
        F.expr("source <=> name"),
    )
    return joined_df.withColumn(
        "block", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks"))
    )


def _with_draws(df: DataFrame, plan: MixPlan, has_words: Column) -> DataFrame:
    def includes_document(draw: Column) -> Column:
        return draw["only"].isNull() | F.array_contains(draw["only"], F.col("key"))

    joined_df = _with_block(df, plan.sources, plan.seed).join(
        plan.blocks, ["source_no", "block"], "left"
    )
    return joined_df.withColumn(
        "draws",
        F.coalesce(F.when(has_words, F.filter("draws", includes_document)), F.array()),
    )


def _permute_blocks(block_docs_df: DataFrame, seed: int) -> DataFrame:
    """Permute each source's blocks per epoch and return enough to reach its target, ranked by `place`.

    The block that would exceed the target records the remaining word count in `gap`. So do enough fallback
    blocks after it to fill the gap on their own, in case an oversized document makes the first one unusable.
    """
    blocks_df = block_docs_df.groupBy(
        "source_no", "source_size", "target", "block"
    ).agg(F.sum("size").alias("words"))
    last_epoch = F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    epoch_blocks_df = blocks_df.filter("target > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    window = Window.partitionBy("source_no").orderBy(
        "epoch", F.xxhash64("block", "epoch", F.lit(seed)), "block"
    )
    remaining_words = F.col("target") - (F.sum("words").over(window) - F.col("words"))
    overflow_block = F.when(
        (F.col("wanted") > 0) & (F.col("wanted") < F.col("words")),
        F.struct("wanted", "words"),
    )
    return (
        epoch_blocks_df.withColumns(
            {"place": F.row_number().over(window), "wanted": remaining_words}
        )
        .withColumn("last", F.max(overflow_block).over(window))
        .filter(F.col("wanted") + F.coalesce("last.words", F.lit(0)) > 0)
        .select(
            "source_no", "place", "epoch", "block", F.col("last.wanted").alias("gap")
        )
    )


def _trim_to_targets(block_docs_df: DataFrame, permuted_df: DataFrame) -> DataFrame:
    """Return each source's quota of blocks, numbered by `slot`. Partial blocks list their selected keys in `only`."""

    def select_documents(documents: pa.Table) -> pa.Table:
        documents = documents.sort_by([("place", "ascending"), ("key", "ascending")])
        selected = documents.filter(
            _select_closest_subset(
                documents["size"].to_numpy(), documents["gap"][0].as_py()
            )
        )
        return selected.select(["source_no", "place", "key"])

    partial_df = permuted_df.filter(F.col("gap").isNotNull())
    candidates_df = block_docs_df.join(
        broadcast_if_small(partial_df, len(partial_df.columns) * partial_df.count()),
        ["source_no", "block"],
    )
    key_sizes_df = candidates_df.groupBy("source_no", "place", "gap", "key").agg(
        F.sum("size").alias("size")
    )
    selected_df = key_sizes_df.groupBy("source_no").applyInArrow(
        select_documents, "source_no long, place int, key long"
    )
    trimmed_df = selected_df.groupBy("source_no", "place").agg(
        F.collect_list("key").alias("only")
    )
    quota_df = permuted_df.join(trimmed_df, ["source_no", "place"], "left").filter(
        "gap IS NULL OR only IS NOT NULL"
    )
    return quota_df.withColumn(
        "slot",
        F.row_number().over(Window.partitionBy("source_no").orderBy("place")) - 1,
    )


def _assign_slots_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    def allocate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = compute_shard_allocation(quotas, shards, shard, seed)
            source_nos = np.arange(len(quotas)).repeat(counts)
            slots = expand_ranges(offsets, counts)
            yield pa.record_batch(
                {
                    "source_no": source_nos,
                    "slot": slots,
                    "shard": np.full(len(slots), shard),
                }
            )

    return spark.range(shards).mapInArrow(
        allocate_slots, "source_no long, slot long, shard long"
    )


def _select_closest_subset(sizes: np.ndarray, target: float) -> np.ndarray:
    """Greedily fill `target` in input order and return a mask. Prefer a closer largest-first fill if off by over 1%."""

    def select_greedily(order: np.ndarray) -> np.ndarray:
        selected = np.zeros(len(sizes), bool)
        remaining = target
        for index in order:
            if sizes[index] <= remaining:
                selected[index], remaining = True, remaining - sizes[index]
        smallest_unselected = np.flatnonzero(~selected)[sizes[~selected].argmin()]
        selected[smallest_unselected] = sizes[smallest_unselected] < 2 * remaining
        return selected

    candidates = map(
        select_greedily, (np.arange(len(sizes)), np.argsort(-sizes, kind="stable"))
    )
    return min(
        candidates,
        key=lambda selected: max(abs(sizes[selected].sum() - target), target / 100),
    )
