"""Fit multiple hyperparameter candidates on several periods at once.

Two parallelization strategies produce identical models. If the binned rows are small enough to broadcast,
training is task-parallel, with one Spark task per model. Otherwise it is data-parallel: each pass over the
partitioned rows aggregates the histograms for the next tree level of every candidate on every period.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from queuecast.models.ensemble import Model, serialize_trees
from queuecast.models.pooled.binning import (
    BinnedBatch,
    bin_examples,
    shuffle_rows,
    compute_bin_edges,
)
from queuecast.models.pooled.growth import (
    BinnedBlock,
    Booster,
    BoosterProgress,
    HistogramRequest,
)
from queuecast.models.settings import SEED, Settings
from queuecast.operators.splits import Period
from queuecast.storage.scratch import cached

BINS = 64
# About 60 MB at one byte per feature.
MAX_BROADCAST_ROWS = 1_000_000
# Re-cache the residuals after this many passes. Each pass applies the trees grown since they were last cached.
PASSES_PER_TABLE = 25
# Each cached RDD derives from the previous one. To bound the lineage, rebuild from the labels at this interval.
TABLES_PER_LINEAGE = 24
MIN_ROWS_PER_TASK = 10_000
CACHED_BYTES_PER_TASK = 96 << 20
# Each task processes this many batches at a time to amortize NumPy call overhead.
BATCHES_PER_BLOCK = 8
# Above this many histogram cells across all tasks (64 MB), aggregate them with a shuffle before collecting.
MAX_COLLECTED_CELLS = 1 << 22


class FitResult(NamedTuple):
    """A fitted model with its per-leaf training row counts, residual sums and values, each of shape (trees, leaves)."""

    model: Model
    rows: np.ndarray
    residual_sums: np.ndarray
    values: np.ndarray


class CandidateGroup(NamedTuple):
    """Candidates on one period that share a histogram request in a pass, keyed by candidate index."""

    period: int
    members: dict[int, BoosterProgress]

    @property
    def request(self) -> HistogramRequest:
        return next(iter(self.members.values())).request


class TrainingSet:
    """Training examples binned separately for each period. Examples must have a `label` and no missing features."""

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str],
        periods: Sequence[Period],
        bins: int = BINS,
    ):
        self.features = list(features)
        self.bins = bins
        self.size = sum(period.rows for period in periods)
        self.edges = compute_bin_edges(examples, features, periods, bins)
        self.rows = bin_examples(examples, features, periods, self.edges)
        label_stats = examples.agg(
            *(
                _summarize_labels(F.when(period.holds(), F.col("label")))
                for period in periods
            )
        ).first()
        self.starts, self.quanta = [], []
        for (label_sum, label_min, label_max), period in zip(label_stats, periods):
            self.starts.append(
                min(max(float(label_sum / period.rows), label_min), label_max)
            )
            # With this quantization step, sums of residuals up to eight times the label range fit a double's 53 bits.
            self.quanta.append(
                2.0 ** (math.frexp((label_max - label_min) * period.rows)[1] - 50)
            )


def fit_candidates(
    training: TrainingSet,
    candidates: Sequence[Settings],
    seed: int = SEED,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    shrink_first: bool = True,
) -> list[list[FitResult]]:
    """Fit every candidate on every period. The result is indexed by period, then candidate.

    Candidates that differ only in tree count are prefixes of a single fitted model. If `shrink_first` is false,
    the learning rate applies from the second tree on.
    """
    largest_candidates: dict[Settings, Settings] = {}
    for candidate in sorted(candidates):
        candidate.check()
        largest_candidates[without_tree_count(candidate)] = candidate
    boosters = [
        [
            Booster(settings, len(training.features), seed, quantum, shrink_first)
            for settings in largest_candidates.values()
        ]
        for quantum in training.quanta
    ]
    (_fit_task_parallel if training.size <= max_broadcast_rows else _fit_data_parallel)(
        training, boosters
    )

    def build_result(period: int, settings: Settings) -> FitResult:
        booster = boosters[period][
            list(largest_candidates).index(without_tree_count(settings))
        ]
        tree_slice = slice(settings.n_estimators)
        (residual_sums, row_counts), leaf_values = booster.totals[
            :, tree_slice
        ], booster.values(tree_slice)
        base_score = training.starts[period]
        edges = training.edges[period]
        features = training.features
        model = Model(
            features,
            settings,
            seed,
            serialize_trees(
                base_score, booster.splits.at(tree_slice), leaf_values, edges, features
            ),
        )
        return FitResult(model, row_counts.astype(np.int64), residual_sums, leaf_values)

    return [
        [build_result(period, candidate) for candidate in candidates]
        for period in range(len(boosters))
    ]


def fit_penalised(
    examples: DataFrame,
    features: Sequence[str],
    period: Period,
    settings: Settings,
    seed: int = SEED,
    bins: int = BINS,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> FitResult:
    """Fit one model to the examples in `period`."""
    return fit_candidates(
        TrainingSet(examples, features, [period], bins),
        [settings],
        seed,
        max_broadcast_rows,
    )[0][0]


def without_tree_count(settings: Settings) -> Settings:
    """Zero out `n_estimators` to get the grouping key for candidates that share a single fit."""
    return settings._replace(n_estimators=0)


def _summarize_labels(label: Column) -> Column:
    """Aggregate the label sum, minimum and maximum. The sum uses decimals so that it is independent of row order."""
    return F.struct(
        F.sum(label.cast("decimal(38, 9)")),
        F.min(label).cast("double"),
        F.max(label).cast("double"),
    )


def _fit_task_parallel(training: TrainingSet, boosters: list[list[Booster]]) -> None:
    spark = training.rows.sparkSession
    base_scores = training.starts
    bins = training.bins
    num_candidates = len(boosters[0])
    binned_batches = [BinnedBatch.of(row) for row in training.rows.collect()]
    period_batches = (
        BinnedBatch.joined(
            [batch for batch in binned_batches if batch.period == period]
        )
        for period in range(len(boosters))
    )
    # Use plain arrays because, unlike a task closure, a broadcast cannot ship this package's classes.
    blocks = [shuffle_rows(codes, labels) for _, codes, labels in period_batches]
    broadcast_blocks = spark.sparkContext.broadcast(blocks)
    booster_args = [
        booster.arguments for period_boosters in boosters for booster in period_boosters
    ]

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_id in (
            model_id for batch in batches for model_id in batch["id"].to_pylist()
        ):
            booster, (codes, label) = (
                Booster(*booster_args[model_id]),
                broadcast_blocks.value[model_id // num_candidates],
            )
            BinnedBlock(codes, bins).grow(
                booster, label - base_scores[model_id // num_candidates]
            )
            arrays = [
                *(array.astype(np.int16) for array in booster.splits),
                booster.totals,
            ]
            yield pa.record_batch(
                [[model_id], *([array.ravel()] for array in arrays)],
                ["id", "feature", "cut", "totals"],
            )

    # Schedule in reverse order so that the longest periods and deepest trees start first.
    model_ids = spark.range(len(booster_args) - 1, -1, -1, len(booster_args))
    fitted = model_ids.mapInArrow(
        fit_partition,
        "id long, feature array<short>, cut array<short>, totals array<double>",
    ).toArrow()
    broadcast_blocks.destroy()
    for model_id, *arrays in zip(*fitted.columns):
        booster = boosters[model_id.as_py() // num_candidates][
            model_id.as_py() % num_candidates
        ]
        for target, array in zip((*booster.splits, booster.totals), arrays):
            target[:] = array.values.to_numpy().reshape(target.shape)


def _fit_data_parallel(training: TrainingSet, boosters: list[list[Booster]]) -> None:
    active = {
        (period, i): booster
        for period, period_boosters in enumerate(boosters)
        for i, booster in enumerate(period_boosters)
    }
    initial_rdd = rdd = _init_residuals(training, len(boosters[0]))
    bins, cache_generation = training.bins, 0

    def get_progress(
        applied_trees: dict[tuple[int, int], int],
    ) -> dict[tuple[int, int], BoosterProgress]:
        return {
            key: BoosterProgress(
                booster.splits.at(slice(applied_trees[key], booster.tree + 1)),
                booster.values(slice(applied_trees[key], booster.tree)),
                booster.request(),
            )
            for key, booster in active.items()
        }

    with ExitStack() as current_cache:
        while active:
            applied_trees, cache_generation = {
                key: booster.tree for key, booster in active.items()
            }, cache_generation + 1
            with current_cache.pop_all() as previous_cache:
                current_cache.callback(
                    rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist
                )
                for _ in range(PASSES_PER_TABLE):
                    if active:
                        for key, histograms in _summed_histograms(
                            rdd, bins, get_progress(applied_trees)
                        ).items():
                            active[key].advance(histograms)
                        active = {
                            key: booster
                            for key, booster in active.items()
                            if not booster.is_done
                        }
                        previous_cache.close()
            if cache_generation % TABLES_PER_LINEAGE == 0:
                rdd, applied_trees = initial_rdd, dict.fromkeys(active, 0)
            rdd = rdd.mapPartitions(
                partial(_update_residuals, bins, get_progress(applied_trees))
            )


def _init_residuals(training: TrainingSet, num_candidates: int) -> RDD:
    """Build an RDD of batch tuples with residuals of shape (candidates, rows), in even partitions of bounded size.

    A cached RDD is sent to Python as its stored bytes, whereas a cached DataFrame is converted again on every pass.
    """
    cores = training.rows.sparkSession.sparkContext.defaultParallelism
    base_scores = training.starts
    tasks_per_core = math.ceil(
        training.size
        * (len(training.features) + 8 * num_candidates)
        / CACHED_BYTES_PER_TASK
        / cores
    )
    num_partitions = min(
        math.ceil(training.size / MIN_ROWS_PER_TASK), tasks_per_core * cores
    )

    def init_batch(row: Row) -> tuple:
        period, codes, labels = BinnedBatch.of(row)
        return period, codes, np.tile(labels - base_scores[period], (num_candidates, 1))

    with cached(training.rows) as binned_df:
        # Session configuration propagates to the tasks of a DataFrame action, but not to those of an RDD action.
        binned_df.count()
        return (
            binned_df.repartition(num_partitions)
            .sortWithinPartitions("period")
            .rdd.map(init_batch)
        )


def _summed_histograms(
    rows: RDD, bins: int, progress: dict[tuple[int, int], BoosterProgress]
) -> dict[tuple[int, int], np.ndarray]:
    """Aggregate each model's histograms. Candidates often have the same splits and then share all non-residual work."""
    by_request = defaultdict(dict)
    for (period, candidate), state in progress.items():
        by_request[period, state.question()][candidate] = state
    groups = [
        CandidateGroup(period, members) for (period, _), members in by_request.items()
    ]

    sums = rows.mapPartitions(partial(_task_histograms, bins, groups))
    num_partitions = rows.getNumPartitions()
    num_cells = sum(
        len(request.wanted) * len(request.columns) * bins
        for *_, request in progress.values()
    )
    if num_cells * num_partitions > MAX_COLLECTED_CELLS:
        sums = sums.reduceByKey(
            operator.add,
            min(num_partitions, sum(len(group.request.wanted) for group in groups)),
        )
    by_node = sums.reduceByKeyLocally(operator.add)
    histograms = {}
    for group_idx, group in enumerate(groups):
        totals = np.stack(
            [
                by_node[group_idx, node_idx]
                for node_idx in range(len(group.request.wanted))
            ],
            axis=1,
        )
        histograms |= {
            (group.period, candidate): totals[[index, -1]]
            for index, candidate in enumerate(group.members)
        }
    return histograms


def _task_histograms(
    bins: int, teams: Sequence[CandidateGroup], rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield a partition's histograms per candidate group and requested node: each member's residual sums, then row counts."""
    totals = {}
    for period, codes, residuals in map(BinnedBatch.joined, _iter_blocks(rows)):
        block = BinnedBlock(codes, bins)
        for group_idx, group in enumerate(teams):
            if group.period == period:
                if group_idx not in totals:
                    shape = (
                        len(group.members) // 2 + 1,
                        len(group.request.columns),
                        len(group.request.wanted) * bins,
                    )
                    totals[group_idx] = np.zeros(shape, complex)
                block.count(
                    totals[group_idx],
                    list(group.members.values()),
                    [residuals[candidate] for candidate in group.members],
                )
    for group_idx, packed in totals.items():
        histograms = np.array(
            [part for pair in packed for part in (pair.real, pair.imag)][
                : len(teams[group_idx].members) + 1
            ]
        )
        for node_idx, node_histograms in enumerate(
            np.split(histograms, histograms.shape[-1] // bins, axis=-1)
        ):
            yield (group_idx, node_idx), node_histograms.copy()


def _update_residuals(
    bins: int, progress: dict[tuple[int, int], BoosterProgress], rows: Iterator[tuple]
) -> Iterator[tuple]:
    for batches in _iter_blocks(rows):
        period, codes, residuals = BinnedBatch.joined(batches)
        block = BinnedBlock(codes, bins)
        for candidate, residual in enumerate(residuals):
            if state := progress.get((period, candidate)):
                residual[:] = block.remaining(residual, state.trees, state.values)
        ends = np.cumsum([batch_codes.shape[1] for _, batch_codes, _ in batches])
        for (_, batch_codes, _), batch_residuals in zip(
            batches, np.split(residuals, ends, axis=1)
        ):
            yield period, batch_codes, batch_residuals


def _iter_blocks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Yield lists of up to `BATCHES_PER_BLOCK` consecutive batches from the same period."""
    for _, period_batches in groupby(rows, operator.itemgetter(0)):
        while batches := list(islice(period_batches, BATCHES_PER_BLOCK)):
            yield batches
