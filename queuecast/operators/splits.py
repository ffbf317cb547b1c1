"""Chronological train/test splits and expanding-window folds, per series or on a shared calendar."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.dates import date_literal
from queuecast.operators.windows import row_window, row_index
from queuecast.sources.literals import create_local_df

TRAIN_FRACTION = 0.8


class FoldBounds(NamedTuple):
    """Inclusive, zero-based bounds of a fold. Values are Columns if the training size is a Column, otherwise ints."""

    train_start: int | Column
    train_end: int | Column
    val_start: int | Column
    val_end: int | Column


@dataclass(frozen=True)
class Folds:
    """Expanding-window cross-validation settings.

    The last `count` blocks of `size` positions are the validation sets. Each fold trains on all positions
    before its validation set, excluding the `gap` positions immediately preceding it.
    """

    count: int = 4
    size: int = 100
    gap: int = 0

    def __post_init__(self):
        if self.count < 1 or self.size < 1 or self.gap < 0:
            raise ValueError(f"need count >= 1, size >= 1 and gap >= 0, got {self}")

    @property
    def numbers(self) -> range:
        return range(1, self.count + 1)

    def fit_in(self, train_size: int | Column) -> bool | Column:
        """Return whether `train_size` is large enough for the first fold to have training data."""
        return train_size > self.count * self.size + self.gap

    def bounds(self, train_size: int | Column, fold: int | Column) -> FoldBounds:
        val_start = train_size - self.size * (self.count + 1 - fold)
        return FoldBounds(
            train_size * 0,
            val_start - self.gap - 1,
            val_start,
            val_start + self.size - 1,
        )


def with_holdout(
    examples: DataFrame,
    keys: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    gap: int = 0,
) -> DataFrame:
    """Split each series chronologically, adding the `pos`, `split` and `train_rows` columns.

    The earliest `train_fraction` of rows are 'train' and the rest 'test'. The last `gap` training rows
    are marked 'gap' instead.
    """
    series_window = row_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    train_rows = F.floor(F.count("*").over(series_window) * train_fraction) - gap
    indexed = examples.withColumns({"pos": row_index(keys), "train_rows": train_rows})
    holdout_offset = F.col("pos") - F.col("train_rows")
    split = (
        F.when(holdout_offset < 0, "train")
        .when(holdout_offset < gap, "gap")
        .otherwise("test")
    )
    return indexed.withColumns(
        {"split": split, "train_rows": F.greatest("train_rows", F.lit(0))}
    )


def in_split(name: str) -> Column:
    return F.col("split") == name


def with_folds(examples: DataFrame, folds: Folds) -> DataFrame:
    """Explode the output of `with_holdout` to one row per example and `fold`, with `role` 'train' or 'val'.

    Series that are too short for the folds are dropped.
    """
    pos = F.col("pos")
    bounds = folds.bounds(F.col("train_rows"), F.col("fold"))
    role = F.when(pos <= bounds.train_end, "train").when(
        pos.between(bounds.val_start, bounds.val_end), "val"
    )
    return (
        examples.filter(folds.fit_in(F.col("train_rows")) & in_split("train"))
        .withColumn("fold", F.explode(F.lit(list(folds.numbers))))
        .withColumn("role", role)
        .filter(F.col("role").isNotNull())
    )


def filter_training_dates(
    examples: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Lazily filter `examples` to the training period of `Calendar.holdout`.

    Spark reuses the same shuffle files for the dates and the rows, so wide examples need not be materialized.
    """
    calendar = (
        examples.select("date")
        .distinct()
        .agg(F.sort_array(F.collect_list("date")).alias("dates"))
    )
    train_size = F.floor(F.size("dates") * train_fraction).cast("int")
    train_dates = calendar.select(
        F.explode(F.slice("dates", 1, train_size)).alias("date")
    )
    return examples.join(F.broadcast(train_dates), "date").select(*examples.columns)


class Period(NamedTuple):
    """An inclusive date range of a shared calendar, with its row count."""

    first: datetime.date
    last: datetime.date
    rows: int

    def holds(self, date_col: str = "date") -> Column:
        return F.col(date_col).between(
            date_literal(self.first), date_literal(self.last)
        )


class Split(NamedTuple):
    """A training period and its test period."""

    train: Period
    test: Period


@dataclass(frozen=True)
class Calendar:
    """The sorted distinct dates across all series, with their row counts.

    Splitting all series at the same dates prevents future data from leaking across series in a pooled model.
    The calendar scales with the time span rather than the data volume, and splits become plain date filters.
    """

    dates: list[datetime.date]
    rows: list[int]

    @classmethod
    def of(cls, examples: DataFrame) -> Calendar:
        date_counts = sorted(examples.groupBy("date").count().collect())
        return cls(
            [date for date, _ in date_counts],
            [row_count for _, row_count in date_counts],
        )

    def train_length(self, train_fraction: float = TRAIN_FRACTION) -> int:
        return math.floor(len(self.dates) * train_fraction)

    def with_positions(self, examples: DataFrame) -> DataFrame:
        """Add `date_pos`, the zero-based date index. The broadcast has one row per date, so always under 4 million."""
        positions = create_local_df(
            examples.sparkSession,
            list(enumerate(self.dates)),
            "date_pos bigint, date date",
        )
        return examples.join(F.broadcast(positions), "date")

    def period(self, start: int, end: int) -> Period:
        return Period(
            self.dates[start], self.dates[end], sum(self.rows[start : end + 1])
        )

    def whole(self) -> Period | None:
        return self.period(0, len(self.dates) - 1) if self.dates else None

    def holdout(self, gap: int = 0) -> Split | None:
        """Split the dates into the earliest 80% for training, excluding the last `gap`, and 20% for testing."""
        return self.split_at(self.train_length(), gap)

    def split_at(self, test_start: int, gap: int = 0) -> Split | None:
        """Split at index `test_start`, excluding the `gap` dates before it. Return None if no training dates remain."""
        if test_start <= gap:
            return None
        return Split(
            self.period(0, test_start - gap - 1),
            self.period(test_start, len(self.dates) - 1),
        )

    def folds(self, folds: Folds) -> dict[int, Split]:
        """Return the splits of the training dates by fold number, or an empty dict if there are too few dates."""
        train_size = self.train_length()
        if not folds.fit_in(train_size):
            return {}
        bounds_by_fold = {
            fold: folds.bounds(train_size, fold) for fold in folds.numbers
        }
        return {
            fold: Split(
                self.period(bounds.train_start, bounds.train_end),
                self.period(bounds.val_start, bounds.val_end),
            )
            for fold, bounds in bounds_by_fold.items()
        }
