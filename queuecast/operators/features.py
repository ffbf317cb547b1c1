"""Build the wide feature table for call forecasting from call history, calendar and reservation data."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.dates import (
    CALENDAR_PARTS,
    calendar_parts,
    iso_weekday,
    weekend_flag,
)
from queuecast.operators.stretches import (
    MARKET_SEGMENT_KEY,
    join_market_buckets,
    explode_buckets,
)
from queuecast.operators.windows import (
    ROLLING_WINDOW_SIZES,
    ROLLING_STATISTICS,
    frame_examples,
    get_last_n_rows,
    window_feature_names,
    with_window_features,
)
from queuecast.sources.feeds import CALLS, HOLIDAY_FLAGS, RESERVATIONS

QUEUE_KEY = ["queue_id"]
MARKET_KEY = ["market_id"]
RESERVED_NAMES = (
    "queue_id",
    "market_id",
    "date",
    "calls",
    "label",
    "features",
    "prediction",
    "period",
    "fold",
)


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration of an example's features and label.

    Each example has `window` history values, with `offset` rows between the last of them and the label. By
    default the rolling statistics end on the label's own row, so they leak the target.
    With `leak_free` they end on the last history row, as required for a real forecast. `covariates` lists
    additional reservation columns to use as features unchanged.
    """

    window: int = 7
    offset: int = 6
    leak_free: bool = False
    spans: tuple[int, ...] = ROLLING_WINDOW_SIZES
    covariates: tuple[str, ...] = ()

    def __post_init__(self):
        if self.window < 1 or self.offset < 0 or min(self.spans) < 2:
            raise ValueError(
                f"need window >= 1, offset >= 0 and spans >= 2, got {self}"
            )
        if self.leak_free and min(self.spans) < self.horizon:
            raise ValueError(
                f"a lag of {min(self.spans)} rows is not known {self.horizon} rows ahead"
            )
        names = [name.lower() for name in (*self.columns, *RESERVED_NAMES)]
        for name in self.covariates:
            if (
                not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII)
                or names.count(name.lower()) > 1
            ):
                raise ValueError(
                    f"a covariate needs a plain name that no other column has, got {name!r}"
                )

    def without_covariates(self) -> FeatureConfig:
        """Return a copy without covariates, leaving only the features the feeds can supply."""
        return replace(self, covariates=())

    @property
    def horizon(self) -> int:
        return self.offset + 1

    @property
    def shift(self) -> int:
        return self.horizon if self.leak_free else 0

    @property
    def gap(self) -> int:
        """Number of rows to skip between training and evaluation, as their labels are unknown at forecast time."""
        return self.offset if self.leak_free else 0

    @property
    def reach(self) -> int:
        """Lookback length: the number of preceding rows in a series that an example depends on."""
        return max(
            self.window + self.offset, max(self.spans), max(self.spans) + self.shift - 1
        )

    @property
    def label(self) -> str:
        return f"calls_day_{self.window + self.horizon}"

    @property
    def history(self) -> list[str]:
        return [f"calls_day_{day}" for day in range(1, self.window + 1)]

    @property
    def columns(self) -> list[str]:
        """The feature table's columns after queue, market and date."""
        return [
            *self.history,
            self.label,
            "weekday",
            *CALENDAR_PARTS,
            *window_feature_names("calls", self.spans),
            *RESERVATIONS.values,
            *window_feature_names("total_reservations", self.spans),
            "is_weekend",
            *self.covariates,
        ]

    @property
    def features(self) -> list[str]:
        """Model input columns: everything except the label and the same-day reservation total."""
        return [
            name
            for name in self.columns
            if name not in (self.label, "total_reservations")
        ]


WEEK_AHEAD = FeatureConfig()
LEAK_FREE = FeatureConfig(leak_free=True)
CALENDAR_FEATURES = ["weekday", *CALENDAR_PARTS, "is_weekend", *HOLIDAY_FLAGS]


def build_reservation_features(
    reservations_df: DataFrame, config: FeatureConfig = WEEK_AHEAD
) -> DataFrame:
    """Compute lags and rolling statistics of the daily reservation totals for each market."""
    daily_df = reservations_df.select(
        *RESERVATIONS.key, *RESERVATIONS.values, *config.covariates
    )
    return with_window_features(
        daily_df, MARKET_KEY, "total_reservations", config.spans, config.shift
    )


def build_features(
    calls_df: DataFrame,
    reservations_df: DataFrame,
    config: FeatureConfig = WEEK_AHEAD,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Build one example per queue and day that has a full history and a reservation row for its market.

    Windows run over entire series, including unmatched days, so this uses an outer join and drops
    unmatched days afterwards. Both the call and reservation windows are computed after the last shuffle,
    and the result stays partitioned by queue, so wide rows are never shuffled. `keep` lists additional
    columns of `calls_df` to pass through.
    """
    buckets_df = join_market_buckets(
        calls_df.select(*CALLS.key, *CALLS.values, *keep),
        reservations_df.select(
            *RESERVATIONS.key, *RESERVATIONS.values, *config.covariates
        ),
        config.reach,
    )
    return (
        explode_buckets(buckets_df)
        .transform(
            with_window_features,
            MARKET_SEGMENT_KEY,
            "total_reservations",
            config.spans,
            config.shift,
        )
        .filter("is_own_day")
        .transform(with_window_features, QUEUE_KEY, "calls", config.spans, config.shift)
        .transform(frame_examples, QUEUE_KEY, "calls", config.window, config.offset)
        .filter("has_reservations")
        .withColumns(
            {**calendar_parts("date"), "is_weekend": weekend_flag(F.col("weekday"))}
        )
        .select("queue_id", "market_id", "date", *keep, *config.columns)
    )


def select_model_columns(features_df: DataFrame, config: FeatureConfig) -> DataFrame:
    """Select the keys, `label` and model features from a feature table."""
    return features_df.select(
        "queue_id",
        "market_id",
        "date",
        F.col(config.label).alias("label"),
        *config.features,
    )


def is_complete(config: FeatureConfig, features: Sequence[str] | None = None) -> Column:
    """Return a predicate that is true when all `features` (by default `config.features`) are non-null.

    If a series' longest rolling mean is non-null, so are all its rolling statistics. Checking only that column
    lets Spark prune the others in jobs that don't use them.
    """
    checked_cols = list(features or config.features)
    for value_col in ("calls", "total_reservations"):
        longest_mean = f"{value_col}_{max(config.spans)}_day_lag_mean"
        if longest_mean in checked_cols:
            rolling_cols = {
                name
                for name in window_feature_names(value_col, config.spans)
                if name.endswith(ROLLING_STATISTICS)
            }
            checked_cols = [
                name
                for name in checked_cols
                if name == longest_mean or name not in rolling_cols
            ]
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in checked_cols))


def filter_complete_examples(
    features_df: DataFrame, config: FeatureConfig = WEEK_AHEAD
) -> DataFrame:
    """Return the queue, date, `label` and model features of the examples with no missing values.

    Unshifted statistics include the same-day reservation total, so when they are used a missing total also
    drops the example.
    """
    return (
        select_model_columns(features_df, config)
        .drop("market_id")
        .filter(is_complete(config) & F.col("label").isNotNull())
    )


def extend_to_horizon(
    calls_df: DataFrame, config: FeatureConfig = LEAK_FREE
) -> DataFrame:
    """Return the latest rows of each call series, plus future dates with null `calls` up to the horizon.

    `horizon` is 0 on reported days and counts up from 1 on future days, which inherit the last reported market.
    """
    recent_df = get_last_n_rows(calls_df, QUEUE_KEY, config.reach)
    days_ahead = F.sequence(
        F.lit(0), F.when(F.col("age") == 1, config.horizon).otherwise(0)
    )
    date = F.date_add("date", "horizon")
    is_reported = F.col("horizon") == 0
    return recent_df.withColumn("horizon", F.explode(days_ahead)).withColumns(
        {
            "date": date,
            "calls": F.when(is_reported, F.col("calls")),
            "weekday": F.when(is_reported, F.col("weekday")).otherwise(
                iso_weekday(date)
            ),
        }
    )


def build_forecast_features(
    calls_df: DataFrame, reservations_df: DataFrame, config: FeatureConfig = LEAK_FREE
) -> DataFrame:
    """Build unlabelled examples for the days after each queue's last date, up to the horizon."""
    if not config.leak_free:
        raise ValueError("days without a count can only have leak-free features")
    features_df = build_features(
        extend_to_horizon(calls_df, config), reservations_df, config, keep=("horizon",)
    )
    return features_df.filter(F.col("horizon") > 0).select(
        "queue_id", "market_id", "date", "horizon", *config.features
    )
