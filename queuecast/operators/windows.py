"""Lags, rolling statistics and supervised framing of daily series.

The input has one row per series and `date`, so window partition size is bounded by the number of calendar days.
All windows of a series share one shuffle and one sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Lookback windows of one, two and three weeks.
ROLLING_WINDOW_SIZES = (7, 14, 21)
ROLLING_STATISTICS = ("mean", "std", "max", "min")


def row_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and ordered by date, for row-based frames."""
    return Window.partitionBy(*keys).orderBy("date")


def day_range_window(keys: Sequence[str], date_col: str = "date") -> WindowSpec:
    """Return a window partitioned by series and ordered by date, for range frames in calendar days."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(date_col))


def window_feature_names(
    value: str, spans: Sequence[int] = ROLLING_WINDOW_SIZES
) -> list[str]:
    """Return the names of the columns that `with_window_features` adds, in order."""
    suffixes = ["", *(f"_{statistic}" for statistic in ROLLING_STATISTICS)]
    return [f"{value}_{span}_day_lag{suffix}" for span in spans for suffix in suffixes]


def with_window_features(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    spans: Sequence[int] = ROLLING_WINDOW_SIZES,
    shift: int = 0,
) -> DataFrame:
    """Add the n-row lag and rolling mean, standard deviation, maximum and minimum of `value` for each span n.

    The rolling window ends `shift` rows before the current row, so it includes that row when `shift` is 0.
    A statistic is null unless all n values are present; NaN counts as missing.

    Spark recomputes a sliding frame for every row. To limit that cost, only one short frame is aggregated
    (a week for the default spans), and longer spans are derived from its lagged results.
    """
    window_spec = row_window(keys)
    block_size = math.gcd(*spans)
    observed = F.col(value)
    if dict(series.dtypes)[value] in ("float", "double"):
        observed = F.nanvl(observed, F.lit(None))
    block_stats = _summarize_block(observed, window_spec, block_size)
    lagged_block_stats = {
        f"{stat_name}_{block}": F.lag(stat_name, shift + block * block_size).over(
            window_spec
        )
        for block in range(max(spans) // block_size)
        for stat_name in block_stats
    }
    lags = {
        f"{value}_{span}_day_lag": F.lag(observed, span).over(window_spec)
        for span in spans
    }
    rolling_stats = {
        f"{lag_name}_{stat_name}": F.expr(sql_expr)
        for lag_name, span in zip(lags, spans)
        for stat_name, sql_expr in _combine_blocks(
            span // block_size, block_size
        ).items()
    }
    return (
        series.withColumns({**block_stats, **lags})
        .withColumns(lagged_block_stats)
        .withColumns(rolling_stats)
        .select(*series.columns, *window_feature_names(value, spans))
    )


def build_lag_columns(
    keys: Sequence[str], value: str, window: int, horizon: int
) -> dict[str, Column]:
    """Build lag columns from `{value}_day_1` (the oldest) to `{value}_day_{window}` (lagged by `horizon` rows)."""
    window_spec = row_window(keys)
    return {
        f"{value}_day_{day}": F.lag(value, horizon + window - day).over(window_spec)
        for day in range(1, window + 1)
    }


def frame_examples(
    series: DataFrame, keys: Sequence[str], value: str, window: int, offset: int
) -> DataFrame:
    """Build supervised examples: `window` lagged values, a gap of `offset` rows, and the current value as the label.

    The label is added as `{value}_day_{window + offset + 1}`. Rows with too few preceding rows for a
    full history are dropped; rows with missing values are kept.
    """
    columns = {
        **build_lag_columns(keys, value, window, offset + 1),
        f"{value}_day_{window + offset + 1}": F.col(value),
        "earlier_rows": row_index(keys),
    }
    return (
        series.withColumns(columns)
        .filter(F.col("earlier_rows") >= window + offset)
        .drop("earlier_rows")
    )


def row_index(keys: Sequence[str]) -> Column:
    """Return the zero-based index of each row within its series, in date order."""
    return (F.row_number().over(row_window(keys)) - 1).cast("bigint")


def lag_by_days(keys: Sequence[str], value: Column | str, days: int) -> Column:
    """Return the value exactly `days` calendar days earlier, or null if the series has no row for that date."""
    return F.max(value).over(day_range_window(keys).rangeBetween(-days, -days))


def get_last_n_rows(series: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the latest `n` rows of each series, ranked by an `age` column where 1 is the latest.

    Spark applies the limit in every task before the shuffle, so long histories are not shuffled in full.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("date"))
    )
    return series.withColumn("age", recency_rank).filter(F.col("age") <= n)


def _summarize_block(
    value: Column, window_spec: WindowSpec, block_size: int
) -> dict[str, Column]:
    """Return the sum, variance, maximum and minimum of the `block_size` rows ending at the current row.

    The sum is null unless all values are present.
    """
    frame = window_spec.rowsBetween(1 - block_size, 0)
    return {
        "block_sum": F.when(
            F.count(value).over(frame) == block_size,
            F.sum(value.cast("double")).over(frame),
        ),
        "block_variance": F.var_pop(value).over(frame),
        "block_max": F.max(value).over(frame),
        "block_min": F.min(value).over(frame),
    }


def _combine_blocks(num_blocks: int, block_size: int) -> dict[str, str]:
    """Build SQL for the combined statistics of the latest `num_blocks` blocks; each is null if a block is incomplete."""
    blocks = range(num_blocks)
    num_rows = num_blocks * block_size
    sum_sql = " + ".join(f"block_sum_{block}" for block in blocks)
    mean_sql = f"({sum_sql}) / {num_rows}"
    max_sql = reduce(
        "greatest({}, {})".format, (f"block_max_{block}" for block in blocks)
    )
    min_sql = reduce("least({}, {})".format, (f"block_min_{block}" for block in blocks))
    variance_terms = " + ".join(
        f"block_variance_{block} + pow(({num_blocks} * block_sum_{block} - ({sum_sql})) / {num_rows}, 2)"
        for block in blocks
    )
    std_sql = f"if({max_sql} = {min_sql}, 0, sqrt(({variance_terms}) * {block_size} / {num_rows - 1}))"
    null_guarded = (
        f"if(({sum_sql}) IS NULL, NULL, {sql_expr})"
        for sql_expr in (std_sql, max_sql, min_sql)
    )
    return dict(zip(ROLLING_STATISTICS, (mean_sql, *null_guarded)))
