"""Numeric expressions that safely handle missing, infinite and constant inputs."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mathematically equal rolling statistics can differ by floating-point rounding, depending on input order.
RELATIVE_TOLERANCE = 1e-13


def is_finite(value: Column) -> Column:
    """Return false for NaN and both infinities (Spark orders NaN above infinity), and null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def row_sum(values: Iterable[Column]) -> Column:
    """Sum the columns row-wise from left to right, returning null if any value is null."""
    return reduce(operator.add, values)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return row_sum(F.when(condition, 1).otherwise(0) for condition in conditions)


def reproducible_mean(value: Column) -> Column:
    """Compute a deterministic mean by summing in sorted order, so equal inputs give identical results.

    Each group's values are collected in memory, so use this only for groups bounded by date range or fold count.
    """
    return F.try_divide(
        F.aggregate(F.sort_array(F.collect_list(value)), F.lit(0.0), operator.add),
        F.count(value),
    )


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant."""
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        _is_non_constant(x) & _is_non_constant(y),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson)),
    )


def _is_non_constant(value: Column) -> Column:
    min_value = F.min(value).cast("double")
    max_value = F.max(value).cast("double")
    return max_value - min_value > F.abs(max_value) * RELATIVE_TOLERANCE
