"""Boosted-tree hyperparameters and parameter grids for tuning."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple, get_type_hints

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED = 7
MAX_DEPTH = 10


class Settings(NamedTuple):
    """Hyperparameters. `colsample_bytree` is the fraction of features sampled per tree; lambda is L2 and alpha L1."""

    max_depth: int = 5
    learning_rate: float = 0.05
    n_estimators: int = 100
    colsample_bytree: float = 1.0
    reg_lambda: float = 0
    reg_alpha: float = 0

    def check(self) -> None:
        if not (
            1 <= self.max_depth <= MAX_DEPTH
            and self.n_estimators >= 1
            and self.learning_rate > 0
            and 0 < self.colsample_bytree <= 1
            and min(self.reg_lambda, self.reg_alpha) >= 0
        ):
            raise ValueError(f"a setting is out of range: {self}")


def log_key(param_name: str) -> str:
    """Return the key a hyperparameter is logged under. Regularization terms are logged as `lambda` and `alpha`."""
    return param_name.removeprefix("reg_")


def expand_grid(**param_grid: Sequence[float]) -> tuple[Settings, ...]:
    """Return every combination of the given values, last parameter varying fastest. The index is the `trial_id`."""
    return tuple(
        Settings(**dict(zip(param_grid, values)))
        for values in itertools.product(*param_grid.values())
    )


# Standard search grid: 216 combinations.
FULL_GRID = expand_grid(
    max_depth=(3, 4, 5),
    learning_rate=(0.01, 0.05),
    n_estimators=(100, 200, 300),
    colsample_bytree=(0.3, 0.5, 0.7),
    reg_lambda=(75, 100),
    reg_alpha=(75, 100),
)


def build_candidate_table(
    spark: SparkSession, candidates: Sequence[NamedTuple]
) -> DataFrame:
    """Build one row per candidate: `trial_id`, its typed fields, and a `settings` map of log key to string value.

    The table is no larger than `candidates`, so it is marked for broadcast.
    """
    arrow_types = {int: pa.int32(), float: pa.float64()}
    fields = {
        name: pa.array(
            [getattr(candidate, name) for candidate in candidates],
            arrow_types[field_type],
        )
        for name, field_type in get_type_hints(type(candidates[0])).items()
    }
    logged_params = [
        [(log_key(name), str(value)) for name, value in candidate._asdict().items()]
        for candidate in candidates
    ]
    columns = {
        "trial_id": pa.array(range(len(candidates)), pa.int32()),
        **fields,
        "settings": pa.array(logged_params, pa.map_(pa.string(), pa.string())),
    }
    return F.broadcast(spark.createDataFrame(pa.table(columns)))
