"""Test the training jobs' holdout accuracy, experiment logs and model save/load round trips."""

import os
import re

import numpy as np
import pandas as pd
import pytest
from queuecast.models.settings import Settings, expand_grid
from queuecast.operators.features import LEAK_FREE, WEEK_AHEAD
from queuecast.plans.monitoring.saved_models import score_feeds
from queuecast.plans.training import studies
from queuecast.tracking.experiment import Experiment
from tests.helpers import (
    run_reference_sql,
    make_call_report,
    day,
    make_reservation_report,
    seasonal_count,
    values,
    write_tables,
)

FAST_SETTINGS = Settings(max_depth=3, learning_rate=0.2, n_estimators=25)
FEW_TREES_SETTINGS = FAST_SETTINGS._replace(n_estimators=5)
SMALL_GRID = expand_grid(
    max_depth=(1, 2), learning_rate=(0.05, 0.3), n_estimators=(5, 15), reg_lambda=(75,)
)


def mse(pdf: pd.DataFrame, prediction) -> float:
    return np.mean((pdf["label"] - prediction) ** 2)


def split_by_date(
    examples: pd.DataFrame, gap: int = 0
) -> tuple[pd.DataFrame, pd.DataFrame]:
    dates = sorted(set(examples["date"]))
    split_index = int(len(dates) * 0.8)
    return (
        examples[examples["date"] < dates[split_index - gap]],
        examples[examples["date"] >= dates[split_index]],
    )


def labels(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(zip(pdf["queue_id"], pdf["date"], pdf["label"]))


def read_logged_values(experiment: Experiment, table_name: str, run_id: str) -> dict:
    run_df = experiment.read(table_name).where(f"run_id = '{run_id}'")
    return dict(values(run_df, f"{table_name[:-1]}_key", f"{table_name[:-1]}_value"))


@pytest.fixture(scope="module")
def examples(sample_dir) -> pd.DataFrame:
    return run_reference_sql("train_test_table", sample_dir).to_pandas()


@pytest.fixture(scope="module")
def leak_free(sample_dir) -> pd.DataFrame:
    return run_reference_sql("leak_free_features", sample_dir).to_pandas().dropna()


@pytest.fixture(scope="module")
def booked_dir(tmp_path_factory) -> str:
    """Write feeds where calls depend on random advance bookings no other feature predicts. All dates are in 2020."""
    bookings = np.random.default_rng(4).integers(100, 1000, 200).tolist()
    tables = {
        "call_days": [
            make_call_report(
                10 * offset + queue_id,
                queue_id,
                day(offset),
                booking_count + seasonal_count(day(offset), 100 + queue_id),
            )
            for offset, booking_count in enumerate(bookings)
            for queue_id in range(5)
        ],
        "reservation_days": [
            make_reservation_report(
                offset, 1, day(offset), reservations_2months_advance=booking_count
            )
            for offset, booking_count in enumerate(bookings)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("booked"), tables)


def test_ablation_identifies_predictive_features(spark, booked_dir):
    result = (
        studies.covariate_ablation(spark, booked_dir, settings=FAST_SETTINGS)
        .toPandas()
        .set_index("feature_set")
    )
    assert dict(result["n_features"]) == {"calls": 22, "calls_calendar": 31, "all": 47}
    assert set(zip(result["train_rows"], result["test_rows"])) == {(5 * 132, 5 * 35)}
    assert result.loc["all", "mse"] < result["mse"].drop("all").min() / 10


def test_permutation_importance_is_highest_for_signal_and_zero_for_constants(
    spark, booked_dir
):
    result = studies.permutation_importance(
        spark, booked_dir, settings=FAST_SETTINGS
    ).toPandas()
    ranked = result.sort_values(
        ["permuted_mse", "feature"], ascending=[False, True]
    ).set_index("feature")
    assert list(ranked["place"]) == list(range(1, 48))
    assert set(ranked.index) == set(LEAK_FREE.features) == set(WEEK_AHEAD.features)
    assert ranked.index[0] == "reservations_2months_advance"
    assert (
        ranked.loc["year", "permuted_mse"]
        == ranked.loc["year", "base_mse"]
        < ranked["permuted_mse"].max() / 10
    )
