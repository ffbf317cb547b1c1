"""Test distributed multi-pass boosting over packed rows against MLlib and single-task fits."""

import math
from unittest import mock

import numpy as np
import pytest
from pyspark import RDD
from queuecast.models.pooled import fitting
from queuecast.models.pooled.binning import compute_bin_edges
from queuecast.models.scoring import predict
from queuecast.models.settings import Settings
from queuecast.operators.splits import Calendar
from queuecast.storage import scratch
from tests.helpers import day, session_settings
from tests.test_models import FEATURES, SMALL_SETTINGS, make_examples

BASE_SETTINGS = Settings(max_depth=3, learning_rate=0.2, n_estimators=4)


@pytest.fixture(scope="module")
def examples(spark):
    return spark.createDataFrame(make_examples(series=10, days=100))


@pytest.fixture(scope="module")
def train(examples):
    return Calendar.of(examples).holdout().train


def test_distributed_fit_writes_no_files_and_unpersists_rdds_regardless_of_aggregation(
    spark, examples, train, monkeypatch
):
    expected = fitting.fit_penalised(examples, FEATURES, train, SMALL_SETTINGS).model
    overrides = {
        "MIN_ROWS_PER_TASK": 300,
        "PASSES_PER_TABLE": 4,
        "TABLES_PER_LINEAGE": 3,
        "MAX_COLLECTED_CELLS": 1000,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(fitting, name, value)
    monkeypatch.setattr(
        scratch,
        "shared_folder",
        mock.Mock(side_effect=AssertionError("nothing should be written")),
    )
    with mock.patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist_spy:
        assert (
            fitting.fit_penalised(
                examples, FEATURES, train, SMALL_SETTINGS, max_broadcast_rows=0
            ).model
            == expected
        )
    assert [call.args[0].is_cached for call in persist_spy.call_args_list] == [
        False
    ] * 9


def test_root_row_counts_are_computed_only_for_first_tree(examples, train, monkeypatch):
    settings = BASE_SETTINGS._replace(max_depth=1, n_estimators=3)
    histograms_spy = mock.Mock(wraps=fitting._summed_histograms)
    monkeypatch.setattr(fitting, "_summed_histograms", histograms_spy)
    fit = fitting.fit_penalised(
        examples.coalesce(1), FEATURES, train, settings, max_broadcast_rows=0
    )
    assert [
        call.args[2][0, 0].request.knows_counts
        for call in histograms_spy.call_args_list
    ] == [False, True, True]
    assert fit.rows.sum(axis=1).tolist() == [train.rows] * 3


def test_bin_edges_are_quantiles_of_rounded_values_across_batches(spark):
    def round_down(value: float) -> float:
        mantissa, exponent = math.frexp(value if math.isfinite(value) else 0)
        return math.ldexp(math.floor(mantissa * 2**12), exponent - 12)

    feature_values = [
        *np.random.default_rng(1).normal(0, 1e4, 60).tolist(),
        *[-0.0, math.nan, math.inf, -8.0, 1e300] * 8,
    ]
    df = spark.createDataFrame(
        [(day(0), value) for value in feature_values], "date date, x double"
    ).coalesce(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        edges = compute_bin_edges(df, ["x"], [Calendar.of(df).whole()], bins=5)
    assert edges[0, 0].tolist() == [
        sorted(map(round_down, feature_values))[index] for index in (9, 34, 65, 90)
    ]


@pytest.mark.parametrize("count", [2, 3])
def test_candidates_with_identical_splits_share_histograms(
    spark, examples, train, count, monkeypatch
):
    grid = [
        SMALL_SETTINGS._replace(max_depth=2, n_estimators=2, reg_alpha=alpha)
        for alpha in range(count)
    ]
    training_set = fitting.TrainingSet(examples.coalesce(1), FEATURES, [train])
    original_task_histograms = fitting._task_histograms
    histogram_count = spark.sparkContext.accumulator(0)

    def count_and_yield_histograms(*args):
        for histogram in original_task_histograms(*args):
            histogram_count.add(1)
            yield histogram

    monkeypatch.setattr(fitting, "_task_histograms", count_and_yield_histograms)
    (distributed_fits,), (single_task_fits,) = (
        fitting.fit_candidates(training_set, grid, max_broadcast_rows=n)
        for n in (0, train.rows)
    )
    assert [fit.model for fit in distributed_fits] == [
        fit.model for fit in single_task_fits
    ]
    assert histogram_count.value == 4
