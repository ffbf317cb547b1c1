"""Test the model trainers against naive reference implementations."""

from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from queuecast.models.ensemble import NODES_SCHEMA
from queuecast.models.explaining import explain_by_series
from queuecast.models.pooled import fitting
from queuecast.models.pooled.fitting import TrainingSet, fit_candidates, fit_penalised
from queuecast.models.pooled.growth import BinnedBlock, HistogramRequest, TreeBlockView
from queuecast.models.scoring import predict, predict_each
from queuecast.models.settings import FULL_GRID, SEED, Settings, build_candidate_table
from queuecast.models.trees import (
    Splits,
    _compute_histogram_indices,
    fit_boosted_trees,
    encode,
    compute_leaf_values,
    sample_columns,
)
from queuecast.operators.features import WEEK_AHEAD
from queuecast.operators.splits import Calendar, Folds
from queuecast.sources.tables import SchemaError
from tests.helpers import (
    run_reference_sql,
    day,
    session_settings,
    values,
    reference_predict,
)

KEYS = ["series"]
FEATURES = ["size", "weekday", "flag", "noise", "constant"]
SMALL_SETTINGS = Settings(
    max_depth=3,
    learning_rate=0.3,
    n_estimators=12,
    colsample_bytree=0.8,
    reg_lambda=5,
    reg_alpha=20,
)
WIDE_CANDIDATES = [Settings(3, 0.3, 3, 0.5, 75, 100), Settings(2, 0.5, 2, 0.3, 100, 75)]


def make_examples(series: int, days: int) -> pd.DataFrame:
    """Generate low-cardinality features, so binning is lossless, and a label with feature interactions."""
    rng = np.random.default_rng(3)
    num_rows = series * days
    pdf = pd.DataFrame(
        {
            "series": np.arange(num_rows) // days,
            "date": [day(n % days) for n in range(num_rows)],
        }
    )
    for name, cardinality in zip(FEATURES, (6, 7, 2, 5, 1)):
        pdf[name] = rng.integers(cardinality, size=num_rows)
    signal = (
        100 * (1 + pdf["size"]) * np.where(pdf["weekday"] > 4, 0.4, 1)
        + 150 * pdf["flag"]
    )
    return pdf.assign(label=signal + rng.normal(0, 20, num_rows))


def reference_boosting(
    train: pd.DataFrame, test: pd.DataFrame, settings: Settings, features=FEATURES
) -> np.ndarray:
    """Predict `test` with exact greedy boosting, trying every value of every sampled feature at each node."""

    def soft_threshold_sum(residuals):
        return np.sign(residuals.sum()) * max(
            abs(residuals.sum()) - settings.reg_alpha, 0
        )

    def score(residuals):
        return soft_threshold_sum(residuals) ** 2 / (
            len(residuals) + settings.reg_lambda
        )

    def grow_tree(node_mask, depth, columns, residual):
        train_mask = node_mask & is_train
        candidate_splits = [
            x[:, column] <= value
            for column in columns
            for value in np.unique(x[train_mask, column])[:-1]
        ]
        gains = [
            score(residual[train_mask & left]) + score(residual[train_mask & ~left])
            for left in candidate_splits
        ]
        if depth == 0 or max(gains, default=0) <= score(residual[train_mask]) + 1e-6:
            return (
                node_mask
                * settings.learning_rate
                * soft_threshold_sum(residual[train_mask])
                / (train_mask.sum() + settings.reg_lambda)
            )
        left = candidate_splits[np.argmax(gains)]
        return sum(
            grow_tree(node_mask & side, depth - 1, columns, residual)
            for side in (left, ~left)
        )

    combined = pd.concat([train, test])
    x = combined[features].to_numpy()
    label = combined["label"].to_numpy()
    is_train = np.arange(len(combined)) < len(train)
    prediction = np.full(len(combined), train["label"].mean())
    for columns in sample_columns(len(features), settings, SEED):
        prediction += grow_tree(
            np.ones(len(combined), bool),
            settings.max_depth,
            columns,
            label - prediction,
        )
    return prediction[~is_train]


@pytest.fixture(scope="module")
def panel() -> pd.DataFrame:
    return make_examples(series=60, days=200)


@pytest.fixture(scope="module")
def examples(spark, panel):
    return spark.createDataFrame(panel).cache()


@pytest.fixture(scope="module")
def split(examples):
    return Calendar.of(examples).holdout()


@pytest.fixture(scope="module")
def fit(examples, split):
    return fit_penalised(examples, FEATURES, split.train, SMALL_SETTINGS)


def test_grid_varies_its_last_axis_fastest(spark):
    assert len(set(FULL_GRID)) == 216
    assert FULL_GRID[:2] == ((3, 0.01, 100, 0.3, 75, 75), (3, 0.01, 100, 0.3, 75, 100))
    assert FULL_GRID[-1] == (5, 0.05, 300, 0.7, 100, 100)
    logged_params = (
        build_candidate_table(spark, FULL_GRID)
        .where("trial_id = 1")
        .first()["settings"]
    )
    assert [
        logged_params[key] for key in ("max_depth", "learning_rate", "lambda", "alpha")
    ] == ["3", "0.01", "75", "100"]


def test_leaf_values_match_hand_calculated_values():
    residual_sums = np.array([1000, -1000, 74, 0])
    row_counts = np.array([10, 10, 10, 0])
    assert compute_leaf_values(
        residual_sums, row_counts, 0.05, 75, 75
    ) == pytest.approx([0.544118, -0.544118, 0, 0], abs=1e-6)


@pytest.mark.parametrize(
    "wrong",
    [{"max_depth": 0}, {"n_estimators": 0}, {"colsample_bytree": 0}, {"reg_alpha": -1}],
)
def test_rejects_out_of_range_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong).check()


def test_level_histograms_are_built_in_one_call_and_skip_finished_leaves():
    pdf = make_examples(series=1, days=200)
    candidates = [Settings(depth, n_estimators=1) for depth in (1, 3)]
    bin_indices = pdf[FEATURES].to_numpy(np.uint8).T
    label = pdf["label"].to_numpy()
    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        fit_boosted_trees(
            [bin_indices] * 2,
            [label - label.mean()] * 2,
            candidates,
            Splits.none(1, 2, depth=3),
            [np.arange(len(FEATURES))],
        )
    assert [len(call.args[1]) for call in add_spy.at.call_args_list] == [
        2 * bin_indices.size,
        bin_indices.size,
        bin_indices.size,
    ]


@pytest.mark.parametrize(
    "features, bins, width", [(5, 7, 1), (32, 32, 2), (256, 1, 2), (300, 256, 4)]
)
def test_histogram_indices_use_narrowest_dtype(features, bins, width):
    indices = _compute_histogram_indices(
        np.full((features, 2), bins - 1, np.uint8), bins
    )
    assert indices.tolist() == [list(range((bins - 1) * features, bins * features))] * 2
    assert indices.itemsize == width


@pytest.mark.parametrize("columns", [[3], [0, 4], [0, 1, 2, 4, 5]])
@pytest.mark.parametrize("bins", [2, 16, 256])
def test_histograms_match_reference_sums_for_large_small_and_empty_nodes(columns, bins):
    rng = np.random.default_rng(bins)
    node_ids = rng.permutation(np.repeat([0, 2], [70_000, 3]))
    bin_indices = rng.integers(bins, size=(6, len(node_ids)), dtype=np.uint8)
    residual = rng.integers(-9, 9, len(node_ids))
    expected = np.zeros((2, 3, len(columns), bins))
    for position, column in enumerate(columns):
        np.add.at(expected[0], (node_ids, position, bin_indices[column]), residual)
        np.add.at(expected[1], (node_ids, position, bin_indices[column]), 1)

    root_request, deeper_request = (
        HistogramRequest(level, np.arange(level + 1), np.array(columns), quantum=0.5)
        for level in (0, 2)
    )
    block_view = TreeBlockView(BinnedBlock(bin_indices, bins), root_request, residual)
    np.testing.assert_array_equal(
        block_view.histograms(deeper_request, node_ids), expected
    )
    np.testing.assert_array_equal(
        block_view.histograms(root_request, np.zeros_like(node_ids)),
        expected.sum(axis=1, keepdims=True),
    )


def test_pooled_leaves_are_exact_over_all_rows(panel, split, fit):
    train = panel[panel["date"] <= split.train.last]
    rows = train.to_dict("records")
    residual = (train["label"] - train["label"].mean()).to_numpy()
    base_tree, *trees = fit.model.trees.to_pylist()
    assert base_tree[0]["leaf"] == pytest.approx(train["label"].mean())
    for index, nodes in enumerate(trees):
        indexed_nodes = [
            node | {"leaf": position} for position, node in enumerate(nodes)
        ]
        leaf_ids = np.array(
            [int(reference_predict([indexed_nodes], row)) for row in rows]
        )
        leaf_stats = pd.Series(residual).groupby(leaf_ids).agg(["sum", "count"])
        leaf_values = (
            0.3
            * np.sign(leaf_stats["sum"])
            * (leaf_stats["sum"].abs() - 20).clip(0)
            / (leaf_stats["count"] + 5)
        )
        np.testing.assert_allclose(
            [nodes[position]["leaf"] for position in leaf_stats.index],
            leaf_values,
            atol=1e-9,
        )
        assert sorted(fit.rows[index][fit.rows[index] > 0]) == sorted(
            leaf_stats["count"]
        )
        sampled_features = {
            FEATURES[column]
            for column in sample_columns(len(FEATURES), SMALL_SETTINGS, SEED)[index]
        }
        assert {node["feature"] for node in nodes} <= sampled_features | {None}
        residual = residual - leaf_values[leaf_ids].to_numpy()


def test_pooled_model_matches_greedy_boosting(panel, examples, split):
    settings = SMALL_SETTINGS._replace(learning_rate=0.05, n_estimators=150)
    model = fit_penalised(examples, FEATURES, split.train, settings).model
    scored_df = predict(
        examples.where(split.test.holds()), model, ["series", "date"]
    ).orderBy("series", "date")

    train = panel[panel["date"] <= split.train.last]
    test = panel[panel["date"] >= split.test.first]
    np.testing.assert_allclose(
        values(scored_df, "prediction"), reference_boosting(train, test, settings)
    )


@pytest.fixture(scope="module")
def wide_panel(sample_dir) -> pd.DataFrame:
    return run_reference_sql("train_test_table", sample_dir).to_pandas()


@pytest.fixture(scope="module")
def wide_training(spark, wide_panel):
    """Return the sample's first and last training periods and a TrainingSet factory that takes a partition count."""
    df = spark.createDataFrame(pa.Table.from_pandas(wide_panel)).cache()
    folds = Calendar.of(df).folds(Folds())
    periods = [folds[1].train, folds[4].train]
    return periods, lambda partitions: TrainingSet(
        df.repartition(partitions), WEEK_AHEAD.features, periods
    )


def test_histogram_pass_reads_examples_as_packed_batches(
    spark, examples, split, monkeypatch
):
    original_summed_histograms = fitting._summed_histograms
    rows_read = []
    settings = SMALL_SETTINGS._replace(max_depth=2, n_estimators=2)

    def count_rows_and_sum_histograms(rows, *args):
        rows_read.append(rows.count())
        return original_summed_histograms(rows, *args)

    monkeypatch.setattr(fitting, "_summed_histograms", count_rows_and_sum_histograms)
    monkeypatch.setattr(fitting, "PASSES_PER_TABLE", 2)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        distributed_fit = fit_penalised(
            examples.coalesce(1), FEATURES, split.train, settings, max_broadcast_rows=0
        )
    assert 1 < max(rows_read) < split.train.rows / 20
    assert (
        distributed_fit.model
        == fit_penalised(examples, FEATURES, split.train, settings).model
    )


def test_pooled_model_ignores_row_order_and_holdout_rows(examples, split, fit):
    is_holdout = split.test.holds()
    modified_df = examples.withColumns(
        {
            name: F.when(is_holdout, 99).otherwise(F.col(name))
            for name in ("label", "size")
        }
    )
    refit = fit_penalised(
        modified_df.repartition(3).sortWithinPartitions("noise"),
        FEATURES,
        split.train,
        SMALL_SETTINGS,
    )
    assert refit.model.trees.equals(fit.model.trees)


def test_grid_candidate_matches_standalone_fit(examples, split, fit):
    grid = [
        SMALL_SETTINGS._replace(max_depth=4),
        SMALL_SETTINGS._replace(n_estimators=14),
        SMALL_SETTINGS,
        SMALL_SETTINGS._replace(reg_lambda=5000),
    ]
    (fits,) = fit_candidates(TrainingSet(examples, FEATURES, [split.train]), grid)
    assert fits[2].model == fit.model
    assert np.abs(fits[3].values[0]).max() < np.abs(fits[2].values[0]).max()

    models = [candidate_fit.model for candidate_fit in fits]
    for row in predict_each(examples.where("series = 0"), models, FEATURES).take(20):
        assert row["predictions"] == pytest.approx(
            [reference_predict(model.trees.to_pylist(), row) for model in models]
        )


def test_predict_rejects_missing_feature_column(examples, fit):
    with pytest.raises(SchemaError, match="flag"):
        predict(examples.drop("flag"), fit.model, ["label"])


@pytest.mark.parametrize("trees_per_task", [4096, 1])
def test_feature_contributions_match_hand_calculated_values(spark, trees_per_task):
    """In the first tree, the training rows reach leaf values 10, 10 and 40, and none reaches the split on `other`."""
    daily_rows = [
        ("train", 0, 0),
        ("train", 0, 0),
        ("train", 0, 1),
        ("test", 0, 1),
        ("test", 1, 0),
    ]
    rows = [(1, day(offset), *row) for offset, row in enumerate(daily_rows)] + [
        (2, day(0), "test", 0, 0)
    ]
    splits = [{"feature": name, "threshold": 0.5} for name in ("x", "y", "other")]
    model = [
        [*splits, *({"leaf": leaf} for leaf in (10.0, 40.0, 7.0))],
        [{"leaf": 100.0}],
        None,
    ]
    explanations_df = explain_by_series(
        spark.createDataFrame(
            rows, "series int, date date, split string, x int, y int"
        ),
        spark.createDataFrame(
            [(series, 1, *tree) for series in (1, 2, 3) for tree in enumerate(model)],
            f"series int, model int, tree_id int, nodes {NODES_SCHEMA}",
        ),
        KEYS,
        ["model"],
        ["x", "y"],
        trees_per_task,
    )
    assert sorted(
        values(
            explanations_df,
            "date",
            "feature",
            "contribution",
            "base_value",
            "prediction",
        )
    ) == [
        (day(3), "x", 0, 120, 140),
        (day(3), "y", 20, 120, 140),
        (day(4), "other", -20, 120, 100),
        (day(4), "x", 0, 120, 100),
    ]


def test_one_row_gives_a_constant_model(spark):
    df = spark.createDataFrame(make_examples(series=1, days=1))
    model = fit_penalised(
        df,
        FEATURES,
        Calendar.of(df).whole(),
        SMALL_SETTINGS._replace(reg_lambda=0, reg_alpha=0),
    ).model
    scored_row = predict(df, model, ["label"]).first()
    assert scored_row["prediction"] == scored_row["label"]
