import datetime
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from queuecast.operators.features import (
    LEAK_FREE,
    WEEK_AHEAD,
    FeatureConfig,
    build_features,
    filter_complete_examples,
)
from queuecast.operators.ranking import permuted_among, rank_within_groups
from queuecast.operators.splits import (
    Calendar,
    Folds,
    in_split,
    with_folds,
    with_holdout,
)
from queuecast.operators.tuning import select_best_trials
from queuecast.operators.windows import (
    lag_by_days,
    frame_examples,
    window_feature_names,
    with_window_features,
)
from queuecast.sources.feeds import CALLS, RESERVATIONS, with_date
from queuecast.sources.tables import SCHEMAS
from tests.helpers import (
    make_call_report,
    day,
    make_reservation_report,
    seasonal_count,
    session_settings,
    values,
)


def series(spark, observations, kind="bigint"):
    return spark.createDataFrame(
        [(day(index), x) for index, x in enumerate(observations)],
        f"date date, x {kind}",
    )


def build_test_features(spark, calls, reservations, config):
    series_dfs = (
        feed.series(with_date(spark.createDataFrame(rows, SCHEMAS[feed.table])))
        for feed, rows in ((CALLS, calls), (RESERVATIONS, reservations))
    )
    return build_features(*series_dfs, config)


def test_window_features_on_linear_series(spark):
    row = (
        with_window_features(series(spark, range(1, 31)), [], "x")
        .filter("x = 22")
        .first()
    )
    expected = [
        15,
        19,
        2.160247,
        22,
        16,
        8,
        15.5,
        4.183300,
        22,
        9,
        1,
        12,
        6.204837,
        22,
        2,
    ]
    assert [row[name] for name in window_feature_names("x")] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("spans", "shift"), [((7, 14, 21), 0), ((7, 14, 21), 7), ((3, 5), 2)]
)
def test_window_features_match_python_reference(spark, spans, shift):
    """Cover nulls and NaNs (key 1), small variance around a large mean (key 2) and a constant inexact float (key 3)."""
    rng = random.Random(1)
    series_by_key = {
        1: [
            {9: None, 45: math.nan}.get(index, rng.uniform(-5, 90))
            for index in range(80)
        ],
        2: [1e9 + rng.randrange(40) for _ in range(40)],
        3: [0.1] * 40,
    }
    rows = [
        (key, day(2 * index), x)
        for key, xs in series_by_key.items()
        for index, x in enumerate(xs)
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key int, date date, x double")

    for row in with_window_features(df, ["key"], "x", spans, shift).collect():
        newest_first = series_by_key[row.key][(row.date - day(0)).days // 2 :: -1]
        history = [None if x is None or math.isnan(x) else x for x in newest_first] + [
            None
        ] * 30
        expected = []
        for span in spans:
            window = history[shift : shift + span]
            agg_funcs = (statistics.mean, statistics.stdev, max, min)
            expected += [
                history[span],
                *(
                    None if None in window else agg_func(window)
                    for agg_func in agg_funcs
                ),
            ]
        expected_approx = [
            None if value is None else pytest.approx(value, rel=1e-7, abs=0)
            for value in expected
        ]
        assert [
            row[name] for name in window_feature_names("x", spans)
        ] == expected_approx


def test_missing_date_shifts_row_lags_but_not_day_lags(spark):
    features_df = with_window_features(
        series(spark, range(1, 31)).filter("x != 10"), [], "x"
    )
    lags_df = (
        features_df.withColumn("by_days", lag_by_days([], "x", 7))
        .filter("x IN (15, 17)")
        .orderBy("x")
    )
    assert values(lags_df, "x_7_day_lag", "by_days") == [(7, 8), (9, None)]


@pytest.mark.parametrize(("length", "examples"), [(13, 0), (14, 1), (30, 17)])
def test_frame_examples_requires_full_window_and_offset(spark, length, examples):
    examples_df = frame_examples(
        series(spark, range(1, length + 1)), [], "x", window=7, offset=6
    ).orderBy("date")
    expected = [
        (*range(start, start + 7), start + 13) for start in range(1, examples + 1)
    ]
    assert (
        values(examples_df, *(f"x_day_{n}" for n in (1, 2, 3, 4, 5, 6, 7, 14)))
        == expected
    )


def test_feature_split_and_fold_sizes_on_multi_year_data(spark):
    dates = [
        datetime.date(2013, 1, 1) + datetime.timedelta(offset) for offset in range(1155)
    ]
    calls = [
        make_call_report(record_id, 1, date, seasonal_count(date, 4000))
        for record_id, date in enumerate(dates)
    ]
    reservations = [
        make_reservation_report(record_id, 1, date)
        for record_id, date in enumerate(dates[365:])
    ]
    features_df = build_test_features(spark, calls, reservations, WEEK_AHEAD).cache()
    examples_df = with_holdout(filter_complete_examples(features_df), ["queue_id"])

    assert (
        features_df.count(),
        len(features_df.columns),
        len(WEEK_AHEAD.features),
    ) == (790, 52, 47)
    splits_df = (
        examples_df.groupBy("split").agg(F.count("*"), F.min("date")).orderBy("split")
    )
    assert values(splits_df) == [
        ("test", 154, datetime.date(2015, 9, 29)),
        ("train", 615, datetime.date(2014, 1, 22)),
    ]
    folds_df = with_folds(examples_df, Folds())
    val_starts_df = (
        folds_df.filter("role = 'val'")
        .groupBy("fold")
        .agg(F.min("pos").alias("start"))
        .orderBy("fold")
    )
    assert (values(val_starts_df, "start"), folds_df.count()) == (
        [215, 315, 415, 515],
        1860,
    )
    assert [
        train.rows for train, _ in Calendar.of(examples_df).folds(Folds()).values()
    ] == [215, 315, 415, 515]


def test_only_leak_free_features_ignore_the_last_seven_days(spark):
    def get_latest_features(config, delta):
        calls = [
            make_call_report(n, 1, day(n), n + delta * (n > 32)) for n in range(40)
        ]
        reservations = [
            make_reservation_report(
                n, 1, day(n), total_reservations=n + delta * (n > 32)
            )
            for n in range(40)
        ]
        return (
            build_test_features(spark, calls, reservations, config)
            .orderBy(F.desc("date"))
            .select(config.features)
            .first()
        )

    assert get_latest_features(LEAK_FREE, 0) == get_latest_features(LEAK_FREE, 1000)
    assert get_latest_features(WEEK_AHEAD, 0) != get_latest_features(WEEK_AHEAD, 1000)


def test_custom_window_and_offset_shift_history_and_rename_label(spark):
    calls = [make_call_report(n, 1, day(n), n) for n in range(6)]
    features_df = build_test_features(
        spark,
        calls,
        [make_reservation_report(n, 1, day(n)) for n in range(6)],
        FeatureConfig(3, 2),
    )
    assert values(
        features_df, "calls_day_1", "calls_day_2", "calls_day_3", "calls_day_6"
    ) == [(0, 1, 2, 5)]


@pytest.mark.parametrize(
    "fields", [{"window": 0}, {"offset": -1}, {"offset": 7, "leak_free": True}]
)
def test_invalid_feature_config_raises(fields):
    with pytest.raises(ValueError):
        FeatureConfig(**fields)


@pytest.mark.parametrize(
    ("rows", "share", "gap", "train"),
    [(769, 0.8, 0, 615), (90, 0.7, 0, 62), (1, 0.8, 0, 0), (50, 0.8, 6, 34)],
)
def test_holdout_size(spark, rows, share, gap, train):
    assert (
        with_holdout(series(spark, range(rows)), [], share, gap)
        .filter(in_split("train"))
        .count()
        == train
    )


def test_folds_and_holdout_require_training_data():
    def make_calendar(num_days):
        return Calendar([day(offset) for offset in range(num_days)], [2] * num_days)

    assert (
        make_calendar(501).folds(Folds())
        == {}
        == make_calendar(508).folds(Folds(gap=6))
    )
    train, val = make_calendar(509).folds(Folds(gap=6))[1]
    assert (train, val) == ((day(0), day(0), 2), (day(7), day(106), 200))
    assert make_calendar(1).holdout() is make_calendar(8).holdout(gap=6) is None


def test_selects_first_trial_with_lowest_finite_mse(spark):
    scores = [
        (1, trial_id, score)
        for trial_id, score in enumerate(
            [math.nan, None, 4.0, 4.0, math.inf, -math.inf]
        )
    ]
    trials_df = spark.createDataFrame(
        [*scores, (2, 0, math.nan)], "search int, trial_id int, val_avg_mse double"
    )
    assert values(select_best_trials(trials_df, ["search"]), "search", "trial_id") == [
        (1, 2)
    ]


def test_rank_and_running_min_span_partitions_of_skewed_group(spark):
    rng = random.Random(2)
    rows = [
        (0 if index % 3 else index % 50, index, rng.random()) for index in range(3000)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, step int, x double"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = rank_within_groups(
            df, ["key"], ["step"], running_min={"lowest": F.col("x")}
        )

    seen, expected = {}, []
    for key, _, x in rows:
        seen.setdefault(key, []).append(x)
        expected.append((len(seen[key]), min(seen[key])))
    assert values(ranked_df.orderBy("step"), "place", "lowest") == expected
    assert len(ranked_df.inputFiles()) > 4


def test_permutation_preserves_values_and_shuffles_across_partitions(spark):
    def permute(num_partitions: int) -> list[tuple]:
        df = spark.range(1000, numPartitions=num_partitions).withColumn(
            "home", F.expr("id DIV 250")
        )
        with permuted_among(df, ["id"], "home", seed=1) as permuted_df:
            return values(permuted_df.orderBy("id"), "home", "permuted")

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pairs = permute(4)
    assert pairs == permute(1)
    assert sorted(permuted for _, permuted in pairs) == [
        original for original, _ in pairs
    ]
    assert all(
        40 < pairs.count((original, permuted)) < 90
        for original in range(4)
        for permuted in range(4)
    )
