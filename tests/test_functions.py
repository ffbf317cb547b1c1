import datetime
import itertools

import pytest
from pyspark.sql import functions as F

from queuecast.functions.dates import (
    calendar_parts,
    date_literal,
    parse_date,
    week_start,
    weekend_flag,
)
from queuecast.functions.errors import error_metrics, wape
from queuecast.functions.numeric import correlation, reproducible_mean
from tests.awkward import BAD_DATES
from tests.helpers import values


def test_dates_parse_with_or_without_padding(spark):
    valid_dates = {
        "3-4-2020": "2020-04-03",
        "03-04-2020": "2020-04-03",
        "29-2-2000": "2000-02-29",
        "1-1-0001": "0001-01-01",
    }
    df = spark.createDataFrame(
        [(text,) for text in [*valid_dates, *BAD_DATES]], "text string"
    )
    parsed_df = df.select(parse_date(F.col("text")).cast("string").alias("day"))
    assert values(parsed_df, "day") == [*valid_dates.values(), *[None] * len(BAD_DATES)]


def test_parse_date_follows_gregorian_calendar(spark):
    def make_date_or_none(year, month, day):
        try:
            return datetime.date(year, month, day)
        except ValueError:
            return None

    date_parts = itertools.product(
        (0, 1, 1500, 1582, 1900, 2000, 2011, 2024, 9999), range(14), range(33)
    )
    expected = {
        f"{d:0{pad}}-{m:0{pad}}-{y:04}": make_date_or_none(y, m, d)
        for y, m, d in date_parts
        for pad in (1, 2)
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(values(df.withColumn("day", parse_date(F.col("text"))))) == expected


def test_iso_week_is_paired_with_the_calendar_year(spark):
    df = spark.createDataFrame(
        [(datetime.date(2016, 1, 1),), (datetime.date(2014, 12, 29),)], "date date"
    )
    parts_df = df.withColumns({**calendar_parts("date"), "monday": week_start("date")})
    assert values(parts_df, "quarter", "month", "year", "weekofyear") == [
        (1, 1, 2016, 53),
        (4, 12, 2014, 1),
    ]
    assert values(parts_df, "monday") == [
        datetime.date(2015, 12, 28),
        datetime.date(2014, 12, 29),
    ]


def test_date_literal_supports_minimum_date(spark):
    assert values(spark.range(1).select(date_literal(datetime.date.min))) == [
        (datetime.date.min,)
    ]


def test_weekend_flag_starts_on_saturday_and_is_zero_for_null(spark):
    df = spark.createDataFrame([(5,), (6,), (7,), (None,)], "weekday int")
    assert values(df.select(weekend_flag(F.col("weekday")).alias("flag")), "flag") == [
        0,
        1,
        1,
        0,
    ]


def test_error_metrics_match_hand_calculated_values(spark):
    df = spark.createDataFrame(
        zip([100, 200, 400, 50], [110, 180, 400, 60]), "label bigint, prediction bigint"
    )
    metrics = df.agg(*error_metrics(), wape("prediction", "label")).first()
    assert tuple(metrics) == pytest.approx((10, 150, 0.1, 40 / 750))


def test_zero_label_gives_large_finite_mape_and_null_wape(spark):
    df = spark.createDataFrame([(0, 1.0)], "label bigint, prediction double")
    assert values(df.agg(*error_metrics(), wape("prediction", "label"))) == [
        (1.0, 1.0, 4503599627370496.0, None)
    ]


def test_correlation_is_null_for_constants_and_single_rows(spark):
    pairs = [
        ("constant", 0.1, 1.0),
        ("constant", 0.1, 2.0),
        ("falling", 1.0, 4.0),
        ("falling", 2.0, 0.0),
    ]
    groups = spark.createDataFrame(
        [*pairs, ("one", 1.0, 1.0)], "name string, x double, y double"
    ).groupBy("name")
    result_df = groups.agg(correlation(F.col("x"), F.col("y")).alias("r")).orderBy(
        "name"
    )
    assert values(result_df, "r") == [None, -1.0, None]


def test_reproducible_mean_ignores_row_order(spark):
    rows = [(1, 1e16), (1, 1.0), (1, 1.0), (2, 1.0), (2, 1.0), (2, 1e16)]
    groups = spark.createDataFrame(rows, "key int, x double").coalesce(1).groupBy("key")
    assert (
        len(
            set(values(groups.agg(reproducible_mean(F.col("x")).alias("mean")), "mean"))
        )
        == 1
    )
