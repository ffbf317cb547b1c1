"""Join each queue to its market's history in date buckets, shuffling only a few bytes per day.

Features derived from a market's history are many times larger than the history itself. Daily rows are therefore
shuffled in date buckets, as one array per column, and window functions run after partitioning by queue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.operators.partitions import repartition_by_size

# Larger buckets duplicate fewer lookback rows; smaller ones spread a large market over more tasks.
BUCKET_DAYS = 64
# In the output of `explode_buckets`, rows with reservations that share this key are consecutive rows of a market.
MARKET_SEGMENT_KEY = ["queue_id", "market_id", "stretch_start", "has_reservations"]


def join_market_buckets(
    calls: DataFrame, reservations: DataFrame, lookback_rows: int, days_back: int = 0
) -> DataFrame:
    """Left join calls to reservations by market and date bucket, and partition the result by queue.

    Both inputs have one row per series and `date`. The result has one row per `queue_id`, `market_id` and
    `stretch_start` (the bucket's start date). `own` holds the queue's other columns as arrays. `market` holds
    the reservations in the bucket and the preceding `lookback_rows` rows. It is null if there are none in
    the bucket or in the preceding `days_back` days.
    """
    join_keys = ["market_id", "date"]
    call_cols = [
        name for name in calls.columns if name not in ("queue_id", "market_id")
    ]
    daily_calls = calls.select(
        "queue_id",
        "market_id",
        _get_bucket_start(F.col("date")).alias("date"),
        F.struct(*call_cols).alias("day"),
    )
    queue_buckets = (
        repartition_by_size(daily_calls, join_keys)
        .groupBy("queue_id", *join_keys)
        .agg(F.collect_list("day").alias("days"))
    )
    queue_buckets = queue_buckets.select(
        *join_keys, "queue_id", _to_struct_of_arrays(call_cols).alias("own")
    )
    joined = queue_buckets.join(
        _build_market_buckets(reservations, lookback_rows, days_back), join_keys, "left"
    )
    return repartition_by_size(
        joined.withColumnRenamed("date", "stretch_start"), ["queue_id"]
    )


def explode_buckets(buckets: DataFrame) -> DataFrame:
    """Explode each bucket to one row per `date` present on either side of the join.

    The result has the columns of both sides and the flags `is_own_day` and `has_reservations`.
    """
    flag_by_side = {"own": "is_own_day", "market": "has_reservations"}
    dates = F.coalesce(
        F.concat("market.date", F.array_except("own.date", "market.date")), "own.date"
    )
    index_cols = {
        "own_place": F.when(
            F.col("date") >= F.col("stretch_start"),
            find_date_index(F.col("date"), "own"),
        ).otherwise(-1),
        "market_place": F.when(
            F.col("place") < F.array_size("market.date"), F.col("place")
        ).otherwise(-1),
    }
    exploded = buckets.select(
        "*", F.posexplode(dates).alias("place", "date")
    ).withColumns(index_cols)
    flags = [
        (F.col(f"{side}_place") >= 0).alias(flag) for side, flag in flag_by_side.items()
    ]
    values = [
        F.get(F.col(side)[name], f"{side}_place").alias(name)
        for side in flag_by_side
        for name in buckets.schema[side].dataType.names
        if name != "date"
    ]
    return exploded.select(
        "queue_id", "market_id", "stretch_start", "date", *flags, *values
    )


def find_date_index(date: Column, side: str) -> Column:
    """Return the zero-based index of `date` in the `own` or `market` arrays, or -1 if it is not found."""
    return (F.array_position(F.col(side)["date"], date) - 1).cast("int")


def _build_market_buckets(
    reservations: DataFrame, lookback_rows: int, days_back: int
) -> DataFrame:
    """Build the `market` struct for each bucket, with the bucket's start as `date`.

    Buckets are sliced from a single history row per market, whose size is bounded by the number of calendar days.
    """
    field_names = [
        "date",
        *(name for name in reservations.columns if name not in ("market_id", "date")),
    ]
    by_market = repartition_by_size(reservations, ["market_id"]).groupBy("market_id")
    history = by_market.agg(
        F.sort_array(F.collect_list(F.struct(*field_names))).alias("days")
    )

    def get_shifted_bucket_starts(offset_days: int) -> Column:
        return F.transform(
            "dates", lambda date: _get_bucket_start(F.date_add(date, offset_days))
        )

    def count_rows_before(end_date: Column) -> Column:
        return F.size(F.filter("dates", lambda date: date < end_date))

    bucket_starts = F.array_distinct(
        F.concat(
            *map(
                get_shifted_bucket_starts,
                [*range(0, days_back, BUCKET_DAYS), days_back],
            )
        )
    )
    slice_offset = F.greatest(
        count_rows_before(F.col("date")) - lookback_rows, F.lit(0)
    )
    return (
        history.withColumn("dates", F.col("days.date"))
        .withColumn("date", F.explode(bucket_starts))
        .withColumns(
            {
                "skipped": slice_offset,
                "end": count_rows_before(F.date_add("date", BUCKET_DAYS)),
            }
        )
        .withColumn(
            "days",
            F.slice("days", F.col("skipped") + 1, F.col("end") - F.col("skipped")),
        )
        .select("market_id", "date", _to_struct_of_arrays(field_names).alias("market"))
    )


def _get_bucket_start(date: Column) -> Column:
    return F.date_sub(date, F.pmod(F.unix_date(date), F.lit(BUCKET_DAYS)))


def _to_struct_of_arrays(field_names: Sequence[str]) -> Column:
    """Convert `days` from an array of structs to a struct of arrays, which compresses better."""
    return F.struct(*(F.col("days")[name].alias(name) for name in field_names))
