"""The two daily feeds, and deduplication of their late, duplicate and corrected reports into time series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.dates import parse_date
from queuecast.operators.partitions import (
    is_skewed_key,
    exceeds_shuffle_partitions,
    needs_multiple_partitions,
    estimate_partition_count,
)
from queuecast.operators.versions import get_latest_records
from queuecast.sources.tables import read_table
from queuecast.storage.files import get_input_bytes

RESERVATION_COUNTS = ("reservations_2months_advance", "total_reservations")
HOLIDAY_FLAGS = ("summer_break", "christmas_break", "special_day")
# A day's report is due on the next day.
LATE_THRESHOLD_DAYS = 2


@dataclass(frozen=True)
class Feed:
    """A source table of reports versioned by `record_id`, each covering one day of one series."""

    name: str
    table: str
    series_id: str
    values: tuple[str, ...]

    @property
    def key(self) -> list[str]:
        return [self.series_id, "date"]

    def reports(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all raw reports and add the parsed `date` column."""
        return with_date(read_table(spark, data_dir, self.table))

    def series(self, reports_df: DataFrame) -> DataFrame:
        """Deduplicate to one row per series and valid date, keeping the report with the highest `record_id`.

        The size of each series is then bounded by its number of days, however many reports it had. This makes
        per-series windows and models safe downstream.
        """
        return get_latest_records(
            reports_df.filter(F.col("date").isNotNull()), self.key, self.values
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load and deduplicate the whole feed, keeping partition sizes bounded as it grows."""
        raw_df = read_table(spark, data_dir, self.table)
        return self.series(
            self._spread_by_day(raw_df)
            if exceeds_shuffle_partitions(raw_df)
            else with_date(raw_df)
        )

    def load_histories(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the same rows as `load` for per-series jobs. Large feeds are partitioned and sorted by `histories`."""
        raw_df = read_table(spark, data_dir, self.table)
        if needs_multiple_partitions(raw_df):
            return self.histories(
                raw_df, estimate_partition_count(spark, get_input_bytes(raw_df))
            )
        return self.series(with_date(raw_df))

    def histories(self, raw_df: DataFrame, num_partitions: int) -> DataFrame:
        """Deduplicate raw reports, partitioning by series and sorting each series by date.

        The result can be grouped by series without a shuffle, and sorted rows take less space when cached or shuffled.
        """
        reports_df = self._thinned(raw_df, num_partitions).repartition(
            num_partitions, self.series_id
        )
        return self.series(reports_df).sortWithinPartitions(*self.key)

    def _spread_by_day(self, raw_df: DataFrame) -> DataFrame:
        """Repartition the dated reports by key, since an aggregation's own shuffle takes no partition count."""
        num_partitions = estimate_partition_count(
            raw_df.sparkSession, get_input_bytes(raw_df)
        )
        return self._thinned(raw_df, num_partitions).repartition(
            num_partitions, *self.key
        )

    def _thinned(self, raw_df: DataFrame, num_partitions: int) -> DataFrame:
        """Return reports with valid dates, deduplicating skewed series map-side to avoid oversized partitions."""
        is_skewed = is_skewed_key(raw_df, self.series_id, num_partitions)
        deduped_df = self.series(with_date(raw_df.filter(is_skewed)))
        non_skewed_df = (
            with_date(raw_df.filter(~is_skewed))
            .filter(F.col("date").isNotNull())
            .select(*deduped_df.columns)
        )
        return non_skewed_df.union(deduped_df)


CALLS = Feed("calls", "call_days", "queue_id", ("market_id", "calls", "weekday"))
RESERVATIONS = Feed(
    "reservations",
    "reservation_days",
    "market_id",
    (*RESERVATION_COUNTS, *HOLIDAY_FLAGS),
)


def with_date(reports_df: DataFrame) -> DataFrame:
    """Add a `date` column, which is null where `date_text` is not a valid date."""
    # The explode blocks predicate pushdown, which would otherwise parse the date again for each downstream filter.
    return reports_df.withColumn(
        "date", F.explode(F.array(parse_date(F.col("date_text"))))
    )


def get_undated_reports(reports_df: DataFrame) -> DataFrame:
    """Return the distinct reports without a valid date, for quarantine."""
    return reports_df.filter(F.col("date").isNull()).drop("date").distinct()


def delay_days() -> Column:
    """Return the number of calendar days from a report's `date` to its arrival date."""
    return F.datediff(F.col("received_at").cast("date"), "date")
