"""Streaming ingestion of call files and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.operators.versions import latest_value_aggs
from queuecast.sources.feeds import (
    CALLS,
    LATE_THRESHOLD_DAYS,
    delay_days,
    get_undated_reports,
    with_date,
)
from queuecast.sources.uploads import (
    CALL_UPLOADS,
    good_lines,
    parse_lines,
    rejected_lines,
)
from queuecast.storage.revision import revise
from queuecast.storage.scratch import cached
from queuecast.storage.weeks import TouchedWeeks
from queuecast.streaming.runner import Pace, StreamJob


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Parse call files as they arrive and append their valid lines to a table, exactly once per file.

    Rejected files and lines go to a quarantine table. A file's ID is recorded only after both writes succeed.
    """
    job = StreamJob(spark, data_dir, store_dir, "csv_ingest", pace)
    table, quarantine, loaded_files = (
        job.store.table(name) for name in ("call_lines", "quarantine", "loaded_files")
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        files_df = batch_df.dropDuplicates(["file_id"])
        if loaded_files.exists():
            files_df = files_df.join(loaded_files.read(), "file_id", "left_anti")
        with cached(files_df), cached(parse_lines(files_df, CALL_UPLOADS)) as lines_df:
            table.append(good_lines(lines_df), batch_id)
            quarantine.append(rejected_lines(lines_df, CALL_UPLOADS), batch_id)
            loaded_files.append(files_df.select("file_id"), batch_id)

    job.follow([CALL_UPLOADS.table], process_batch)
    return table.read()


def stream_calls_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert a stream of late, duplicate and corrected reports into the daily call series.

    A history table stores every distinct report, to distinguish duplicates from corrections and count `versions`.
    """
    job = StreamJob(spark, data_dir, store_dir, "calls_upsert", pace)
    series_table = job.store.table("calls", CALLS.key, by_month="date")
    history_table = job.store.table(
        "reports", [*CALLS.key, "record_id"], by_month="date"
    )

    def process_batch(_batch_id: int, batch_df: DataFrame) -> None:
        with cached(with_date(batch_df)) as reports_df:
            job.store.table("quarantine", ["record_id"]).merge(
                get_undated_reports(reports_df)
            )
            valid_df = reports_df.filter(F.col("date").isNotNull()).select(
                *CALLS.key, *CALLS.values, "record_id"
            )
            # Repartition by key so that deduplication and the version count share one shuffle.
            deduped_df = valid_df.repartition(*CALLS.key).distinct()
            with revise(
                history_table, deduped_df, TouchedWeeks(reports_df).scope()
            ) as change_set:
                existing_versions_df = change_set.kept.join(
                    change_set.changes, CALLS.key, "left_semi"
                )
                versions_by_key = change_set.changes.unionByName(
                    existing_versions_df
                ).groupBy(*CALLS.key)
                series_table.merge(
                    versions_by_key.agg(
                        *latest_value_aggs(CALLS.values), F.count("*").alias("versions")
                    )
                )

    job.follow([CALLS.table], process_batch)
    return series_table.read()


def stream_arrival_monitor(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Monitor the call feed's volume, late reports and invalid dates by arrival date.

    Each record is counted once, however late it is redelivered. Duplicates share the same arrival time, so
    deduplication only needs to read the stored records from the same weeks.
    """
    job = StreamJob(spark, data_dir, store_dir, "arrival_monitor", pace)
    arrivals_table = job.store.table("arrivals", ["received_date"])
    history_table = job.store.table("records", ["date", "record_id"], by_month="date")

    def process_batch(_batch_id: int, batch_df: DataFrame) -> None:
        received_date = F.col("received_at").cast("date").alias("date")
        affected_weeks = TouchedWeeks(batch_df.select(received_date))
        records_df = with_date(batch_df).select(
            received_date,
            "record_id",
            delay_days().alias("delay"),
            F.col("calls").isNull().alias("lacks_count"),
        )
        with revise(
            history_table, records_df.distinct(), affected_weeks.scope()
        ) as change_set:
            arrivals_df = change_set.result.groupBy(
                F.col("date").alias("received_date")
            ).agg(
                F.count("*").alias("records"),
                F.count_if(F.col("delay").isNull()).alias("bad_dates"),
                F.count_if("lacks_count").alias("null_counts"),
                F.count_if(F.col("delay") >= LATE_THRESHOLD_DAYS).alias("late"),
                F.max("delay").alias("max_delay_days"),
            )
            arrivals_table.upsert(arrivals_df, affected_weeks.scope("received_date"))

    job.follow([CALLS.table], process_batch)
    return arrivals_table.read()
