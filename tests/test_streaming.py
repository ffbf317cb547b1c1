"""Test that streaming results match batch results regardless of micro-batch boundaries or interruptions."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from queuecast.jobs import JOBS
from queuecast.operators.ranking import top_rows
from queuecast.sources.tables import SCHEMAS
from queuecast.streaming import scores
from queuecast.streaming.runner import Pace
from tests.helpers import (
    make_arrow_table,
    make_call_report,
    day,
    make_reservation_report,
    values,
)

# Maps each stream to the last table it writes. Interrupting that write leaves a micro-batch partially applied.
LAST_WRITTEN_TABLES = {
    "stream_csv_ingest": "loaded_files",
    "stream_calls_upsert": "reports",
    "stream_arrival_monitor": "records",
    "stream_weekly_totals": "calls",
    "stream_window_features": "features",
    "stream_covariate_join": "calls",
    "stream_forecast_errors": "forecasts",
    "stream_best_trial": "board",
}


def add_input_file(input_dir: Path, table_name: str, table) -> None:
    """Atomically add a Parquet file to a table's directory, with a later modification time than existing files."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_draft"
    pq.write_table(table, staging_path)
    os.utime(staging_path, (staging_path.stat().st_mtime + file_index,) * 2)
    staging_path.rename(table_dir / f"delivery-{file_index}.parquet")


def add_random_third(data_dir: str, input_dir: Path, split_index: int) -> None:
    """Add one of three random splits of each table. `search_runs` is static, so all of its rows go in split 0."""
    for table_name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        row_splits = np.random.default_rng(1).integers(
            1 if table_name == "search_runs" else 3, size=len(table)
        )
        add_input_file(input_dir, table_name, table.filter(row_splits == split_index))


def test_corrections_retract_previous_rows(spark, tmp_path, store_dir):
    def run_streams():
        totals_df = JOBS["stream_weekly_totals"](spark, str(tmp_path), store_dir)
        joined_df = JOBS["stream_covariate_join"](spark, str(tmp_path), store_dir)
        return values(totals_df, "market_id", "calls"), values(
            joined_df, "market_id", "calls"
        )

    add_input_file(
        tmp_path,
        "reservation_days",
        make_arrow_table("reservation_days", [make_reservation_report(1, 1, day(0))]),
    )
    add_input_file(
        tmp_path,
        "call_days",
        make_arrow_table(
            "call_days", [make_call_report(2, 1, day(0), 10, market_id=1)]
        ),
    )
    assert run_streams() == ([(1, 10)], [(1, 10)])
    corrected = make_call_report(3, 1, day(0), 11, market_id=2)
    stale = make_call_report(1, 1, day(0), 12, market_id=1)
    add_input_file(
        tmp_path, "call_days", make_arrow_table("call_days", [corrected, stale])
    )
    assert run_streams() == ([(2, 11)], [])


def test_single_day_batch_prunes_other_month_partitions(spark, tmp_path, store_dir):
    reports = [make_call_report(offset, 1, day(offset), 10) for offset in (10, 45, 75)]
    add_input_file(tmp_path, "call_days", make_arrow_table("call_days", reports))
    JOBS["stream_weekly_totals"](spark, str(tmp_path), store_dir)
    other_month_files = list(
        Path(store_dir).rglob("partition_month=20200[13]/*.parquet")
    )
    for file in other_month_files:
        file.write_text("deliberately corrupted, so that opening it fails")

    add_input_file(
        tmp_path,
        "call_days",
        make_arrow_table("call_days", [make_call_report(100, 2, day(45), 5)]),
    )
    totals_df = JOBS["stream_weekly_totals"](
        spark, str(tmp_path), store_dir, pace=Pace(expire=True)
    )
    assert len(other_month_files) == 2 and values(
        totals_df.orderBy("week_start"), "calls"
    ) == [10, 15, 10]


def test_new_metrics_rerank_only_affected_searches(
    spark, tmp_path, store_dir, monkeypatch
):
    def make_fold_metrics(record_id: int, run_id: int, mse: float) -> list[dict]:
        metric = {"record_id": record_id, "run_id": run_id, "metric_value": mse}
        return [metric | {"metric_key": f"val_mse_fold_{fold}"} for fold in range(1, 5)]

    def top_rows_spy(trials_df, *args):
        ranked_run_ids.append(sorted(values(trials_df, "run_id")))
        return top_rows(trials_df, *args)

    ranked_run_ids, run_ids = [], [10, 11, 20, 21, 30]
    monkeypatch.setattr(scores, "top_rows", top_rows_spy)
    runs = [
        {"run_id": run_id, "search_id": run_id // 10, "status": "FINISHED"}
        for run_id in run_ids
    ]
    add_input_file(tmp_path, "search_runs", make_arrow_table("search_runs", runs))
    for batch in (
        [(1, run_id, run_id) for run_id in run_ids],
        [(2, 10, 99.0), (2, 30, 1.0)],
        [(3, 77, 0.0)],
    ):
        add_input_file(
            tmp_path,
            "run_metrics",
            make_arrow_table(
                "run_metrics",
                [row for entry in batch for row in make_fold_metrics(*entry)],
            ),
        )
    leaderboard_df = scores.stream_best_trial(
        spark, str(tmp_path), store_dir, places=1, pace=Pace(files_per_batch=1)
    )
    assert ranked_run_ids == [run_ids, [10, 11, 30], []]
    assert sorted(values(leaderboard_df, "run_id", "val_avg_mse")) == [
        (11, 11.0),
        (20, 20.0),
        (30, 1.0),
    ]


def test_stream_with_trigger_interval_ingests_files_until_stopped(
    spark, tmp_path, store_dir
):
    add_input_file(
        tmp_path,
        "call_days",
        make_arrow_table("call_days", [make_call_report(1, 1, day(0), 10)]),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_window_features"],
            spark,
            tmp_path,
            store_dir,
            pace=Pace(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_input_file(
                tmp_path,
                "call_days",
                make_arrow_table("call_days", [make_call_report(2, 1, day(1), 11)]),
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "date", "calls") == [(day(1), 11)]


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="call_days"):
        JOBS["stream_covariate_join"](spark, str(tmp_path))
