"""Job tests with hand-calculated expected results. All reports, forecasts and runs are synthetic."""

import datetime
import math

import pytest

from queuecast.jobs import JOBS
from queuecast.models.settings import FULL_GRID, log_key
from tests.helpers import make_call_report, day, values, write_tables


def make_call_reports(queue_id: int, daily_calls: list[int | None]) -> list[dict]:
    return [
        make_call_report(1000 * queue_id + offset, queue_id, day(offset), calls)
        for offset, calls in enumerate(daily_calls)
    ]


def make_forecasts(*forecasts: tuple[int, str, list[float | None]]) -> list[dict]:
    rows = [
        {
            "queue_id": queue_id,
            "model_name": model_name,
            "target_date": day(offset),
            "prediction": prediction,
        }
        for queue_id, model_name, predictions in forecasts
        for offset, prediction in enumerate(predictions)
    ]
    return [row | {"record_id": record_id} for record_id, row in enumerate(rows)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, tables, **options: JOBS[job](
        spark, write_tables(tmp_path, tables), **options
    )


def test_prediction_intervals(run):
    """With absolute errors of 1 to 19, the half-width is the 18th smallest. Eight errors are too few for an interval."""
    forecasts = make_forecasts(
        (
            1,
            "seasoned",
            [
                *(100.0 + error * (-1) ** error for error in range(1, 20)),
                10.0,
                math.nan,
            ],
        ),
        (1, "young", [*[None] * 11, *[101.0] * 8, 50.0]),
        (2, "never counted", [1.0]),
    )
    result_df = run(
        "prediction_intervals",
        {
            "call_days": make_call_reports(1, [*[100] * 19, None]),
            "issued_forecasts": forecasts,
        },
    )
    assert sorted(values(result_df)) == [
        (1, "seasoned", day(19), 10.0, 19, 18.0, -8.0, 28.0),
        (1, "young", day(19), 50.0, 8, None, None, None),
    ]


def test_interval_coverage(run):
    """Errors of 1 to 9 give a half-width of 9, which covers three of the next four errors."""
    forecasts = make_forecasts(
        (1, "model", [100.0 + error for error in (*range(1, 10), 0, -9, 9, 10)])
    )
    result_df = run(
        "interval_coverage",
        {"call_days": make_call_reports(1, [100] * 13), "issued_forecasts": forecasts},
        days=4,
    )
    assert values(result_df) == [("model", 4, 0.75, 9.0)]


def test_champion_model(run):
    """In queue 1, only days 0 and 1 have valid forecasts from every model, so the error of `b` on day 2 is ignored."""
    forecasts = make_forecasts(
        (1, "a", [13.0, 21.0, 30.0]),
        (1, "b", [11.0, 19.0, 999.0]),
        (1, "B", [9.0, 21.0, math.inf]),
        (2, "alone", [7.0]),
        (3, "early", [1.0]),
        (3, "late", [None, 1.0]),
    )
    reports = [
        *make_call_reports(1, [10, 20, 30]),
        *make_call_reports(2, [5]),
        *make_call_reports(3, [1, 1]),
    ]
    assert sorted(
        values(
            run("champion_model", {"call_days": reports, "issued_forecasts": forecasts})
        )
    ) == [
        (1, 3, 2, "B", 1.0, "b", 1.0),
        (2, 1, 1, "alone", 4.0, None, None),
    ]


def test_point_in_time_frame(run):
    """The forecast for day 13 has its cutoff at noon on day 7 and uses days 0 to 6."""
    cutoff = datetime.datetime.combine(day(7), datetime.time(12))
    reports = [
        *make_call_reports(1, [10, 11, 12]),
        make_call_report(
            2000, 1, day(0), 20, received_at=cutoff - datetime.timedelta(seconds=1)
        ),
        make_call_report(2001, 1, day(1), 21, received_at=cutoff),
        make_call_report(2002, 1, day(5), 15, received_at=cutoff),
        make_call_report(2003, 1, day(6), 16),
        make_call_report(2004, 1, day(13), 99),
    ]
    result_df = run("point_in_time_frame", {"call_days": reports})
    assert values(result_df.filter("label = 99")) == [
        (1, day(13), 99, 20, 11, 12, None, None, None, 16, 2)
    ]


def test_grid_shortlist(run):
    """Grid point 9 wins no search but is best on average. Once every search's best is listed, the lowest id is next."""
    scores = [
        (1, 4, 10.0),
        (1, 9, 11.0),
        (1, 9, 50.0),
        (2, 7, 100.0),
        (2, 9, 140.0),
        (2, 4, 900.0),
    ]
    tables = {"search_runs": [], "run_params": [], "run_metrics": []}
    for run_id, (search_id, grid_index, mse) in enumerate(scores):
        tables["search_runs"].append(
            {"run_id": run_id, "search_id": search_id, "status": "FINISHED"}
        )
        for name, value in FULL_GRID[grid_index]._asdict().items():
            tables["run_params"].append(
                {
                    "run_id": run_id,
                    "param_key": log_key(name),
                    "param_value": str(value),
                }
            )
        for fold in range(1, 5):
            metric = {"metric_key": f"val_mse_fold_{fold}", "metric_value": mse}
            tables["run_metrics"].append(
                {"record_id": 10 * run_id + fold, "run_id": run_id} | metric
            )
    assert values(run("grid_shortlist", tables, length=4)) == [
        pytest.approx(row)
        for row in [(1, 9, 1.25), (2, 7, 1.05), (3, 4, 1.0), (4, 0, 1.0)]
    ]
