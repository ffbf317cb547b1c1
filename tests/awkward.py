"""Edge-case input rows for tests. All data, including the corrupted text, is synthetic.

Ids start far above those of the sample tables, so the two datasets can be combined without collisions.
"""

import datetime
import itertools
import math

from queuecast.models.settings import FULL_GRID, log_key
from tests.helpers import (
    make_call_report,
    day,
    format_date,
    morning_after,
    make_reservation_report,
    seasonal_count,
)

SEASONAL, CONSTANT, PERIODIC, THIRTEEN_DAYS, FOURTEEN_DAYS = range(901, 906)
UNDATED, ONE_EXAMPLE, HUGE, ANCIENT, SILENT = range(906, 911)
MARKET, OTHER_MARKET, MARKET_WITHOUT_RESERVATIONS, MARKET_WITHOUT_QUEUES = range(
    901, 905
)
BAD_DATES = [
    *(
        None,
        "",
        "n/a",
        "31-2-2021",
        "29-2-2100",
        "0-1-2020",
        "1-13-2020",
        "1-1-0000",
        "1-1-20",
        "001-1-2020",
    ),
    *(
        "2020-01-01",
        "1/1/2020",
        " 1-1-2020",
        "1-1-2020 ",
        "1-1-2020\n",
        "+1-1-2020",
        "1-1-2020 00:00",
        "١-١-٢٠٢٠",
    ),
]
INITIAL_LOAD_CUTOFF = datetime.datetime(2022, 2, 1)


def _make_call_days() -> list[dict]:
    rows, record_ids = [], itertools.count(10**9, 10)

    def add_report(queue, day_index, calls, market=MARKET, **overrides):
        rows.append(
            make_call_report(next(record_ids), queue, day(day_index), calls, market)
            | overrides
        )

    for day_index in range(160, 780):
        if day_index not in (300, 301, 302, 450, 745):
            count = {200: None, 400: 0, 401: -1, 700: 0}.get(
                day_index, seasonal_count(day(day_index), 400)
            )
            add_report(
                SEASONAL, day_index, count, MARKET if day_index < 720 else OTHER_MARKET
            )
        add_report(CONSTANT, day_index, 50)
        add_report(PERIODIC, day_index, (13, 7, 101, 29, 3, 57, 11)[day_index % 7])
    for queue, num_days in (
        (THIRTEEN_DAYS, 13),
        (FOURTEEN_DAYS, 14),
        (ONE_EXAMPLE, 22),
        (HUGE, 60),
        (SILENT, 30),
    ):
        for day_index in range(600, 600 + num_days):
            add_report(
                queue,
                day_index,
                {HUGE: 10**8 + day_index**2 % 17, SILENT: None}.get(queue, day_index),
            )
    for bad_date in BAD_DATES:
        add_report(UNDATED, 500, 1, date_text=bad_date)
        add_report(SEASONAL, 500, 1, date_text=bad_date)
    for date_text in (
        "1-1-0001",
        "10-10-1582",
        "29-2-2000",
        "30-12-2011",
        "01-01-2021",
        "30-12-2019",
        "1-1-9000",
    ):
        add_report(ANCIENT, 500, 5, None, date_text=date_text)

    add_report(SEASONAL, 350, None, weekday=None, date_text=f"{day(350):%d-%m-%Y}")
    add_report(SEASONAL, 360, 77, None, weekday=9)
    noon = datetime.datetime.combine(day(373), datetime.time(12))
    add_report(SEASONAL, 370, 1, received_at=noon - datetime.timedelta(microseconds=1))
    add_report(SEASONAL, 370, 2, received_at=noon)
    # After the initial feature table load: a backfilled gap, a correction, a stale record and a move to an unmatched market.
    add_report(SEASONAL, 301, 333, received_at=INITIAL_LOAD_CUTOFF)
    add_report(SEASONAL, 500, 999, received_at=INITIAL_LOAD_CUTOFF)
    add_report(CONSTANT, 500, 999, received_at=INITIAL_LOAD_CUTOFF, record_id=10**9 + 1)
    add_report(
        SEASONAL, 550, 5, MARKET_WITHOUT_RESERVATIONS, received_at=INITIAL_LOAD_CUTOFF
    )
    add_report(HUGE, 599, 10**8, received_at=INITIAL_LOAD_CUTOFF)
    return rows + rows[::7] + rows[100:101] * 3000


def _make_reservation_days() -> list[dict]:
    rows, record_ids = [], itertools.count(10**9)

    def add_report(market, day_index, **overrides):
        rows.append(
            make_reservation_report(
                next(record_ids), market, day(day_index), **overrides
            )
        )

    for market, day_index in itertools.product((MARKET, OTHER_MARKET), range(150, 790)):
        if day_index not in (250, 783):
            add_report(
                market,
                day_index,
                **({"total_reservations": None} if day_index >= 780 else {}),
            )
    for day_index in range(5):
        add_report(MARKET_WITHOUT_QUEUES, day_index)
    for bad_date in BAD_DATES:
        add_report(MARKET, 500, date_text=bad_date)
    add_report(MARKET, 170, total_reservations=None)
    add_report(MARKET, 420, total_reservations=-1, summer_break=2)
    add_report(MARKET, 421, reservations_2months_advance=-5)
    add_report(MARKET, 705, special_day=None, christmas_break=2)
    add_report(MARKET, 250, received_at=INITIAL_LOAD_CUTOFF)
    add_report(OTHER_MARKET, 715, total_reservations=1, received_at=INITIAL_LOAD_CUTOFF)
    return rows + rows[::9]


def _make_files(layout, owner_ids: dict) -> list[dict]:
    header = layout.header
    padding = ";1" * (len(layout.fields) - 1)
    valid_lines = [
        f"{format_date(day(day_index))};{seasonal_count(day(day_index), 300)}{padding}"
        for day_index in range(60)
    ]
    numeric_edge_cases = [
        "",
        "-0",
        "007",
        "999999999",
        "1234567890",
        "1.5",
        "+1",
        " 1",
        "-",
        "1e3",
        "١",
        '"1"',
    ]
    dirty_lines = [
        *(
            f"{format_date(day(70 + index))};{value}{padding}"
            for index, value in enumerate(numeric_edge_cases)
        ),
        *(f"{bad_date};x{padding}" for bad_date in BAD_DATES[1:]),
        *(
            "",
            " ",
            header,
            f"\ufeff{header}",
            "1-1-2020",
            f"1-1-2020;1{padding};",
            f"2-1-2020;1{padding}\r\r",
        ),
        *(
            f"5-1-2020;1{padding}",
            f"05-01-2020;2{padding}",
            "6-1-2020" + ";" * len(layout.fields),
        ),
    ]
    bodies = [
        "\ufeff" + "\r\n".join([header, *valid_lines]) + "\r\n",
        "\n".join([header, *reversed(valid_lines[40:]), *dirty_lines]),
        f"{header}\r\n9-1-2020;1{padding}\r",
        *(
            None,
            "",
            "\ufeff",
            "\n",
            header,
            f"{header}\r",
            f"\ufeff\ufeff{header}\n{valid_lines[0]}",
        ),
        *(
            f"\n{header}\n{valid_lines[0]}",
            "\n".join(valid_lines),
            "\n".join([header, *valid_lines]).replace(";", ","),
        ),
    ]
    rows = [
        {
            "file_id": file_id,
            **owner_ids,
            "body": body,
            "received_at": INITIAL_LOAD_CUTOFF,
        }
        for file_id, body in enumerate(bodies, start=10**12)
    ]
    if "queue_id" in owner_ids:
        rows.append(
            rows[0] | {"file_id": 10**13, "queue_id": CONSTANT, "market_id": None}
        )
    return rows[::-1] + rows[:4]


def _make_issued_forecasts() -> list[dict]:
    rows = []

    def add_forecasts(queue, model_name, day_indices, predict):
        for day_index in day_indices:
            forecast = {
                "queue_id": queue,
                "model_name": model_name,
                "target_date": day(day_index),
            }
            ingest_metadata = {
                "record_id": 10**9 + len(rows),
                "received_at": morning_after(day(day_index - 7)),
            }
            rows.append(forecast | ingest_metadata | {"prediction": predict(day_index)})

    for tied_model in ("planner", "Planner ", "prévision", "～", "\U0001f600"):
        add_forecasts(
            SEASONAL,
            tied_model,
            range(690, 787),
            lambda day_index: 400.1 + day_index % 9 / 7,
        )
    add_forecasts(CONSTANT, "exact", range(700, 787), lambda day_index: 50.0)
    add_forecasts(
        CONSTANT, "eight errors", range(772, 787), lambda day_index: day_index / 10
    )
    add_forecasts(
        CONSTANT, "nine errors", range(771, 787), lambda day_index: -day_index / 10
    )
    add_forecasts(CONSTANT, "new", range(780, 787), lambda day_index: 51.0)
    add_forecasts(PERIODIC, "early", range(700, 710), lambda day_index: 20.0)
    add_forecasts(PERIODIC, "", range(720, 730), lambda day_index: 20.0)
    add_forecasts(SILENT, "planner", range(620, 640), lambda day_index: 1.0)
    add_forecasts(ANCIENT, "planner", [366], lambda day_index: 1.0)
    for day_index, invalid_value in zip(
        (710, 711, 712, 781), (None, math.nan, math.inf, -math.inf)
    ):
        add_forecasts(
            SEASONAL, "planner", [day_index], lambda _, value=invalid_value: value
        )
    return rows[::-1] + rows[::5]


def _make_run_history() -> dict[str, list[dict]]:
    runs, params, metrics = [], {}, []
    # Daylight saving time starts in the test session's time zone within an hour of this timestamp.
    start = datetime.datetime(2020, 9, 27, 2, 59)
    end = start + datetime.timedelta(hours=3, microseconds=123_456)

    def add_run(run_id, search_id, mse, grid_index=0, start_minute=0, **overrides):
        experiment = {
            901: "/a b/c=1",
            902: "/A b/c=1",
            903: "/需要予測/%2F",
            904: "",
        }.get(search_id, "007")
        timestamps = {
            "started_at": start + datetime.timedelta(minutes=start_minute),
            "ended_at": end,
        }
        search_fields = {
            "search_id": search_id,
            "experiment": experiment,
            "queue_id": SEASONAL,
        }
        runs.append(
            {"run_id": run_id, "run_name": None, "status": "FINISHED"}
            | search_fields
            | timestamps
            | overrides
        )
        params.update(
            {
                (run_id, log_key(name)): str(value)
                for name, value in FULL_GRID[grid_index]._asdict().items()
            }
        )
        for fold in range(1, 5):
            for position, bound in enumerate(
                ("train_start", "train_end", "val_start", "val_end")
            ):
                params[run_id, f"fold_{fold}_{bound}"] = str(position * fold)
            for metric in ("mae", "mse", "mape"):
                log_metric(run_id, f"val_{metric}_fold_{fold}", mse and mse * fold)

    def log_metric(run_id, key, value):
        ingest_metadata = {"record_id": 10**9 + len(metrics), "received_at": start}
        metrics.append(
            {"run_id": run_id, "metric_key": key, "metric_value": value}
            | ingest_metadata
        )

    add_run(9001, 901, 0.7, grid_index=5, start_minute=2)
    add_run(9002, 901, 0.7, grid_index=1, start_minute=1)
    add_run(9003, 901, 0.7, grid_index=1, start_minute=1, run_name="Best_Model")
    add_run(9004, 901, 0.1, grid_index=2, status="FAILED", ended_at=None)
    add_run(9005, 901, 0.1, grid_index=3, status="finished")
    for run_id, correction in (
        (9006, math.nan),
        (9007, None),
        (9008, -math.inf),
        (9009, 50.0),
    ):
        add_run(run_id, 901, 0.2, grid_index=run_id - 9000)
        log_metric(run_id, "val_mse_fold_2", correction)
    for run_id, test_mse in ((9010, 3.0), (9011, math.inf)):
        add_run(run_id, 901, 0.01, run_name="best_model")
        log_metric(run_id, "test_mse", test_mse)
    add_run(9012, 902, 0.0, queue_id=ONE_EXAMPLE)
    add_run(9013, 902, 4.0, grid_index=215)
    add_run(9014, 902, None, run_name="best_model", queue_id=ONE_EXAMPLE)
    log_metric(9014, "test_mse", 2.0)
    add_run(9015, 903, math.nan)
    add_run(9016, 904, -1.0)
    add_run(9017, 905, 2.0, grid_index=1)
    add_run(9018, 906, 2.0, grid_index=40, queue_id=UNDATED)
    add_run(9019, 906, 3.0)
    add_run(9999, 906, 1.0)
    params.update(
        {
            (9016, "max_depth"): "3.0",
            (9019, "alpha"): None,
            (9019, "Alpha"): "75",
            (9019, "notes"): "x",
        }
    )
    params.update(
        {
            (9001, "fold_1_train_end"): "2",
            (9001, "fold_2_val_end"): "6\n",
            (9001, "fold_3_val_end"): None,
        }
    )
    del params[9019, "lambda"]
    runs[-1]["run_id"] = 9020
    param_rows = [
        {"run_id": run_id, "param_key": key, "param_value": value}
        for (run_id, key), value in params.items()
    ]
    return {
        "search_runs": runs,
        "run_params": param_rows + param_rows[::3],
        "run_metrics": metrics[::-1] + metrics[::4],
    }


def _make_model_trees() -> list[dict]:
    def make_split(feature, threshold):
        return {"feature": feature, "threshold": threshold, "leaf": 1e6}

    leaves = [{"leaf": 1.0}, {"leaf": 20.0}]
    deep_tree = [make_split("calls_day_1", 300.0 + index) for index in range(127)] + [
        {"leaf": n / 3} for n in range(128)
    ]
    unknown_features = ("calls_day_14", "total_reservations", "Weekday", "label", "")
    trees = [
        *(
            None,
            [],
            [None],
            [{}],
            [{"leaf": math.nan}],
            [{"leaf": math.inf}],
            [{"leaf": 400.0}],
            deep_tree,
        ),
        *(
            [make_split("weekday", threshold), *leaves]
            for threshold in (3.0, None, math.nan, math.inf, -math.inf)
        ),
        *([make_split(feature, 1e9), *leaves] for feature in unknown_features),
        [make_split("calls_21_day_lag_mean", 400.01), *leaves],
        [make_split("month", 6.0), leaves[0]],
        [make_split("month", 6.0)],
        [leaves[0], make_split("year", 1.0), make_split("year", 2.0)],
    ]
    models = {
        9010: [(20 * index - 20, nodes) for index, nodes in enumerate(trees)],
        9004: [(301, deep_tree), (301, deep_tree)],
        **{run_id: [(0, deep_tree)] for run_id in (9014, 9018, 9999)},
    }
    tree_ids = itertools.count(10**9)
    return [
        {
            "tree_id": next(tree_ids),
            "run_id": run_id,
            "tree_no": tree_no,
            "nodes": nodes,
        }
        for run_id, model in models.items()
        for tree_no, nodes in model
    ]
