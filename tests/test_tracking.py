from pathlib import Path

import pyarrow.parquet as pq
import pytest
from queuecast.plans.history.expiry import run_expiry
from queuecast.plans.history.runs import run_log, stored_runs
from queuecast.plans.history.searches import best_trial, search_resume
from queuecast.storage.store import Store
from queuecast.tracking.experiment import Experiment
from queuecast.tracking.store import RunStore
from tests.helpers import stopping_at, values, write_tables


def test_loading_unknown_model_raises(spark, store_dir):
    with pytest.raises(KeyError, match="has no model"):
        Experiment(Store(spark, store_dir), "empty").load_model("nothing")


def test_reimport_updates_runs_and_ignores_stale_metrics(spark, tmp_path, store_dir):
    for status, record_id in (("RUNNING", 2), ("FINISHED", 1)):
        run = {"run_id": 1, "search_id": 1, "experiment": "a", "status": status}
        metric = {
            "record_id": record_id,
            "run_id": 1,
            "metric_key": "loss",
            "metric_value": record_id / 10,
        }
        export_dir = write_tables(
            tmp_path / status, {"search_runs": [run], "run_metrics": [metric]}
        )
        assert values(run_log(spark, export_dir, store_dir), "status") == [status]
    assert values(
        RunStore(Store(spark, store_dir)).read("metrics"), "metric_value"
    ) == [0.2]


def test_interrupted_delete_does_not_expose_partial_runs(spark, store_dir):
    run_store = RunStore(Store(spark, store_dir))
    columns = ["experiment", "run_id", "param_key", "param_value"]
    runs_df = spark.createDataFrame(
        [("a", run_id, "key", "value") for run_id in "01"], columns
    )
    run_store.write(
        run_store.read("runs").unionByName(runs_df, allowMissingColumns=True),
        params=runs_df,
    )
    with stopping_at("tracking/params"):
        run_store.delete(runs_df.filter("run_id = '0'"))
    assert (
        values(run_store.read("runs"), "run_id")
        == values(run_store.read("params"), "run_id")
        == ["1"]
    )
    run_store.delete(runs_df.limit(0))
    assert values(run_store.store.read("tracking/params"), "run_id") == ["1"]
