"""Test helpers for building input tables and comparing results."""

import datetime
import io
import math
import random
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from queuecast.definitions import build_definition_sql
from queuecast.sources.tables import SCHEMAS
from queuecast.storage import files

FIRST_DAY = datetime.date(2020, 1, 1)
NODE_TYPE = pa.struct(
    {"feature": pa.string(), "threshold": pa.float64(), "leaf": pa.float64()}
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<feature:string,threshold:double,leaf:double>>": pa.list_(NODE_TYPE),
}


def day(offset: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(offset)


def format_date(date: datetime.date) -> str:
    return f"{date.day}-{date.month}-{date.year:04d}"


def morning_after(date: datetime.date) -> datetime.datetime:
    return datetime.datetime.combine(date, datetime.time(6)) + datetime.timedelta(1)


def seasonal_count(date: datetime.date, baseline: float) -> int:
    """Return a count with weekly and yearly seasonality and deterministic noise."""
    yearly = 1 + 0.3 * math.sin(2 * math.pi * date.toordinal() / 365)
    weekly = (1.3, 1.1, 1.0, 1.0, 0.9, 0.6, 0.4)[date.weekday()]
    return round(
        baseline
        * yearly
        * weekly
        * random.Random(f"{date}{baseline}").uniform(0.92, 1.08)
    )


def make_call_report(
    record_id, queue_id, date, calls, market_id=1, **overrides
) -> dict:
    report = {
        "record_id": record_id,
        "queue_id": queue_id,
        "market_id": market_id,
        "calls": calls,
    }
    date_fields = {
        "date_text": format_date(date),
        "weekday": date.isoweekday(),
        "received_at": morning_after(date),
    }
    return report | date_fields | overrides


def make_reservation_report(record_id, market_id, date, **overrides) -> dict:
    return {
        "record_id": record_id,
        "market_id": market_id,
        "date_text": format_date(date),
        "reservations_2months_advance": seasonal_count(date, 900),
        "total_reservations": seasonal_count(date, 5000),
        "summer_break": int(date.month in (7, 8)),
        "christmas_break": int(date.month == 12 and date.day > 20),
        "special_day": int(date.day == 1),
        "received_at": morning_after(date),
    } | overrides


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split(" ") for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns})
    )


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], base_dir: str | None = None
) -> str:
    """Write every input table as Parquet, empty by default, prepending the rows in `base_dir` if given."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        if base_dir:
            table = pa.concat_tables(
                [pq.read_table(f"{base_dir}/{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_reference_sql(
    job_name: str, data_dir: str, query: str = "SELECT * FROM defined"
) -> pa.Table:
    """Run `query` in DuckDB with the job's SQL definition available as the CTE `defined`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(
            f"WITH defined AS ({build_definition_sql(job_name)}) {query}"
        ).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} is null in other rows"
        if actual[name].type == pa.float64():
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-7, atol=1e-8, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual[name].drop_null(), expected[name].drop_null(), err_msg=name
            )


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) as tuples in row order, or as scalars if exactly one column is given."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def stopping_at(table: str, commit: int = 1):
    """Inject a failure just before the block publishes its `commit`-th commit to `table`, and assert it raises."""
    original_publish = files.publish_text
    commit_paths = []

    def publish_or_fail(spark, path, text):
        if f"/{table}/commit=" in path:
            commit_paths.append(path)
            if len(commit_paths) == commit:
                raise RuntimeError("stopped on purpose")
        original_publish(spark, path, text)

    with mock.patch.object(files, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def reference_predict(trees: list[list[dict]], row: dict) -> float:
    """Compute a stored model's prediction for one row by naive tree traversal."""
    total = 0.0
    for nodes in trees:
        index = 0
        while nodes[index]["feature"] is not None:
            index = 2 * index + (
                1 if row[nodes[index]["feature"]] < nodes[index]["threshold"] else 2
            )
        total += nodes[index]["leaf"]
    return total


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
