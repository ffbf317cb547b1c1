"""Tests for the ingestion jobs' side outputs and reading of source files."""

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from queuecast.plans.features.splits import expanding_folds, train_test_table
from queuecast.sources.tables import SchemaError, check_schema, read_table
from tests.helpers import (
    day,
    values,
)

FAR_FUTURE = datetime.datetime(2999, 1, 1)
EXPORT_CSV = "\ufeffdate;calls;weekday\r\n1-1-2020;10;3\r\n02-01-2020;;4\r\n"


def write_file(path, text, mtime=1_600_000_000) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (mtime, mtime))
    return str(path)


def test_schema_check_reports_all_mismatches(spark, sample_dir):
    invalid_df = (
        read_table(spark, sample_dir, "call_days")
        .drop("weekday")
        .withColumn("calls", F.lit("many"))
    )
    with pytest.raises(
        SchemaError,
        match="calls should be bigint but is string; weekday should be int but is missing",
    ):
        check_schema(invalid_df, "call_days")


def test_schema_check_casts_integers_to_expected_width(spark, sample_dir):
    reports_df = read_table(spark, sample_dir, "call_days")
    cast_df = reports_df.withColumns(
        {
            "calls": F.col("calls").cast("int"),
            "weekday": F.col("weekday").cast("bigint"),
        }
    )
    assert check_schema(cast_df, "call_days").dtypes == reports_df.dtypes
