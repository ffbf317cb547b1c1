"""Helpers for creating small or empty DataFrames from driver-side data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a local relation via Arrow. The rows are part of the plan, so they have a known size and need no tasks."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(arrow_table, schema)


def create_empty_df(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return create_local_df(spark, [], schema_ddl)
