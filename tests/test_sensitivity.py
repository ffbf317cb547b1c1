"""Test single-feature replacement against a baseline that scores a copy of the rows for each feature."""

import pytest
from pyspark.sql import functions as F
from queuecast.models.scoring import predict
from queuecast.operators.ranking import permuted_among
from queuecast.storage import scratch
from tests.helpers import values


def test_permutation_materializes_values_once_and_preserves_duplicate_and_null_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    input_df = spark.range(30, numPartitions=2).select(
        F.expr("nullif(id % 7, 0)").alias("key"), F.col("id").alias("value")
    )
    with permuted_among(input_df, ["key"], "value", seed=1) as permuted_df:
        assert [
            sorted(column) for column in zip(*values(permuted_df, "value", "permuted"))
        ] == [list(range(30))] * 2
        scratch_dfs = [
            spark.read.parquet(str(table_dir))
            for table_dir in (tmp_path / "queuecast").iterdir()
        ]
        assert sum("value" in df.columns for df in scratch_dfs) == 1
