"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from queuecast.storage import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="queuecast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark)}/queuecast/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, computing them once and truncating their lineage.

    The files are not cleaned up, because the DataFrame that a job returns may still read them.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, purpose), ())


@contextmanager
def temporary(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize `rows` in a scratch directory that is deleted when the block exits."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield _write_and_read(rows, scratch_dir, partition_by)
    finally:
        files.remove_owned_folder(spark, scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors until the block exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
