"""File operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files."""
    return sum(
        get_stored_bytes(rows.sparkSession, unquote(uri)) for uri in rows.inputFiles()
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has published {path}")


def remove_owned_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Only use this on uniquely named directories created by the current run."""
    fs, hadoop_path = resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
