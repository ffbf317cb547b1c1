"""Input table schemas, and the batch and streaming readers that enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from queuecast.operators.partitions import estimate_partition_count
from queuecast.sources.literals import create_empty_df
from queuecast.storage import files

SCHEMAS = {
    "call_days": (
        "record_id bigint, queue_id bigint, market_id bigint, date_text string, calls bigint, weekday int, "
        "received_at timestamp_ntz"
    ),
    "reservation_days": (
        "record_id bigint, market_id bigint, date_text string, reservations_2months_advance bigint, "
        "total_reservations bigint, summer_break int, christmas_break int, special_day int, "
        "received_at timestamp_ntz"
    ),
    "call_files": "file_id bigint, queue_id bigint, market_id bigint, body string, received_at timestamp_ntz",
    "reservation_files": "file_id bigint, market_id bigint, body string, received_at timestamp_ntz",
    "issued_forecasts": (
        "record_id bigint, queue_id bigint, model_name string, target_date date, prediction double, "
        "received_at timestamp_ntz"
    ),
    "search_runs": (
        "run_id bigint, search_id bigint, experiment string, queue_id bigint, run_name string, status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz"
    ),
    "run_params": "run_id bigint, param_key string, param_value string",
    "run_metrics": "record_id bigint, run_id bigint, metric_key string, metric_value double, received_at timestamp_ntz",
    "model_trees": (
        "tree_id bigint, run_id bigint, tree_no int, nodes array<struct<feature:string,threshold:double,leaf:double>>"
    ),
}
# Upstream writers differ in integer width and in whether timestamps are timezone-aware.
INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
ACCEPTED_TYPES = {
    "int": INTEGER_TYPES,
    "bigint": INTEGER_TYPES,
    "timestamp_ntz": {"timestamp_ntz", "timestamp"},
}
# Columns that distinguish a file from an earlier version at the same path.
FILE_VERSION_COLUMNS = ["path", "length", "modified"]
MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate `df` and cast it to the schema of table `name`, in declared column order. Extra columns are dropped."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) not in ACCEPTED_TYPES.get(dtype, {dtype})
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(f"CAST({column} AS {dtype})" for column, dtype in expected_types.items())
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `{data_dir}/{name}.parquet`, a file or a directory, and validate its schema."""
    return _read_parquet(spark, name, [table_path(data_dir, name)])


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the `path`, `length` and `modified` time of a table's files without reading their contents."""
    files_df = spark.read.format("binaryFile").load(table_path(data_dir, name))
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified"
    )


def read_table_files(data_dir: str, name: str, files_df: DataFrame) -> DataFrame:
    """Read only the listed files of a table. Their paths are collected to the driver, as when planning any scan."""
    spark = files_df.sparkSession
    paths = [path for (path,) in files_df.select("path").collect()]
    if not paths:
        return create_empty_df(spark, SCHEMAS[name])
    fs, hadoop_path = files.resolve_hadoop_path(spark, table_path(data_dir, name))
    options = (
        {"basePath": table_path(data_dir, name)}
        if fs.getFileStatus(hadoop_path).isDirectory()
        else {}
    )
    return _read_parquet(spark, name, paths, **options)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    if not files.exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(table_path(data_dir, name))
    # A file stream requires a directory or a glob pattern. Using a glob also supports single-file tables.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def _read_parquet(
    spark: SparkSession, name: str, paths: list[str], **options: str
) -> DataFrame:
    """Read Parquet files with a bounded split size. A default-sized Spark split holds about 20 million reports.

    Split size depends on the config of the session that created the scan. Large tables are therefore read in a
    separate session and returned to the caller's session through a union, leaving the caller's config unchanged.
    """
    df = check_schema(spark.read.options(**options).parquet(*paths), name)
    num_splits = estimate_partition_count(spark, files.get_input_bytes(df))
    if num_splits <= spark.sparkContext.defaultParallelism:
        return df
    scan_session = spark.newSession()
    inherited_conf = scan_session.conf.getAll
    for key, value in {
        MIN_SPLITS_SETTING: str(num_splits),
        **spark.conf.getAll,
    }.items():
        if inherited_conf.get(key) != value:
            scan_session.conf.set(key, value)
    return df.limit(0).union(
        check_schema(scan_session.read.options(**options).parquet(*paths), name)
    )
