"""Column definitions and reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.operators.partitions import ensure_min_partitions
from queuecast.sources.tables import table_path

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
    "embeddings": ["vec_id", "embedding"],
    "conversations": ["conv_id", "turn", "role", "text"],
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the expected columns from `{data_dir}/{name}.parquet`, which may be a file or a directory."""
    return ensure_min_partitions(
        spark.read.parquet(table_path(data_dir, name)).select(*COLUMNS[name])
    )
