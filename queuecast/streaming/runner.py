"""Runner for Structured Streaming jobs that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.operators.partitions import use_small_partitions
from queuecast.session import default_settings
from queuecast.sources.tables import stream_table, table_path
from queuecast.storage.files import get_stored_bytes
from queuecast.storage.store import Store

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Keep state off-heap, because it grows with the history.
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Options for a stream, which stops after processing all available data unless a trigger `interval` is set.

    With `expire`, obsolete table versions that the stream wrote and has since compacted are deleted after each
    micro-batch. Any query still reading one of those versions will fail.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    expire: bool = False


class StreamJob:
    """A streaming job with its sources and a dedicated store subdirectory for its tables and checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        name: str,
        pace: Pace,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.pace = pace
        self.store = Store(spark, f"{Store(spark, store_dir).folder}/streams/{name}")
        self.source_bytes = 0

    def source(self, table_name: str) -> DataFrame:
        stream_df = stream_table(
            self.spark, self.data_dir, table_name, self.pace.files_per_batch
        )
        self.source_bytes += get_stored_bytes(
            self.spark, table_path(self.data_dir, table_name)
        )
        return stream_df

    def follow(self, table_names: list[str], batch_fn: Callable[..., None]) -> None:
        """Call `batch_fn(batch_id, *dfs)` for each micro-batch, with one DataFrame of new rows per input table.

        Each action on these DataFrames rereads the source files. A cached copy would be over ten times as large.
        """
        tagged_dfs = (
            self.source(name).select(F.struct("*").alias(name)) for name in table_names
        )
        stream_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_fn(
                batch_id,
                *(
                    batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")
                    for name in table_names
                ),
            )

        self.run(stream_df, dispatch_batch)

    def run(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch of new or updated rows to `batch_fn`, resuming from the checkpoint.

        A backfill can read all source data in a single micro-batch, so partitions are sized for that case.
        """

        def process_and_expire(batch_df: DataFrame, batch_id: int) -> None:
            batch_fn(batch_df, batch_id)
            if self.pace.expire:
                self.store.expire()

        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_and_expire)
            .trigger(**trigger)
        )
        with use_small_partitions(self.spark, self.source_bytes):
            with default_settings(self.spark, {STATE_STORE_SETTING: ROCKSDB_PROVIDER}):
                query = writer.start(
                    checkpointLocation=f"{self.store.folder}/checkpoint"
                )
            try:
                query.awaitTermination()
            finally:
                query.stop()
