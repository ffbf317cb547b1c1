"""The root directory for a job's output tables, quarantine tables and reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from queuecast.storage.scratch import new_scratch_path
from queuecast.storage.table import Table

log = logging.getLogger(__name__)


class Store:
    """Named tables under one root directory, which defaults to a new path in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "store")
        )
        self._tables: dict[str, Table] = {}
        self._written: set[str] = set()

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        by_month: str | None = None,
    ) -> Table:
        table = Table(
            self.spark,
            f"{self.folder}/{name}",
            key,
            partition_by,
            by_month,
            self._written,
        )
        self._tables[name] = table
        return table

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite table `name` with `df` and return the stored rows."""
        table = self.table(name, partition_by=partition_by)
        table.replace(df)
        log.info("stored %s", table.path)
        return table.read()

    def report(self, name: str, excluded_df: DataFrame) -> None:
        """Save the records that a job excluded to `reports/{name}`, and log a warning if there are any."""
        count = self.save(f"reports/{name}", excluded_df).count()
        if count:
            log.warning(
                "%s: %d, listed in %s/reports/%s",
                name.replace("_", " "),
                count,
                self.folder,
                name,
            )

    def expire(self) -> list[str]:
        """Apply `Table.expire` to every table that this run has used."""
        return [path for table in self._tables.values() for path in table.expire()]
