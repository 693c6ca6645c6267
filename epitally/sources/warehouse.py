"""A job's work folder, containing its tables, persisted state and reports."""

import hashlib
import logging
from collections.abc import Mapping
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from epitally.session import new_work_folder
from epitally.sources.folders import Folder
from epitally.sources.journal import Journal
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.tables import Table, TableSpec

log = logging.getLogger(__name__)


class Warehouse:
    """A job's storage in ``folder``, which defaults to a new folder under the shared root."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        # Fully qualify the path; the catalog would resolve a relative path against its own root.
        self.folder = Folder(spark, folder or new_work_folder(spark)).path

    @cached_property
    def schema(self) -> str:
        """The catalog schema that holds this folder's append-only tables, for use in SQL."""
        name = f"epitally_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {"name": name, "folder": self.folder},
        )
        return name

    def table(self, spec: TableSpec) -> Table:
        """Return an append-only table, creating it if it does not exist."""
        return Table(
            self.spark, f"{self.schema}.{spec.name}", f"{self.folder}/{spec.name}", spec
        )

    def table_names(self) -> list[str]:
        """Return the sorted names of the tables in the schema."""
        tables_df = self.spark.sql(
            "SHOW TABLES FROM IDENTIFIER(:schema)", {"schema": self.schema}
        )
        return sorted(
            row.tableName for row in tables_df.collect() if not row.isTemporary
        )

    def snapshot(self, spec: TableSpec) -> SnapshotTable:
        """Return the snapshot table for ``spec``."""
        return SnapshotTable(self.spark, f"{self.folder}/{spec.name}", spec)

    def save(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a snapshot table with ``df`` and read it back."""
        table = self.snapshot(spec)
        table.replace(df)
        return table.read()

    def report(self, topic: str, metrics: Mapping[str, Any]) -> None:
        """Log job metrics and append them to the ``reports/<topic>`` folder as JSON Lines."""
        log.info(
            "%s: %s",
            topic,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        Journal(self.spark, f"{self.folder}/reports/{topic}").append(metrics)
