"""Versioned Parquet tables that can be overwritten, even with data derived from themselves.

Plain Parquet cannot be overwritten atomically or while it is being read. Each version is therefore
written to a new subfolder and published with a journal entry. A job that fails before publishing
leaves the table unchanged.
"""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.operators.joins import upsert
from epitally.sources.folders import Folder
from epitally.sources.journal import Journal
from epitally.sources.splits import read_files
from epitally.sources.tables import TableSpec


class SnapshotTable:
    """A table that is overwritten in full or by month partition, with a progress marker."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self._spark = spark
        self._spec = spec
        self._schema = StructType.fromDDL(spec.columns)
        self._versions = Folder(spark, f"{folder}/versions")
        self._journal = Journal(spark, f"{folder}/current")

    def read(self) -> DataFrame:
        """Read the published snapshot, which is empty until the first version is published."""
        current = self._journal.last()
        df = self._read(current.get("version"))
        if month_versions := current.get("merged_months"):
            df = df.where(~F.col("yearmo").isin(*month_versions))
            for version in sorted(set(month_versions.values())):
                months = [
                    month
                    for month in month_versions
                    if month_versions[month] == version
                ]
                df = df.unionByName(
                    self._read(version).where(F.col("yearmo").isin(months))
                )
        return df

    def is_published(self) -> bool:
        """Return whether the table has a published snapshot, even an empty one."""
        return bool(self._journal.last())

    def marker(self) -> Any:
        """Return the current snapshot's marker, or None. Dates are returned as ISO strings."""
        return self._journal.last().get("marker")

    def stage(self, df: DataFrame) -> str:
        """Write an unpublished version, matching columns by name, and return its ID."""
        version = self._versions.make(uuid.uuid4().hex)
        conformed_df = self._spec.lay_out(
            df.select(*self._schema.names).to(self._schema)
        )
        conformed_df.write.parquet(
            f"{self._versions.path}/{version}", "append", list(self._spec.partition_by)
        )
        return version

    def publish(self, version: str, marker: Any = None) -> None:
        """Switch readers to a staged version."""
        self._switch({"version": version, "marker": marker})

    def replace(self, df: DataFrame, marker: Any = None) -> None:
        """Stage and publish in one call."""
        self.publish(self.stage(df), marker)

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        predicate: Column | None = None,
        marker: Any = None,
    ) -> None:
        """Upsert rows by key, rewriting only the affected month partitions.

        Rows in those partitions that fail ``predicate`` after the upsert are deleted. The marker is
        unchanged unless one is given. The table must be partitioned by month. ``updates_df`` is
        evaluated twice.
        """
        months = [
            row.yearmo for row in updates_df.select("yearmo").distinct().collect()
        ]
        df = upsert(
            self.read().where(F.col("yearmo").isin(months)),
            updates_df,
            [*keys, "yearmo"],
        )
        self.replace_months(
            df if predicate is None else df.where(predicate), months, marker
        )

    def replace_months(
        self, df: DataFrame, months: Sequence[str], marker: Any = None
    ) -> None:
        """Overwrite only the given month partitions from ``df``, emptying any that it lacks.

        The marker is unchanged unless one is given. The table must be partitioned by month.
        """
        current = self._journal.last()
        entry = current if marker is None else current | {"marker": marker}
        if months:
            version = self.stage(df.where(F.col("yearmo").isin(*months)))
            month_versions = current.get("merged_months", {}) | dict.fromkeys(
                months, version
            )
            entry = entry | {"merged_months": month_versions}
        if entry != current:
            self._switch(entry)

    def clear(self) -> None:
        """Publish an empty table without a marker."""
        self._switch({})

    def _read(self, version: str | None) -> DataFrame:
        if version is None:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return read_files(
            self._spark, self._spec.columns, f"{self._versions.path}/{version}"
        )

    def _switch(self, entry: dict[str, Any]) -> None:
        """Publish ``entry`` and delete this run's versions, except those readers may still use."""
        active_versions = []
        for state in (self._journal.last(), entry):
            active_versions += [
                state.get("version"),
                *state.get("merged_months", {}).values(),
            ]
        self._journal.append(entry)
        self._versions.remove_made(keep=active_versions)
