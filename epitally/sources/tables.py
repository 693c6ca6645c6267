"""Append-only Parquet tables in the session's catalog."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.sources.folders import Folder

# Column order matches the partitioning required by per-series windows and aggregations.
_BUCKET_KEY = tuple(reversed(SERIES_KEYS))


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and partition columns.

    ``rebalance`` adds a shuffle to avoid small files. Use it for tables where each task would
    otherwise write only a few rows, or a few rows to each of many partitions.
    ``series_buckets`` is the number of buckets for catalog tables bucketed by series key.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    rebalance: bool = False
    series_buckets: int | None = None

    def by_month(self, rebalance: bool = True) -> "TableSpec":
        """Return a spec partitioned by ``yearmo``. Rows clustered by date need no rebalance."""
        return TableSpec(
            self.name, f"{self.columns}, yearmo string", ("yearmo",), rebalance
        )

    def lay_out(self, df: DataFrame) -> DataFrame:
        """Repartition or rebalance ``df`` for writing, if the spec requires it."""
        if self.series_buckets:
            return df.repartition(self.series_buckets, *_BUCKET_KEY)
        return df.hint("rebalance", *self.partition_by) if self.rebalance else df

    def definition(self) -> str:
        """Build the schema and layout clauses that follow the name in ``CREATE TABLE``."""
        clauses = [f"({self.columns}) USING parquet"]
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partition_by)})")
        if self.series_buckets:
            bucket_cols = ", ".join(_BUCKET_KEY)
            clauses.append(
                f"CLUSTERED BY ({bucket_cols}) INTO {self.series_buckets} BUCKETS"
            )
        return " ".join(clauses)


class Table:
    """A catalog table, created if it does not exist.

    Files written by earlier sessions are picked up, so no persistent metastore is needed. Data is
    stored in a numbered subfolder, and the table is truncated by switching to the next number.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, spec: TableSpec):
        self._spark = spark
        self._name = name
        self._folder = Folder(spark, folder)
        self._spec = spec
        self._open()

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self._spark.table(self._name)

    def append(self, df: DataFrame, *metrics: Column) -> dict[str, Any]:
        """Append ``df``, matching columns by name and ignoring those not in the table.

        Returns the written row count as ``rows``, plus any extra ``metrics`` (aliased aggregates).
        These are observed in the final stage of the write, where retried tasks are counted once.
        """
        observation = Observation()
        aligned_df = self._spec.lay_out(df.select(*self.read().columns))
        observed_df = aligned_df.observe(
            observation, F.count("*").alias("rows"), *metrics
        )
        observed_df.write.insertInto(self._name)
        # A micro-batch writes through its own session, leaving this session's file listing stale.
        if df.sparkSession is not self._spark:
            self._spark.catalog.refreshTable(self._name)
        return observation.get

    def append_missing(
        self,
        df: DataFrame,
        existing_df: DataFrame,
        keys: Sequence[str],
        *metrics: Column,
    ) -> dict[str, Any]:
        """Append idempotently, skipping rows whose key is already in ``existing_df``.

        ``existing_df`` holds the stored rows that an earlier attempt may have written. It is
        usually empty, in which case the anti join is skipped.
        """
        if not existing_df.isEmpty():
            df = df.join(existing_df, list(keys), "left_anti")
        return self.append(df, *metrics)

    def drop(self) -> None:
        """Drop the table and its data. Files from earlier runs are orphaned, not deleted."""
        self._spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": self._name})
        self._folder.remove_made(keep=[self._folder.make(self._folder.next_numbered())])

    def clear(self) -> None:
        """Truncate the table by dropping and recreating it."""
        self.drop()
        self._open()

    def _open(self) -> None:
        existing_subfolder = self._folder.last_numbered()
        subfolder = existing_subfolder or self._folder.make(
            self._folder.next_numbered()
        )
        self._check_columns(f"{subfolder}/_columns")
        if self._spark.catalog.tableExists(self._name):
            return
        definition = self._spec.definition()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition} LOCATION :location",
            {"name": self._name, "location": f"{self._folder.path}/{subfolder}"},
        )
        if existing_subfolder and self._spec.partition_by:
            self._spark.catalog.recoverPartitions(self._name)

    def _check_columns(self, schema_file: str) -> None:
        """Raise on a schema mismatch; Parquet would silently read missing columns as null."""
        if not self._folder.contains(schema_file):
            self._folder.create_text(schema_file, self._spec.columns)
        elif (saved_ddl := self._folder.read_text(schema_file)) != self._spec.columns:
            raise ValueError(
                f"{self._folder.path} holds ({saved_ddl}), not ({self._spec.columns})"
            )
