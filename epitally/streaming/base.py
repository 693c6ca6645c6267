"""Base classes for streaming jobs: reading the inbox, and starting and resuming queries.

An inbox has one subfolder per delivery, each with one folder of Parquet files per input table:
``<inbox>/<delivery>/<table>/``. A delivery's ``MANIFEST`` text file lists its tables, one per line.
Write each delivery elsewhere and rename it into place. A ``DeliveryJob`` only requires the manifest
to be written last, and processes deliveries in the order their manifests were written.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from epitally.sources.inputs import SCHEMAS
from epitally.sources.splits import read_files
from epitally.sources.warehouse import Warehouse

MANIFEST = "MANIFEST"
DELIVERIES_PER_BATCH = 16
FILES_PER_BATCH = 1000

# These jobs accept arbitrarily late data, so state must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that resumes from the checkpoint and tables stored in its warehouse."""

    # The input tables that the job reads; only a ``DeliveryJob`` can have more than one.
    tables: tuple[str, ...]
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def transform(self, input_df: DataFrame) -> DataFrame:
        """Transform the input before it is passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark replays the last batch on restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, inbox: str, batch_size: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the stream with a trigger, such as ``processingTime="5 minutes"``."""
        stream_df, process_batch = self._pipeline(inbox, batch_size)
        with _use_default_state_settings(self.warehouse.spark):
            return (
                stream_df.writeStream.outputMode(self.output_mode)
                .foreachBatch(process_batch)
                .option("checkpointLocation", f"{self.warehouse.folder}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, inbox: str, batch_size: int | None = None) -> None:
        """Process all data that has arrived since the last checkpoint, then stop.

        A backlog is split into micro-batches of ``batch_size`` files or complete deliveries.
        """
        self.start(inbox, batch_size, availableNow=True).awaitTermination()

    def _pipeline(
        self, inbox: str, batch_size: int | None
    ) -> tuple[DataFrame, Callable]:
        """Return the streaming DataFrame and its ``foreachBatch`` callback."""
        (table_name,) = self.tables
        reader = self._reader(batch_size or FILES_PER_BATCH).schema(SCHEMAS[table_name])
        return self.transform(reader.parquet(f"{inbox}/*/{table_name}")), self.store

    def _reader(self, files_per_batch: int) -> DataStreamReader:
        # By default, Spark skips files more than a week older than the newest file.
        reader = self.warehouse.spark.readStream.option("maxFileAge", "36500d")
        return reader.option("maxFilesPerTrigger", files_per_batch)


class DeliveryJob(StreamJob):
    """A streaming job that processes complete deliveries and stores its state in tables.

    It streams the manifests and reads the tables they list. Streaming the data files directly could
    split a delivery across batches, or pick up one of its tables before another.
    """

    @abstractmethod
    def combine(self, input_dfs: Mapping[str, DataFrame]) -> DataFrame:
        """Combine a batch's DataFrames, one per input table, into the input for ``transform``."""

    def _pipeline(
        self, inbox: str, batch_size: int | None
    ) -> tuple[DataFrame, Callable]:
        def process_batch(manifests_df: DataFrame, batch_id: int) -> None:
            entries = set(manifests_df.collect())
            input_dfs = {
                name: self._read_table(
                    name, [path for table, path in entries if table == name]
                )
                for name in self.tables
            }
            self.store(self.transform(self.combine(input_dfs)), batch_id)

        lines_df = self._reader(batch_size or DELIVERIES_PER_BATCH).text(
            f"{inbox}/*/{MANIFEST}"
        )
        lines_df = lines_df.select(
            F.trim("value").alias("table"), "_metadata.file_path"
        )
        return lines_df.where(F.col("table").isin(*self.tables)), process_batch

    def _read_table(self, name: str, manifest_paths: list[str]) -> DataFrame:
        folders = [
            unquote(path).removesuffix(MANIFEST) + name for path in manifest_paths
        ]
        if not folders:
            return self.warehouse.spark.createDataFrame([], SCHEMAS[name]).limit(0)
        return read_files(self.warehouse.spark, SCHEMAS[name], *folders)


@contextmanager
def _use_default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
