"""Temporary storage for large intermediate results that are read more than once."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from epitally.sources.folders import Folder
from epitally.sources.splits import read_files

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# A task that reaches this many output partitions falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 4


@contextmanager
def staged(
    rows: DataFrame, parent: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialise ``rows`` in a temporary Parquet folder under ``parent`` and yield the result.

    Unlike caching, this takes no memory away from tasks. The folder is deleted on exit.
    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    folder = Folder(rows.sparkSession, parent)
    subfolder = folder.make(f"staged-{uuid.uuid4().hex}")
    try:
        with _use_concurrent_writers(rows.sparkSession):
            rows.write.parquet(
                f"{folder.path}/{subfolder}", "append", list(partition_by)
            )
        yield read_files(
            rows.sparkSession, rows.schema.toDDL(), f"{folder.path}/{subfolder}"
        )
    finally:
        folder.remove_made()


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers to avoid a memory-heavy sort, unless already configured."""
    if spark.conf.get(_CONCURRENT_WRITERS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_CONCURRENT_WRITERS_KEY, _MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(_CONCURRENT_WRITERS_KEY)
