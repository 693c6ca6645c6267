"""SparkSession setup and helpers for shared storage, caching and concurrency."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import epitally

# These settings only affect performance and housekeeping; job results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The count tables compress to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Allow tables bucketed by series to be joined on series and date without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A load repeats the same few dozen query plans for every run, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# An input split holds up to three million counts, so divide its daily aggregation across tasks.
TASKS_PER_SPLIT = 3


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``.

    If ``master`` is omitted, spark-submit determines it.
    """
    builder = SparkSession.builder.appName("epitally")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="epitally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique working directory path under the shared root."""
    return f"{get_shared_root(spark)}/epitally-{uuid.uuid4().hex}"


def checkpoint_to_shared_root(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared root so the data survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for CPU-bound work, regardless of data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_num_partitions(input_df: DataFrame, tasks_per_split: int = 1) -> int:
    """Return a partition count that scales with the input size.

    Uses ``tasks_per_split`` partitions per input split, with ``get_parallelism`` as the minimum.
    """
    return max(
        get_parallelism(input_df.sparkSession),
        tasks_per_split * input_df.rdd.getNumPartitions(),
    )


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(epitally)


def concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
