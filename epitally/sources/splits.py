"""File scans with a bounded split size, keeping tasks small regardless of table size.

Counts and feed entries compress to about four bytes each, so Spark's default 128 MB split holds
roughly 30 million of them. Sorting or aggregating that many in one task uses gigabytes and spills.
"""

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from epitally.sources.folders import Folder

SPLIT_BYTES = {"parquet": 8 * 1024 * 1024, "json": 16 * 1024 * 1024}
_FILES_PER_SPLIT = 16


def read_files(
    spark: SparkSession,
    schema: str,
    *paths: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read all files under ``paths`` in splits of at most ``SPLIT_BYTES``.

    The split size comes from the session that opens the files. Large tables are therefore opened in
    a separate session and shared via a global temp view, leaving the caller's config unchanged.
    """
    if fits_one_split(spark, *paths, file_format=file_format):
        return spark.read.load(list(paths), file_format, schema, **options)
    reader = _session_with_split_size(spark, SPLIT_BYTES[file_format]).read
    view = f"files_{uuid.uuid4().hex}"
    reader.load(list(paths), file_format, schema, **options).createGlobalTempView(view)
    try:
        df = spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
        return df.toDF(*df.columns)
    finally:
        spark.catalog.dropGlobalTempView(view)


def fits_one_split(
    spark: SparkSession, *paths: str, file_format: str = "parquet"
) -> bool:
    """Return whether the total size of the files under ``paths`` is at most ``SPLIT_BYTES``."""
    return sum(Folder(spark, path).size() for path in paths) <= SPLIT_BYTES[file_format]


def _session_with_split_size(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Create a session with the same config as ``spark`` except for the file split settings."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects application-wide settings here, but they already apply to the new session.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes // _FILES_PER_SPLIT)
    return session
