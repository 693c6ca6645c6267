"""Read and write feed responses as text files in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.sources.inputs import SCHEMAS
from epitally.sources.splits import read_files

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def land_responses(responses_df: DataFrame, folder: str) -> None:
    """Write responses to a new folder as JSON Lines, preserving each body exactly."""
    responses_df.write.options(**_JSON_OPTIONS).json(folder)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses written by ``land_responses``, failing on malformed lines."""
    schema = SCHEMAS["feed_responses"]
    return read_files(
        spark, schema, folder, file_format="json", mode="FAILFAST", **_JSON_OPTIONS
    )


def read_documents(
    spark: SparkSession, folder: str, continent: str, metric: str
) -> DataFrame:
    """Read raw feed documents, such as downloads, as one successful response per file."""
    return spark.read.text(folder, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.lit(continent).alias("continent"),
        F.lit(metric).alias("metric"),
        F.lit(200).alias("http_code"),
        F.col("value").alias("body"),
    )
