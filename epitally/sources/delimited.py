"""Headerless CSV files that round-trip every value unchanged.

Quotes are doubled as in RFC 4180. An unquoted empty field is null, and ``""`` is an empty string.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_headerless_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as headerless CSV, preserving column order.

    All strings are quoted so that readers do not strip a byte order mark from a file's first value.
    Spark's CSV writer can only do this by quoting nulls as well.
    """

    def format_field(value: Column, dtype: str) -> Column:
        if dtype == "string":
            value = F.concat(
                F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
            )
        return F.coalesce(value.cast("string"), F.lit(""))

    fields = (format_field(df[name], dtype) for name, dtype in df.dtypes)
    df.select(F.concat_ws(",", *fields)).write.text(folder)


def read_headerless_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read headerless CSV files, applying the DDL ``schema`` by position.

    Malformed rows raise an error. Values may span lines, so each file is read by a single task.
    """
    # Spark reads "" as null by default. A sentinel that appears in no file ensures that only
    # unquoted empty fields become null.
    null_sentinel = uuid.uuid4().hex
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": null_sentinel,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(folder)
