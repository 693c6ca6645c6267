"""Helpers for building synthetic test documents."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, and names that need quoting.
CLASHING_NAMES = (
    "place text_key key owner leader label start count kind value source first last run "
    "block tile set_id input_0 a.b"
).split() + ["with space"]


def words(seed: float, count: int) -> list[str]:
    """Generate random lowercase words. Different seeds almost never produce the same word."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(words(seed, count))


def make_documents(spark: SparkSession, rows, num_partitions: int = 2) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add a column with the literal "extra" for each of ``CLASHING_NAMES`` and ``output_columns``."""
    names = dict.fromkeys([*CLASHING_NAMES, *output_columns])
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def assert_extra_columns_preserved(rows, *output_columns: str) -> None:
    """Assert that every collected row retains its clashing columns, ignoring ``output_columns``."""
    passthrough_columns = [
        name for name in CLASHING_NAMES if name not in output_columns
    ]
    assert rows and all(
        row[name] == "extra" for row in rows for name in passthrough_columns
    )
