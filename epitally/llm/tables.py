"""Load the corpus tables and the tokenizer vocabulary."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from epitally.llm.bpe import load_vocabulary
from epitally.llm.prefix_tokens import Vocabulary

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet file or folder: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small table across all cores if its few files may each be one row group.

    The shuffle is worthwhile before CPU-heavy work. Larger tables keep their scan partitioning.
    """
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_small = (
        size_bytes <= _ROW_GROUP_BYTES and 2 * len(table.inputFiles()) <= parallelism
    )
    return table.repartition(parallelism) if is_small else table


def load_quality_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labelled document ids with boolean ``good`` and ``toxic`` columns."""
    labels = read_table(spark, folder, "labels")
    examples = labels.select("doc_id", labels.quality == 1, labels.toxic == 1)
    return examples.toDF("doc_id", "good", "toxic")


def load_default_vocabulary(
    spark: SparkSession, folder: str | None = None
) -> Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``folder`` (default: local ``TOKENIZER_DIR``)."""
    folder = folder or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    return load_vocabulary(spark, f"{folder}/byte_bpe_50k.tiktoken")
