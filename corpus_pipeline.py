"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input schema, including extra columns.
Empty input produces empty output, and texts are never truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epitally.llm import bpe, decontamination, jaccard, line_dedup, quality
from epitally.llm.stages import run_once, run_with_checkpoints
from epitally.llm.tables import (
    load_default_vocabulary,
    load_quality_examples,
    read_table,
    repartition_if_small,
)
from epitally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble the high-quality, non-toxic labelled examples.

    Null and blank texts are dropped. Duplicate rows get the same result, and null ids are allowed.
    """
    return quality.drop_low_quality(docs, load_quality_examples(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of three lines or over 50 words, and drop documents that become blank.

    Null and empty texts are kept, and ``n_chars`` is updated when a text changes. Duplicate rows
    count as one document and get the same edits. Null ids sort last.
    """
    return line_dedup.drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents match at 80% Jaccard similarity of five-word shingles. Null texts and texts without
    words never match and are kept. Duplicate rows are reduced to one, and null ids sort last.
    """
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept.

    Matching uses only the text, so ids may be null and duplicate rows get the same result.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``ids``; null and empty texts produce no tokens.

    All rows are kept, including duplicates and rows with null ids.
    """
    return bpe.encode(repartition_if_small(docs), load_default_vocabulary(spark)).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet.

    With ``work_dir``, each stage is checkpointed there and an interrupted run resumes after the
    last completed stage. Otherwise, only the final output is kept, in the shared directory.
    """
    if work_dir:
        return run_with_checkpoints(spark, STAGES, sf_dir, work_dir)
    return run_once(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Convert a directory's documents to token ids, or resume an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="has documents, labels and benchmark"
    )
    parser.add_argument(
        "--work-dir", required=True, help="shared folder for the stages' results"
    )
    args = parser.parse_args(argv)
    encoded_df = run(build_session(), args.data_dir, args.work_dir)
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
