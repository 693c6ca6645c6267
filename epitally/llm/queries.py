"""Queries that run each operator on its full table and return compact results for comparing runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    line_dedup,
    neighbours,
    personal_data,
    quality,
    secret_scan,
    substring_dedup,
)
from epitally.llm.shingles import SimilarityConfig
from epitally.llm.tables import (
    load_default_vocabulary,
    load_quality_examples,
    read_table,
    repartition_if_small,
)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize secrets per document: rule match counts and digest, plus all spans."""
    scanned = secret_scan.scan_secrets(read_table(spark, sf_dir, "documents"))
    return scanned.select("doc_id", *_summarize_spans(list(secret_scan.BASE_RULES)))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the ids from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language.fit_language_model(docs.where(~is_held_out))
    return language.identify_languages(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% Jaccard similarity on 4-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return jaccard.find_similarity_groups(docs, SimilarityConfig(words=4, percent=85))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the matched benchmark items and maximum similarity for each contaminated document."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    with_leaks = decontamination.find_contamination(docs, benchmark)
    return with_leaks.where(F.size("leaks") > 0).select(
        "doc_id",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_max("leaks.similarity").alias("similarity"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary(spark)
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    encoded = bpe.encode(docs, vocabulary, packed=True)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line deduplication counts and a digest of the remaining text for each document."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        "n_removed_lines",
        F.size("removed_runs").cast("long").alias("n_runs"),
        F.length("text").cast("long").alias("n_chars_kept"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every twentieth vector id."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return each document's counts and output digest."""
    docs = read_table(spark, sf_dir, "documents")
    return substring_dedup.remove_repeated_substrings(docs, min_length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize personal data per document: rule match counts and digest, plus all spans."""
    scanned = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    return scanned.select("doc_id", *_summarize_spans(list(personal_data.BASE_RULES)))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log importance weight and flags, using good examples as the target."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.classify_quality(docs, load_quality_examples(spark, sf_dir))


def _summarize_spans(base_kinds: Sequence[str]) -> list[Column]:
    """Summarize ``findings`` as a count per base kind, a digest of the base spans, and all spans."""

    def filter_by_kind(kinds: Sequence[str]) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return [
        *(
            F.size(filter_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    ]
