"""Similarity search and clustering on normalised case curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.operators.clusters import k_means
from epitally.operators.neighbours import find_nearest_neighbours
from epitally.operators.periods import aggregate_monthly_counts, aggregate_weekly_counts
from epitally.operators.vectors import build_case_vectors
from epitally.session import checkpoint_to_shared_root
from epitally.sources.inputs import Inputs, read_input
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

# Curves with fewer positive weeks are too sparse to compare meaningfully.
MIN_POSITIVE_WEEKS = 8

CLUSTER_PROFILES = TableSpec(
    "cluster_profiles", "cluster_no int, yearmo string, case_share double"
)


def approx_similar_curves(
    spark: SparkSession, inputs: Inputs, count: int = 5
) -> DataFrame:
    """Find each series' approximate nearest neighbours by cosine similarity of weekly cases."""
    weekly_df = aggregate_weekly_counts(read_input(spark, inputs, "daily_counts"))
    curves_df, _ = build_case_vectors(weekly_df, "week_start", MIN_POSITIVE_WEEKS)
    unit_vector = F.transform("vector", lambda cases: cases / F.col("length"))
    # Checkpointing also keeps the non-deterministic ids from changing on recomputation.
    vectors_df = checkpoint_to_shared_root(
        curves_df.select(
            *SERIES_KEYS,
            F.monotonically_increasing_id().alias("id"),
            unit_vector.alias("vector")
        )
    )
    series_keys_df = vectors_df.select("id", *SERIES_KEYS)
    neighbour_keys_df = series_keys_df.toDF("other_id", "other_country", "other_area")
    return (
        find_nearest_neighbours(vectors_df, count)
        .join(series_keys_df, "id")
        .join(neighbour_keys_df, "other_id")
        .select(*SERIES_KEYS, "rank_no", "other_country", "other_area", "similarity")
    )


def cluster_curve_shapes(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster series by monthly share of cases and write the centroids to ``cluster_profiles``."""
    monthly_df = aggregate_monthly_counts(read_input(spark, inputs, "daily_counts"))
    curves_df, month_labels = build_case_vectors(monthly_df, "yearmo")
    case_shares = F.transform("vector", lambda cases: cases / F.col("cases"))
    profiles_df = curves_df.select(
        *SERIES_KEYS, F.col("cases").alias("profile_cases"), case_shares.alias("vector")
    )
    clustered_df, centroids = k_means(checkpoint_to_shared_root(profiles_df), clusters)
    centroid_rows = [
        (cluster_no, yearmo, share)
        for cluster_no, centroid in enumerate(centroids)
        for yearmo, share in zip(month_labels, centroid, strict=True)
    ]
    centroids_df = spark.createDataFrame(centroid_rows, CLUSTER_PROFILES.columns)
    Warehouse(spark, work_dir).save(CLUSTER_PROFILES, centroids_df)
    return clustered_df.drop("vector")
