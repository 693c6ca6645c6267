"""K-means clustering with checks for empty clusters and assignment convergence."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]

_MAX_REASSIGNED_FRACTION = 0.005
_MAX_ITERATIONS = 100


def k_means(points_df: DataFrame, k: int, seed: int = 1) -> tuple[DataFrame, Centroids]:
    """Add ``cluster_no`` and the ``distance`` from ``vector`` to its cluster's centroid.

    Also returns the centroids: ``k`` of them, unless there are fewer distinct vectors.
    ``points_df`` is read several times and should be checkpointed.

    MLlib fits the model, but can leave clusters empty and tests convergence by centroid movement.
    Its result is therefore validated and, in rare cases, refined with further iterations.
    """
    if points_df.isEmpty():
        null_cols = {
            "cluster_no": F.lit(None).cast("int"),
            "distance": F.lit(None).cast("double"),
        }
        return points_df.withColumns(null_cols), []
    features_df = points_df.select(array_to_vector(F.col("vector")).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS).fit(features_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    for _ in range(_MAX_ITERATIONS):
        centroids = _add_farthest_centroids(points_df, centroids, k)
        assigned_df = points_df.withColumn("cluster_no", _nearest_centroid(centroids))
        means = _compute_centroids(assigned_df)
        if (
            len(means) == len(centroids)
            and _compute_reassigned_fraction(assigned_df, means)
            <= _MAX_REASSIGNED_FRACTION
        ):
            distance = F.sqrt(_squared_distances(means)[F.col("cluster_no")])
            return assigned_df.withColumn("distance", distance), means
        centroids = means
    raise RuntimeError(
        f"The clusters still change after {_MAX_ITERATIONS} further iterations."
    )


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("vector", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(F.lit(centroids), squared_distance_to)


def _nearest_centroid(centroids: Centroids) -> Column:
    indexed_distances = F.transform(
        _squared_distances(centroids),
        lambda squared_distance, i: F.struct(squared_distance, i.alias("no")),
    )
    return F.array_min(indexed_distances).no


def _add_farthest_centroids(
    points_df: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Add centroids by farthest-first traversal until there are ``k`` or no new points remain."""
    while len(centroids) < k:
        min_squared_distance = F.array_min(_squared_distances(centroids))
        farthest = (
            points_df.where(min_squared_distance > 0)
            .orderBy(min_squared_distance.desc(), "vector")
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, farthest.vector]
    return centroids


def _compute_centroids(assigned_df: DataFrame) -> Centroids:
    means_df = assigned_df.groupBy("cluster_no").agg(
        Summarizer.mean(array_to_vector(F.col("vector")))
    )
    return [mean.toArray().tolist() for _, mean in sorted(means_df.collect())]


def _compute_reassigned_fraction(assigned_df: DataFrame, centroids: Centroids) -> float:
    return assigned_df.agg(
        F.avg((_nearest_centroid(centroids) != F.col("cluster_no")).cast("int"))
    ).first()[0]
