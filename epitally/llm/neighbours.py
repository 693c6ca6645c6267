"""Approximate maximum inner product search using collision counting on bounded-size tiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.llm.collision_index import PROJECTIONS, CollisionIndex
from epitally.llm.frames import repartition_and_sort, map_batches, iter_sorted_groups
from epitally.session import checkpoint_to_shared_root


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = PROJECTIONS,
    shard_rows: int = 8192,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision. Ranks start at 1, with ties broken by the smaller id. A query never matches its own
    id, and matches all other vectors if there are fewer than ``k``. Every vector is indexed: a task
    searches a shard of about ``shard_rows`` vectors for a block of about ``block_rows`` queries
    and returns ``k`` candidates per query.

    Rows are skipped if the id is null or the vector is null, zero or has a null or non-finite
    element. Duplicate ids keep the lexicographically smallest vector. Only vectors of the same
    dimension are compared. Empty input returns no rows, and other columns are ignored.
    """
    vectors = checkpoint_to_shared_root(_clean_embeddings(vectors))
    queries = checkpoint_to_shared_root(_clean_embeddings(queries))
    num_shards = vectors.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def assign_tiles(
        df: DataFrame, shard: Column, block: Column, is_query: bool
    ) -> DataFrame:
        bucketed = df.select("*", shard.alias("shard"), block.alias("block"))
        tile = (F.col("shard").cast("long") * num_blocks + F.col("block")).alias("tile")
        return bucketed.select(
            tile, "vec_id", "embedding", F.lit(is_query).alias("is_query")
        )

    def search_tiles(batches):
        for tile in iter_sorted_groups(batches, "tile"):
            dimensions = tile["embedding"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                yield from _search_tile(
                    tile.filter(dimensions == dimension), k, projections
                )

    tiles = assign_tiles(
        vectors, hash_to_bucket(num_shards), explode_buckets(num_blocks), False
    ).union(
        assign_tiles(
            queries, explode_buckets(num_shards), hash_to_bucket(num_blocks), True
        )
    )
    schema = "query_id long, vec_id long, score double"
    candidates = map_batches(repartition_and_sort(tiles, "tile"), schema, search_tiles)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _clean_embeddings(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists(vector, lambda x: x != 0)
    valid_rows = df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(vector).alias("embedding"))


def _search_tile(tile: pa.RecordBatch, k: int, projections: int):
    is_query = np.asarray(tile["is_query"])
    ids = tile["vec_id"].to_numpy()
    if is_query.all() or not is_query.any():
        return
    matrix = np.asarray(tile["embedding"].flatten(), np.float64).reshape(len(tile), -1)
    index = CollisionIndex(matrix[~is_query], projections)
    indexed_ids = ids[~is_query]
    results = []
    for query_id, query in zip(ids[is_query], matrix[is_query]):
        # Request one extra result in case the query matches itself.
        row_indices, scores = index.search(query, k + 1)
        candidate_ids = indexed_ids[row_indices]
        top_indices = np.lexsort((candidate_ids, -scores))[: k + 1]
        top_indices = top_indices[candidate_ids[top_indices] != query_id][:k]
        results.append(
            (
                np.full(len(top_indices), query_id),
                candidate_ids[top_indices],
                scores[top_indices],
            )
        )
    yield [np.concatenate(column) for column in zip(*results)]
