"""Approximate nearest neighbour search by cosine similarity, with measured recall.

Vectors that rank a set of random pivots similarly are close to each other (a permutation prefix
index). Vectors are therefore range-partitioned by that ranking and compared only within blocks of
adjacent rows. Range partitioning balances even large groups of identical vectors, and the number
of comparisons grows linearly rather than quadratically.

Each pass uses several pivot sets. Passes with new pivots and larger blocks are added until the
recall target is met on a sample whose exact neighbours were found by a full scan.
"""

import itertools
import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.session import (
    checkpoint_to_shared_root,
    register_pickle_by_value,
    get_parallelism,
)

log = logging.getLogger(__name__)

_ORDERINGS_PER_PASS = 4
_NUM_PIVOTS = 64
_RANKING_DEPTH = 8
_NUM_RANKINGS = _NUM_PIVOTS**_RANKING_DEPTH
_RECALL_SAMPLE_SIZE = 512
# The cap on the block size, which doubles each pass, and the number of rows compared at a time.
_WIDEST_BLOCK, _ROWS_AT_ONCE = 8192, 1024
_MATCH_SCHEMA = "id bigint, other_id bigint, similarity double"


def find_nearest_neighbours(
    vectors_df: DataFrame,
    k: int,
    tolerance: float = 0.01,
    min_recall: float = 0.96,
    block_size: int = 1024,
) -> DataFrame:
    """Find ``k`` neighbours per vector (all, if fewer) as ``id, other_id, similarity, rank_no``.

    ``vectors_df`` has a unique ``id`` and a unit-length ``vector``; it is read several times and
    should be checkpointed. A match counts towards recall if its similarity is at most ``tolerance``
    below the exact ``k``-th best. The search continues until sample recall reaches ``min_recall``.
    """
    if min_recall > 1 or tolerance <= 0:
        raise ValueError(
            "The hit rate can be 1 at most, and the tolerance must be positive."
        )
    register_pickle_by_value()
    num_vectors = vectors_df.count()
    top_k_df = _rank_top_matches(
        vectors_df.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0), k
    )
    if num_vectors < 2:
        return top_k_df
    thresholds_df = checkpoint_to_shared_root(
        _compute_exact_kth_similarity(vectors_df, k)
    )
    for pass_no in itertools.count(1):
        candidates_df = _search_blocks(
            vectors_df, num_vectors, k, block_size, seed=pass_no
        )
        top_k_df = checkpoint_to_shared_root(
            _rank_top_matches(candidates_df.unionByName(top_k_df.drop("rank_no")), k)
        )
        # The recall sample has a fixed size, so it is safe to broadcast.
        is_hit = (F.col("similarity") >= F.col("floor") - tolerance).cast("int")
        evaluation_df = top_k_df.join(F.broadcast(thresholds_df), "id", "left")
        num_matches, recall = evaluation_df.agg(F.count("*"), F.avg(is_hit)).first()
        log.info("Neighbour search, pass %d: hit rate %s", pass_no, recall)
        if (
            num_matches == num_vectors * min(k, num_vectors - 1)
            and recall >= min_recall
        ):
            return top_k_df
        block_size = max(block_size, min(2 * block_size, _WIDEST_BLOCK))


def _rank_top_matches(matches_df: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches and keep the top ``k`` per vector, ranked by similarity."""
    similarity_window = Window.partitionBy("id").orderBy(
        F.desc("similarity"), "other_id"
    )
    return (
        matches_df.groupBy("id", "other_id")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("rank_no", F.row_number().over(similarity_window))
        .where(F.col("rank_no") <= k)
    )


def _compute_exact_kth_similarity(vectors_df: DataFrame, k: int) -> DataFrame:
    """Compute the exact ``k``-th best similarity for a sample of vectors by brute force."""
    sample = _sample_vectors(vectors_df, _RECALL_SAMPLE_SIZE, seed=0)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_best_matches(*sample, *_unpack_batch(batch), k)

    exact_df = _rank_top_matches(
        vectors_df.select("id", "vector").mapInArrow(scan_batches, _MATCH_SCHEMA), k
    )
    return exact_df.groupBy("id").agg(F.min("similarity").alias("floor"))


def _search_blocks(
    vectors_df: DataFrame, num_vectors: int, k: int, block_size: int, seed: int
) -> DataFrame:
    """Find each vector's top ``k`` matches within its block, for every ordering in this pass."""
    _, sampled_pivots = _sample_vectors(
        vectors_df, _NUM_PIVOTS * _ORDERINGS_PER_PASS, seed
    )
    pivot_sets = np.array_split(
        sampled_pivots, min(_ORDERINGS_PER_PASS, len(sampled_pivots))
    )

    @F.arrow_udf("array<bigint>")
    def compute_sort_keys(column: pa.Array) -> pa.Array:
        """Encode the ordering index and nearest pivots as one integer sort key per ordering."""
        matrix, sort_keys = _as_matrix(column), []
        for ordering, pivots in enumerate(pivot_sets):
            nearest = np.argsort(-matrix @ pivots.T, axis=1)[:, :_RANKING_DEPTH]
            weights = _NUM_PIVOTS ** np.arange(nearest.shape[1])[::-1]
            sort_keys.append(ordering * _NUM_RANKINGS + nearest @ weights)
        return pa.array(np.column_stack(sort_keys).tolist())

    def compare_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix = _unpack_batch(batch)
            orderings = batch["position"].to_numpy() // _NUM_RANKINGS
            for ordering in np.unique(orderings):
                indices = np.flatnonzero(orderings == ordering)
                for block in np.array_split(
                    indices, math.ceil(len(indices) / block_size)
                ):
                    candidates = ids[block], matrix[block]
                    for chunk in np.array_split(
                        block, math.ceil(len(block) / _ROWS_AT_ONCE)
                    ):
                        yield _find_best_matches(
                            ids[chunk], matrix[chunk], *candidates, k
                        )

    num_blocks = max(1, num_vectors * len(pivot_sets) // block_size)
    return (
        vectors_df.select(
            "id", "vector", F.explode(compute_sort_keys("vector")).alias("position")
        )
        .repartitionByRange(
            min(num_blocks, get_parallelism(vectors_df.sparkSession)), "position", "id"
        )
        .sortWithinPartitions("position", "id")
        .mapInArrow(compare_within_blocks, _MATCH_SCHEMA)
    )


def _sample_vectors(
    vectors_df: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    sample_df = (
        vectors_df.select("id", "vector")
        .orderBy(F.xxhash64("id", F.lit(seed)))
        .limit(size)
    )
    return _unpack_batch(sample_df.toArrow().combine_chunks().to_batches()[0])


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["id"].to_numpy(), _as_matrix(batch["vector"])


def _as_matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _find_best_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Find the ``k`` most similar ``candidates`` for each query vector, excluding self-matches."""
    similarity = np.minimum(queries @ candidates.T, 1.0)
    similarity[query_ids[:, None] == candidate_ids] = -np.inf
    k = min(k, len(candidates))
    row_indices = np.repeat(np.arange(len(query_ids)), k)
    col_indices = np.argpartition(similarity, -k, axis=1)[:, -k:].ravel()
    matches = {
        "id": query_ids[row_indices],
        "other_id": candidate_ids[col_indices],
        "similarity": similarity[row_indices, col_indices],
    }
    return pa.record_batch(matches).filter(matches["id"] != matches["other_id"])
