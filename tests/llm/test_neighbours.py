"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from epitally.llm.collision_index import CollisionIndex
from epitally.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    "length, spread", [(2, 0), (8, 1), (64, 0), (64, 1), (300, 0.2)]
)
def test_index_has_high_recall_and_prunes_most_vectors(length, spread):
    rng = np.random.default_rng(length)
    vectors = rng.standard_normal((6000, length)) * rng.lognormal(0, spread, (6000, 1))
    index = CollisionIndex(vectors)
    queries = rng.standard_normal((30, length))
    candidates = [index.search(query, 20)[0] for query in queries]
    exact_top_k = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean(
            [np.isin(expected, rows) for expected, rows in zip(exact_top_k, candidates)]
        )
        >= 0.95
    )
    if not spread:
        assert np.mean([len(rows) for rows in candidates]) < len(vectors) / 3


def test_sharded_search_with_query_blocks_returns_ranked_exact_scores(spark):
    vectors = np.random.default_rng(0).standard_normal((3000, 32))
    embeddings_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id < 60"),
        shard_rows=1100,
        block_rows=40,
    )
    neighbours = np.array(sorted(result.collect())).reshape(60, 20, 4)
    scores = vectors[:60] @ vectors.T - 1e9 * np.eye(60, 3000)
    ids = neighbours[:, :, 2].astype(int)
    assert (neighbours[:, :, 1] == np.arange(1, 21)).all() and (
        np.diff(neighbours[:, :, 3]) <= 0
    ).all()
    assert neighbours[:, :, 3] == pytest.approx(
        np.take_along_axis(scores, ids, 1), rel=1e-12
    )
    assert np.mean(list(map(np.isin, np.argsort(-scores)[:, :20], ids))) >= 0.95


def test_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (2, [9.0, 0.0]),
        (3, [5.0]),
    ]
    rows += [(None, [7.0, 0.0]), *enumerate(invalid_vectors, 4)]
    rows += [(vec_id, [1.0, 2.0, 3.0]) for vec_id in range(100, 400)]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "shard", "rank", "score"
    )
    result = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id < 100 or vec_id = 101"), k=3
    )
    assert sorted(result.collect()) == [
        (1, 1, 2, -1.0),
        (2, 1, 1, -1.0),
        (101, 1, 100, 14.0),
        (101, 2, 102, 14.0),
        (101, 3, 103, 14.0),
    ]
