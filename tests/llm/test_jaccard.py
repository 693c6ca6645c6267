"""Test the Jaccard join, routing keys, signature tree and connected components against brute force."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm.components import find_connected_components
from epitally.llm.frames import scratch_tables
from epitally.llm.jaccard import drop_near_duplicates, find_similarity_groups
from epitally.llm.shingles import FREQUENCY_BUCKETS, SimilarityConfig
from epitally.llm.signature_tree import cluster_similar_sets
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
    words,
)


def shingle_set(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - size + 1, bool(tokens)))
    return {tuple(tokens[start : start + size]) for start in starts}


def brute_force_edges(texts, similarity):
    sets = [shingle_set(text, similarity.words) for text in texts]
    return [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def brute_force_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for i, j in edges:
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicates(seed, count):
    """Generate texts by repeated small edits, so many pairs are near any similarity threshold."""
    rng = random.Random(seed)
    texts = [words(size, size) for size in (2, 9, 30, 64, 120)]
    while len(texts) < count:
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            offset = rng.choice([0, len(variant), rng.randint(0, len(variant))])
            variant[offset : offset + rng.randint(0, 3)] = words(
                rng.random(), rng.randint(1, 3)
            )
        texts.append(variant)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("similarity", [(4, 85), (5, 80), (1, 30), (2, 100)])
def test_similar_sets_share_routing_key_and_clusters_match_brute_force(similarity):
    similarity, texts = SimilarityConfig(*similarity), make_near_duplicates(1, 400)
    edges = brute_force_edges(texts, similarity)
    sets = similarity.sets(pa.array(texts))
    frequencies = np.random.default_rng(0).integers(0, 3, FREQUENCY_BUCKETS)
    keys = [
        set(row.tolist()) for row in similarity.routing_keys(sets, frequencies).rows()
    ]
    assert edges and all(keys[i] & keys[j] for i, j in edges)
    labels = cluster_similar_sets(sets, similarity.percent, np.arange(len(texts)))
    assert labels.tolist() == brute_force_components(len(texts), edges)


def test_slicing_blocks_preserves_similarity_groups(spark):
    similarity = SimilarityConfig(4, 85)
    texts = make_near_duplicates(2, 300)
    result = find_similarity_groups(
        make_documents(spark, enumerate(texts)), similarity, slice_bytes=5000
    )
    components = brute_force_components(
        len(texts), brute_force_edges(texts, similarity)
    )
    sizes = [len(shingle_set(text, 4)) for text in texts]
    assert sorted(map(tuple, result.collect())) == list(
        zip(itertools.count(), sizes, components)
    )


def test_similarity_groups_handle_edge_case_rows(spark):
    base_words = words(1, 23)
    long_text = random_text(2, 60_000)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n\t", 0, 3),
        (4, "Two  Words", 1, 4),
        (5, "two\x0bwords\r\n", 1, 4),
        (5, "two\x0bwords\r\n", 1, 4),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (7, " ".join(base_words), 20, 7),
        (8, " ".join(base_words[:20]), 17, 7),
        (9, " ".join(base_words[4:]), 16, 9),
        (None, long_text, 59_997, 10),
        (10, long_text + " more", 59_998, 10),
        (None, "alone", 1, None),
        (11, "la " * 50, 1, 11),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [case[:2] for case in cases]), "n_shingles"
    )
    result = find_similarity_groups(docs, SimilarityConfig(4, 85)).collect()
    assert Counter(map(tuple, result)) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(1, 100)
    rows = [
        (3, text),
        (2, text + " end"),
        (2, text + " end"),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (6, random_text(2, 100))]), "stays", "own"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    result = deduplicated_df.collect()
    assert sorted(row.doc_id for row in result) == [2, 4, 5, 6]
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("at_once", [3, 1000])
def test_connected_components_of_shuffled_chain_match_brute_force(spark, at_once):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(nodes[:50], nodes[1:51]),
        (nodes[55], nodes[56]),
        (nodes[57], nodes[57]),
    ]
    with scratch_tables(spark) as materialize:
        roots = dict(
            find_connected_components(
                materialize(spark.createDataFrame(edges)), materialize, at_once
            ).collect()
        )
    assert [roots.get(node, node) for node in range(60)] == brute_force_components(
        60, edges
    )
