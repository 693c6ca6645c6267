"""Tests for SimHash fingerprints, the Hamming index and benchmark contamination detection."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from epitally.llm.decontamination import drop_contaminated, find_contamination
from epitally.llm.simhash import HammingIndex, compute_window_fingerprints
from epitally.operators import joins
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
    words,
)

BITS = np.arange(64, dtype=np.uint64)


def make_benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def test_window_fingerprints_match_weighted_bit_majority():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 900, np.uint64)
    weights = rng.integers(1, 16, 900)
    starts = rng.integers(0, 600, 200)
    ends = starts + rng.integers(1, 257, 200)
    votes = ((hashes[:, None] >> BITS & 1).astype(int) * 2 - 1) * weights[:, None]
    expected = [
        (1 << BITS)[votes[start:end].sum(axis=0) > 0].sum()
        for start, end in zip(starts, ends)
    ]
    assert (
        compute_window_fingerprints(hashes, weights, starts, ends).tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_hamming_index_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 100, np.uint64)
    flip_masks = [
        (1 << rng.choice(BITS, i % 13, replace=False)).sum() for i in range(5000)
    ]
    queries = np.resize(fingerprints, 5000) ^ np.array(flip_masks, np.uint64)
    index = HammingIndex.build(fingerprints, radius)
    matches = {pair for batch in index.search(queries) for pair in zip(*batch)}
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


def test_finds_exact_copies_across_lengths_offsets_and_shards(spark):
    items = {size: random_text(size, size) for size in [*range(5, 70), 130, 399]}
    cases = [(size, offset) for size in items for offset in range(14)]
    texts = [
        f"{random_text(0, offset)} {items[size]} {random_text(1, offset % 3)}"
        for size, offset in cases
    ]
    docs = make_documents(spark, enumerate(texts))
    rows = find_contamination(
        docs, make_benchmark(spark, items.items()), shard_words=1500
    ).collect()
    assert [row.leaks for row in sorted(rows)] == [
        [(size, 1.0, offset)] for size, offset in cases
    ]


def brute_force_best_window(item_words, doc_words):
    """Return the best window's similarity and start offset, assuming equal word weights."""
    item_shingles = {tuple(item_words[i : i + 5]) for i in range(len(item_words) - 4)}
    doc_shingles = [tuple(doc_words[i : i + 5]) for i in range(len(doc_words) - 4)]
    span = len(item_words) - 4 + 2 * (len(item_words) // 8)
    starts = [i for i, shingle in enumerate(doc_shingles) if shingle in item_shingles]
    windows = [
        (len(item_shingles & set(doc_shingles[i : i + span])) / len(item_shingles), i)
        for i in starts
    ]
    return max(windows, key=lambda window: window[0], default=(0, 0))


@pytest.mark.parametrize("shard_words", [50_000, 500])
def test_finds_all_edited_copies_meeting_similarity_threshold(spark, shard_words):
    items = {size: words(size, size) for size in range(20, 64, 2)}
    texts, expected = [], []
    for size, item in items.items():
        for i in range(size):
            head, tail = item[:i], item[i:]
            variants = [
                head,
                head + ["changed"] + tail[1:],
                head + tail[2:],
                head + item[i // 2 :],
            ]
            for variant in [
                *variants,
                head + words(-1, 3) + tail,
                head + words(-1, size // 4) + tail,
            ]:
                doc_words = words(0, i % 11) + variant + words(1, i % 7)
                similarity, offset = brute_force_best_window(item, doc_words)
                texts.append(" ".join(doc_words))
                expected.append(
                    [(size, similarity, offset)] if similarity >= 0.8 else []
                )
    benchmark = make_benchmark(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )
    result = find_contamination(
        make_documents(spark, enumerate(texts)), benchmark, shard_words=shard_words
    )
    assert [row.leaks for row in sorted(result.collect())] == expected


def test_sharded_benchmark_needs_at_most_two_scans_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    items = [
        *((i, random_text(i, 30)) for i in range(8)),
        (None, random_text(8, 900)),
        (9, None),
    ]
    cases = [
        (1, None, []),
        (2, random_text(20, 40), []),
        (2, f"{random_text(7, 30)} {random_text(0, 30)}", [(0, 1.0, 30), (7, 1.0, 0)]),
        (None, f"x {random_text(8, 900)}", [(None, 1.0, 1)]),
        (None, f"x {random_text(8, 900)}", [(None, 1.0, 1)]),
    ]
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(lambda text: read_count.add(1) or text).asNondeterministic()
    rows = [(i, *case[:2]) for i, case in enumerate(cases)]
    docs = spark.createDataFrame(rows, "at int, doc_id long, text string").coalesce(1)
    docs = docs.withColumn("text", count_reads("text"))
    result = find_contamination(
        docs, make_benchmark(spark, items), shard_words=100
    ).collect()
    assert [row[1:] for row in sorted(result)] == cases
    assert read_count.value <= 2 * len(cases)


def test_handles_edited_copies_and_edge_case_rows(spark):
    item, long_item = words(1, 60), words(2, 1000)
    items = [(1, " ".join(item)), (1, " ".join(item)), (2, " ".join(long_item))]
    items += [(3, None), (4, "too few"), (None, "Ünï a b c d")]
    cases = [
        (1, None, []),
        (2, "", []),
        (3, "too few", []),
        (4, ",\n".join(item).upper(), [1]),
        (5, " ".join([*item[:30], "changed", *item[31:]]), [1]),
        (6, " ".join([*item[:30], "inserted", *item[30:]]), [1]),
        (7, " ".join(item[:35]), []),
        (8, " ".join(reversed(item)), []),
        (9, " ".join([*words(3, 80_000), *long_item[:500], *item]), [1, 2]),
        (9, "clean", []),
        (None, "x üNÏ a b c d", [None]),
        (None, "x üNÏ a b c d", [None]),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [case[:2] for case in cases]), "leaks", "item_id"
    )
    items = with_clashing_columns(make_benchmark(spark, items), "doc_id")
    rows = find_contamination(docs, items).collect()
    assert [
        (row.doc_id, row.text, [leak.item_id for leak in row.leaks]) for row in rows
    ] == cases
    assert rows[4].leaks[0].similarity == pytest.approx(51 / 56, abs=0.02)
    assert_extra_columns_preserved(rows)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert [row.doc_id for row in clean_df.collect()] == [1, 2, 3, 7, 8, 9]
