"""Tests for substring deduplication and its Burrows-Wheeler transform against brute force."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm.burrows_wheeler import compute_bounded_lcp, sort_rotations
from epitally.llm.segments import DedupPass
from epitally.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)


def brute_force(rows, length):
    """Return the offsets of the bytes to remove from each distinct row."""
    seen, removed_by_row = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed_by_row[doc_id, text] = removed_offsets = set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_offsets.update(range(start, start + length))
            seen.add(data[start : start + length])
    return removed_by_row


def assert_matches_brute_force(result, rows, length):
    expected = brute_force(rows, length)
    assert len(result) == len(rows)
    for row in result:
        data, removed_offsets = (row.text or "").encode(), expected[
            row.doc_id, row.text
        ]
        assert {
            i for span in row.spans for i in range(span.start, span.end)
        } == removed_offsets
        assert len(row.spans) == sum(
            i - 1 not in removed_offsets for i in removed_offsets
        )
        assert (row.n_bytes, row.n_removed) == (len(data), len(removed_offsets))
        assert row.kept == bytes(
            byte for i, byte in enumerate(data) if i not in removed_offsets
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=80),
    st.integers(1, 30),
)
def test_bounded_lcp_matches_brute_force(values, limit):
    data = np.array(values, np.uint8)
    order = sort_rotations(data, limit)
    rotations = [
        (bytes(values) * (limit + 1))[start : start + limit] for start in order
    ]
    assert rotations == sorted(rotations)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])),
    ]
    assert compute_bounded_lcp(data[order - 1], limit).tolist() == expected


def test_injected_duplicates_and_edge_case_rows(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, 20_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "é" * 50,
        "é" * 50,
        "a" * 100,
        "b" * 101,
        "xyz" * 9000,
    ]
    texts += [
        long_text,
        long_text[5:70_000] + "#" + long_text[70_001:],
        passage[:99] + "#",
        "#" + passage[:100],
    ]
    texts += [
        f"{random_text(10 + i, i)} {passage} {random_text(50 + i, 30)}"
        for i in range(20)
    ]
    texts += [
        random_text(3, 30) * 2,
        random_text(4, 30)[:60],
        random_text(4, 30)[60:],
        random_text(4, 30),
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (-1, random_text(5, 40)),
        (-1, random_text(5, 40)),
    ]
    docs = with_clashing_columns(
        make_documents(spark, reversed(rows)), "spans", "kept", "bytes"
    )
    result = remove_repeated_substrings(docs).collect()
    assert_matches_brute_force(result, rows, 100)
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("length, tile_bytes", [(6, 1500), (45, 4000)])
def test_high_frequency_passages_exceeding_tile_size(spark, length, tile_bytes):
    rng = random.Random(length)
    parts = ["a", "b", "ab" * 12, "ü", random_text(1, 7), random_text(2, 3)]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 12))))
        for doc_id in range(400)
    ]
    result = remove_repeated_substrings(
        make_documents(spark, rows), length, tile_bytes
    ).collect()
    assert_matches_brute_force(result, rows, length)


def test_keeps_one_copy_of_passage_across_texts_with_same_id(spark):
    passage = random_text(1, 40)
    docs = make_documents(spark, [(1, f"<{passage}>"), (1, f"[{passage}]")])
    removed_counts = [
        row.n_removed for row in remove_repeated_substrings(docs).collect()
    ]
    assert sorted(removed_counts) == [0, len(passage)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(0, 40)),
        min_size=1,
    )
)
def test_anchor_of_repeated_window_is_emitted_more_than_once(repeat_specs):
    texts = [(pattern * repeats).encode() for pattern, repeats in repeat_specs]
    batch = pa.record_batch({"source": range(len(texts)), "bytes": texts})
    ((keys, _, sources, offsets, sizes),) = DedupPass(0, 50, 1 << 20).find_anchors(
        [batch]
    )
    anchors = defaultdict(list)
    for key, source, offset, size in zip(keys, sources, offsets, sizes):
        for start in range(offset, offset + size):
            anchors[texts[source][start : start + 50]].append(key)
    assert sum(sizes) == sum(max(len(text) - 49, 0) for text in texts)
    assert len(keys) <= 2 * len(texts)
    for key, *other_keys in anchors.values():
        assert not other_keys or (
            set(other_keys) == {key} and np.count_nonzero(keys == key) > 1
        )
