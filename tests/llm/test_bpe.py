"""Tests for byte-level BPE: parity with tiktoken, round trips and incremental edits."""

import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm import bpe
from epitally.llm.prefix_tokens import PrefixEncoder, parse_ranks
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'll   go \n\n there \t",
    "a  b   c 　\u0085 d \x1c\x1f e \x00",
    "Ünï çode 日本語 🙂🙂 ١٢٣ ½ <|endoftext|>",
    "a" * 100_001,
    "=" * 777 + " " * 300 + "ab" * 5000,
    random_text(1, 30_000),
]


def make_tiktoken_encoding(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.load_vocabulary(
        spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    )


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_tiktoken_encoding(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return PrefixEncoder(vocabulary)


def test_edge_case_and_duplicate_rows_match_tiktoken_and_round_trip(
    spark, vocabulary, library
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "same id"),
        (3, "same id"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows), "ids", "n_tokens", "decoded"
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    assert_extra_columns_preserved(result)
    for row in result:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (len(row.ids), (row.text or "").encode())


def test_code_point_splitting_matches_tiktoken(spark, vocabulary, library):
    code_points = [cp for cp in range(0x33500) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[offset::50])
        for offset in range(50)
    ]
    for row in bpe.encode(
        make_documents(spark, enumerate(texts), 4), vocabulary, True
    ).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(
            row.text
        )


def test_alternate_vocabulary_matches_tiktoken(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    vocabulary = bpe.load_vocabulary(spark, path)
    reference = make_tiktoken_encoding(vocabulary)
    for row in bpe.encode(
        make_documents(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary
    ).collect():
        assert row.ids == reference.encode_ordinary(row.text or "")


@settings(max_examples=300, deadline=None)
@given(st.text("abehnrst", min_size=1, max_size=200), st.integers(0, 200))
def test_prefix_table_encodes_every_prefix_and_extends_incrementally(
    encoder, library, word, split_index
):
    piece = word.encode()
    table = encoder.extend(encoder.extend([], piece[:split_index]), piece)
    assert table == encoder.extend([], piece)
    for length in range(len(piece) + 1):
        assert encoder.tokens(table, length) == library.encode_ordinary(word[:length])


@pytest.mark.parametrize("packed", [False, True])
def test_apply_edits_matches_encoding_of_edited_text(
    spark, vocabulary, library, packed
):
    rng = random.Random(0)
    parts = ["the", "re", "'", "s", " ", " ", "\n", "é", "12", "!", " "]
    rows = [
        ("it", None, None, "'s", "it's"),
        (None, None, None, "new", "new"),
        ("one two", 3, None, "s", "ones two"),
        ("one two", -4, 99, None, ""),
    ]
    for _ in range(400):
        sizes = rng.choices(range(8), k=4)
        head, old, new, tail = ("".join(rng.choices(parts, k=size)) for size in sizes)
        start = len(head.encode())
        end = len((head + old).encode())
        rows.append((head + old + tail, start, end, new, head + new + tail))
    schema = (
        "text string, edit_start int, edit_end int, replacement string, edited string"
    )
    encoded = bpe.encode(
        spark.createDataFrame(rows, schema).coalesce(1), vocabulary, packed
    )
    for row in bpe.apply_edits(encoded, vocabulary).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        assert (ids, row.n_tokens) == (library.encode_ordinary(row.edited), len(ids))


def test_decode_ignores_null_ids(spark, vocabulary, library):
    (hello_id,) = library.encode_ordinary("hello")
    encoded = spark.createDataFrame(
        [(None,), ([],), ([None, hello_id],)], "ids array<int>"
    )
    decoded = bpe.decode(encoded.coalesce(1), vocabulary).collect()
    assert [row.decoded for row in decoded] == [b"", b"", b"hello"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        parse_ranks(b"YQ== 0\n")
