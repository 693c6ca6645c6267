"""Tests for line deduplication against a brute-force reference and hand-written cases."""

import random

import pytest
from pyspark.sql import functions as F

from epitally.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)


def brute_force(texts, width):
    seen, deduplicated = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines) - width + 1):
            if tuple(lines[start : start + width]) in seen:
                removed_indices.update(range(start, start + width))
            seen.add(tuple(lines[start : start + width]))
        deduplicated.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return deduplicated


@pytest.mark.parametrize("width, kinds", [(1, 3000), (3, 20), (6, 4)])
def test_line_deduplication_matches_brute_force(spark, width, kinds):
    rng = random.Random(width)
    sizes = [*(rng.randint(1, 30) for _ in range(150)), 20_000]
    texts = [
        "\n".join(f"line {rng.randrange(kinds)}" for _ in range(size)) for size in sizes
    ]
    result = remove_repeated_lines(make_documents(spark, enumerate(texts)), width)
    assert [row.text for row in sorted(result.collect())] == brute_force(texts, width)


def test_removes_long_duplicate_passages_regardless_of_line_count(spark):
    long_line = random_text(1, 51)
    short_line = random_text(2, 50)
    first_half = random_text(3, 25)
    second_half = random_text(4, 26)
    other_line = random_text(5, 400)
    original = f"title\n{long_line}\n{short_line}\n{first_half}\n{second_half}"
    cases = [
        (original, original, []),
        (long_line, "", [(0, 1)]),
        (f"a\n {long_line}\r\nb", "a\nb", [(1, 2)]),
        (f"{first_half}\n\n{second_half}", "", [(0, 3)]),
        (f"title\n{long_line}\nc", "c", [(0, 2)]),
        (f"{short_line}\nd\n{first_half}", f"{short_line}\nd\n{first_half}", []),
        (f"{other_line}\n{other_line}", other_line, [(1, 2)]),
        (f"{original}\ne", "e", [(0, 5)]),
    ]
    docs = make_documents(spark, enumerate(case[0] for case in cases))
    rows = sorted(remove_repeated_lines(docs).collect())
    assert [(row.text, row.removed_runs) for row in rows] == [
        case[1:] for case in cases
    ]
    assert sorted(row.doc_id for row in drop_repeated_lines(docs).collect()) == [
        0,
        2,
        4,
        5,
        6,
        7,
    ]


def test_edge_case_rows(spark):
    cases = [
        (1, "a\nb\nc", "a\nb\nc", []),
        (1, "a\nb\nc", "a\nb\nc", []),
        (2, "é\n\n a\r\n\nb\nc \n\ny\n", "é\n\n\ny\n", [(2, 6)]),
        (3, None, None, []),
        (4, "", "", []),
        (5, "\n\n\n\n\n", "\n\n\n\n\n", []),
        (6, "a\nb\nx\nb\nc", "a\nb\nx\nb\nc", []),
        (7, "z\nz\nz\nz\nz", "z", [(1, 5)]),
        (None, "a\nb\nc", "", [(0, 3)]),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [case[:2] for case in cases]), "removed_runs"
    )
    rows = remove_repeated_lines(docs).orderBy(F.asc_nulls_last("doc_id")).collect()
    assert [(row.text, row.removed_runs) for row in rows] == [
        case[2:] for case in cases
    ]
    assert [row.n_removed_lines for row in rows] == [0, 0, 4, 0, 0, 0, 0, 4, 3]
    assert_extra_columns_preserved(rows)

    deduplicated_df = drop_repeated_lines(docs.withColumn("n_chars", F.lit(99)))
    assert deduplicated_df.columns == [*docs.columns, "n_chars"]
    lengths = [row.n_chars for row in deduplicated_df.orderBy("doc_id").collect()]
    assert lengths == [99, 99, 6, 99, 99, 99, 99, 1]
