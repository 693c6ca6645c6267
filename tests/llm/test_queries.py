"""End-to-end query tests: reference SQL, hand-computed results, empty tables and the pipeline."""

import inspect
import struct
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from epitally.llm import bpe, expected_sql, queries
from epitally.llm.tables import load_default_vocabulary, read_table
from epitally.operators import joins
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    random_text,
    with_clashing_columns,
)

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def write_tables(folder, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_groups, expected_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_lines, expected_sql.REPEATED_LINES_SQL),
    ],
    ids=["near_duplicate_groups", "repeated_lines"],
)
def test_query_matches_brute_force_sql_on_sample_documents(
    spark, sample_dir, query, sql
):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table().sort_by("doc_id")
    assert (
        query(spark, sample_dir).toArrow().sort_by("doc_id").to_pylist()
        == expected.to_pylist()
    )


def test_counts_and_digests(spark, tmp_path):
    # The credential, email address and phone number are synthetic.
    text = f"🙂 token={'ab12' * 6} 1.2.3.4@x.org +49 30 1234567"
    rows = [(1, text), (2, None), (3, "z" * 150), (4, "hello world")]
    data_dir = write_tables(tmp_path, documents=rows)
    empty_digest = digest("")

    secret_spans = "assign:2:32,hex:8:32"
    pii_spans = "email:33:46,ip:33:40,phone:47:61"
    assert sorted(queries.secret_spans(spark, data_dir).collect())[:2] == [
        (1, 1, 0, 1, digest(secret_spans), secret_spans),
        (2, 0, 0, 0, empty_digest, ""),
    ]
    assert sorted(queries.personal_data_spans(spark, data_dir).collect())[:2] == [
        (1, 1, 1, 0, 1, digest(pii_spans), pii_spans),
        (2, 0, 0, 0, 0, empty_digest, ""),
    ]
    assert sorted(queries.repeated_substrings(spark, data_dir).collect())[1:3] == [
        (2, 0, 0, 0, empty_digest),
        (3, 150, 149, 1, digest("z")),
    ]
    assert sorted(queries.token_round_trip(spark, data_dir).collect())[1::2] == [
        (2, 0, empty_digest, empty_digest),
        (4, 2, digest(struct.pack("<2I", 31373, 995)), digest("hello world")),
    ]


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    jobs = [corpus_pipeline.run, *QUERIES]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda job: job(spark, data_dir).collect(), jobs))
            == [[]] * 11
        )


def test_pipeline_applies_every_stage_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    clean = {
        doc_id: f"{random_text(doc_id, 50)} of the {random_text(-doc_id, 50)}"
        for doc_id in range(1, 61)
    }
    low_quality = {
        doc_id: " ### ".join(random_text(doc_id, 60).split())
        for doc_id in range(61, 81)
    }
    footer = "\n".join(random_text(100 + i, 4) for i in range(3))
    benchmark_text = random_text(200, 30)
    texts = (
        clean | low_quality | {81: clean[1], 82: clean[2] + " more", 83: None, 84: ""}
    )
    texts |= {doc_id: f"{clean[doc_id]}\n{footer}" for doc_id in (3, 4)} | {
        5: f"{clean[5]} {benchmark_text}"
    }
    rows = [
        (doc_id, text, None, text and len(text) or 0) for doc_id, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[*rows, rows[5], (None, clean[7], "en", None)],
        labels=[(doc_id, int(doc_id in clean), 0) for doc_id in range(1, 81, 2)],
        benchmark=[(1, benchmark_text)],
    )
    result = bpe.decode(
        corpus_pipeline.run(spark, data_dir), load_default_vocabulary(spark)
    )
    expected = {
        doc_id: text for doc_id, text in (clean | {3: texts[3]}).items() if doc_id != 5
    }
    assert sorted(result.select("doc_id", "decoded", "n_chars").collect()) == [
        (doc_id, text.encode(), len(text)) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_classifier", [3, 3, 4, 5, None]),
        ("line_dedup", [1, 2, 3, 3, 5, None]),
        ("jaccard_join", [1, 2, 3, 5, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("byte_level_bpe", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, name, kept
):
    benchmark_text = random_text(1, 20)
    lines = "one\ntwo\nthree"
    rows = [(1, None), (2, ""), (3, lines), (3, lines), (4, lines), (None, "no id")]
    rows.append((5, f"{random_text(2, 100_000)} {benchmark_text}"))
    data_dir = write_tables(
        tmp_path, documents=rows, labels=[()], benchmark=[(None, benchmark_text), ()]
    )
    docs = with_clashing_columns(
        read_table(spark, data_dir, "documents"), "keep", "leaks", "ids"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert name == "byte_level_bpe" or result.dtypes == docs.dtypes
    result_rows = result.collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(kept)
    assert_extra_columns_preserved(result_rows)
