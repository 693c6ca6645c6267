"""Tests for language identification: codewords, held-out accuracy and edge cases."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from epitally.llm import queries
from epitally.llm.language import codewords, fit_language_model, identify_languages
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    with_clashing_columns,
)


def make_synthetic_text(language: int, seed: int, num_words: int = 60) -> str:
    """Generate text in a synthetic language defined by 30 random syllables."""
    language_rng = random.Random(language)
    text_rng = random.Random(f"{language} {seed}")
    syllables = [
        language_rng.choice("bdfgklmnprstvz") + language_rng.choice("aeiouyäé")
        for _ in range(30)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


def make_labelled_texts(spark, num_languages: int):
    rows = [
        (f"l{i:02}", make_synthetic_text(i, seed))
        for i in range(num_languages)
        for seed in range(20)
    ]
    rows += [(None, "no label"), ("l00", None), ("only_empty", "")]
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_texts(spark, 12))


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 16, 17, 100])
def test_codewords_differ_in_at_least_half_their_bits(count):
    codebook = codewords(count)
    assert (
        min((a != b).sum() for a, b in itertools.combinations(codebook, 2))
        >= codebook.shape[1] / 2
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = (
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    accuracy = F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
    assert held_out.agg(accuracy).first()[0] >= 0.98


def test_bit_errors_are_corrected(spark, model):
    weights = model.weights.copy()
    weights[:, 0] *= -1
    weights[:, 1] = 0
    docs = make_documents(
        spark,
        [(i, make_synthetic_text(i, seed)) for i in range(12) for seed in (98, 99)],
    )
    for model_variant in (model, model._replace(weights=weights)):
        rows = identify_languages(docs, model_variant).collect()
        assert [row.lang_pred for row in rows] == [f"l{row.doc_id:02}" for row in rows]


def test_edge_case_rows(spark, model):
    text = make_synthetic_text(3, 99)
    texts = [
        None,
        "",
        "12 + 3 🙂",
        "日本語",
        text,
        text,
        make_synthetic_text(5, 99, 60_000),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, t) for t in texts]), "score", "lang"
    )
    rows = identify_languages(docs, model).collect()
    assert_extra_columns_preserved(rows)
    results = [(row.lang_pred, row.score, row.runner_up, row.ambiguous) for row in rows]
    assert results[:3] == [("und", 0.0, None, True)] * 3
    assert rows[3].lang_pred in model.languages and rows[3].ambiguous
    assert results[4] == results[5] and (rows[4].lang_pred, rows[4].ambiguous) == (
        "l03",
        False,
    )
    assert (rows[6].lang_pred, rows[6].score) == ("l05", 1.0)


def test_tie_is_broken_alphabetically_and_flagged_ambiguous(spark):
    docs = spark.createDataFrame(
        [("b", "same text"), ("a", "same text")], ["lang", "text"]
    )
    row = identify_languages(docs, fit_language_model(docs)).first()
    assert (row.lang_pred, row.score, row.runner_up, row.ambiguous) == (
        "a",
        0.5,
        "b",
        True,
    )


@pytest.mark.parametrize("languages, expected", [(0, ("und", 0.0)), (1, ("l00", 1.0))])
def test_fewer_than_two_languages(spark, languages, expected):
    model = fit_language_model(make_labelled_texts(spark, languages))
    row = identify_languages(make_documents(spark, [(1, "word")]), model).first()
    assert (row.lang_pred, row.score, row.runner_up) == (*expected, None)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(make_labelled_texts(spark, 3), max_languages=2)
