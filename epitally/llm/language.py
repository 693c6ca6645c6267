"""Language identification using error-correcting output codes over hashed byte n-grams.

Each language has a codeword, and one binary classifier predicts each bit. A text is assigned the
language whose codeword has the lowest loss, with each bit weighted by its reliability for that
language (loss-weighted decoding, after Escalera, Pujol and Radeva, 2010).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.counts import count_buckets_by_label
from epitally.llm.frames import split_into_blocks, body, map_batches, with_arrow_columns
from epitally.llm.texts import Ragged, sliding_integer_view, to_utf8_bytes

UNDETERMINED = "und"

_BUCKET_BITS = 16
# Byte mask and odd hash multiplier for each n-gram length (2 and 4 bytes).
_NGRAM_HASH_PARAMS = ((0x0000FFFF, 0x85EBCA6B), (0xFFFFFFFF, 0x9E3779B1))
# Quantize weights to 1/16 within [-8, 8] so float32 sums of this many terms are exact in any order.
_WEIGHT_STEPS = 16
_WEIGHT_LIMIT = 8
_EXACT_TERMS = 1 << 16
# Weight of the all-language background distribution mixed into each language's n-gram distribution.
_SMOOTHING = 0.02
# Pseudocount added to each text's n-gram count so a few hash collisions cannot decide the result.
_PRIOR_NGRAM_COUNT = 256


class LanguageModel(NamedTuple):
    """Fitted language identification model.

    ``codewords`` (+1 or -1) and the decoding weights in ``reliability`` are indexed by language
    and bit. ``weights`` is indexed by bucket and bit.
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray


def codewords(num_languages: int) -> np.ndarray:
    """Build codewords from the rows of a Hadamard matrix, dropping constant and duplicate columns.

    This is the exhaustive code for up to five languages. Any two rows differ in at least half of
    their bits.
    """
    order = max(16, 1 << (num_languages - 1).bit_length())
    rows = sorted(range(order), key=int.bit_count)[:num_languages]
    columns = {
        tuple((row & column).bit_count() % 2 for row in rows) for column in range(order)
    }
    nonconstant_columns = sorted(column for column in columns if any(column))
    return (
        1
        - 2
        * np.array(nonconstant_columns, np.int64)
        .reshape(len(nonconstant_columns), num_languages)
        .T
    )


def fit_language_model(
    docs_df: DataFrame, max_languages: int = 128, calibration_rows: int = 5000
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and a non-empty ``text``.

    The bit classifiers are naive Bayes models trained on n-gram counts from all those rows, with
    languages weighted equally. Their reliability is estimated on a sample of about
    ``calibration_rows`` rows per language. To bound the model size, raises ``ValueError`` if there
    are more than ``max_languages`` languages.
    """
    labelled_df = docs_df.select(
        F.col("lang").cast("string").alias("lang"), body().alias("text")
    )
    labelled_df = labelled_df.where(F.col("lang").isNotNull() & (F.col("text") != ""))
    row_counts = dict(
        labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(row_counts) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages.")
    languages = sorted(row_counts)
    code_matrix = codewords(len(row_counts))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            code_matrix,
            code_matrix,
            np.zeros((1 << _BUCKET_BITS, 0), np.float32),
        )

    label = F.array_position(F.lit(languages), F.col("lang")) - 1
    training_df = labelled_df.select(label.cast("int").alias("label"), "text")
    ngram_counts = count_buckets_by_label(
        training_df,
        lambda texts: _extract_ngram_buckets(texts).values,
        len(languages),
        1 << _BUCKET_BITS,
    )
    weights = _compute_bit_weights(ngram_counts, code_matrix)
    language_row_count = F.lit([row_counts[language] for language in languages])[
        F.col("label")
    ]
    sample_df = training_df.where(
        F.pmod(F.xxhash64("text"), language_row_count) < calibration_rows
    )
    return LanguageModel(
        languages,
        code_matrix,
        _estimate_bit_reliability(sample_df, weights, code_matrix),
        weights,
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, ``runner_up`` and ``ambiguous``.

    The score is the softmax of the negated codeword losses. A text is ambiguous if its top two
    scores differ by less than ``min_score_gap``. Ties go to the first language by name.

    Predictions use the full ``text`` and no other column, so identical texts get identical results.
    Texts that are null or have no letters are labelled ``und``, scored 0 and marked ambiguous, as
    are all texts if the model has no languages. Empty input gives empty output. Other columns are
    preserved unless an output column has the same name.
    """
    languages = model.languages
    code_matrix = model.codewords
    reliability = model.reliability
    broadcast_weights = docs_df.sparkSession.sparkContext.broadcast(model.weights)

    def predict(texts: pa.Array):
        margins = _compute_margins(texts, broadcast_weights.value)
        # Two placeholder columns represent "undetermined" and "no runner-up".
        scores = np.zeros((len(texts), len(languages) + 2))
        is_classifiable = np.asarray(pc.match_substring_regex(texts, r"\p{L}")) & bool(
            languages
        )
        if languages:
            losses = np.column_stack(
                [
                    (np.logaddexp(0, -margins * codeword) * bit_reliability).sum(axis=1)
                    for codeword, bit_reliability in zip(code_matrix, reliability)
                ]
            )
            odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
            scores[is_classifiable, :-2] = (odds / odds.sum(axis=1, keepdims=True))[
                is_classifiable
            ]
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        best_scores, runner_up_scores = np.take_along_axis(
            scores, top_indices, axis=1
        ).T
        top_languages = np.array([*languages, None, None], object)[top_indices]
        top_languages[~is_classifiable] = UNDETERMINED, None
        return (
            top_languages[:, 0].tolist(),
            best_scores,
            top_languages[:, 1].tolist(),
            best_scores - runner_up_scores < min_score_gap,
        )

    schema_ddl = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return with_arrow_columns(docs_df, schema_ddl, predict, body())


def _extract_ngram_buckets(texts: pa.Array) -> Ragged:
    """Hash the byte n-grams of each lowercased, space-padded text into buckets."""
    data, offsets = to_utf8_bytes(
        pc.binary_join_element_wise("   ", pc.utf8_lower(texts), "")
    )
    ngrams = sliding_integer_view(
        np.append(data, np.frombuffer(b"   ", np.uint8)), "<u4"
    )[:-3].copy()
    buckets = np.empty((len(ngrams), len(_NGRAM_HASH_PARAMS)), np.intp)
    for column, (mask, multiplier) in enumerate(_NGRAM_HASH_PARAMS):
        hashes = (ngrams & np.uint32(mask)) * np.uint32(multiplier)
        buckets[:, column] = hashes >> np.uint32(32 - _BUCKET_BITS)
    return Ragged(buckets.ravel(), offsets * len(_NGRAM_HASH_PARAMS))


def _compute_bit_weights(counts: np.ndarray, code_matrix: np.ndarray) -> np.ndarray:
    """Return the log odds of the positive versus the negative class for each bucket and bit.

    Each class is represented by its most likely language, since a mean would penalise the class
    with more languages.
    """
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    frequencies = frequencies + _SMOOTHING * (
        frequencies.mean(axis=0) + 1 / counts.shape[1]
    )
    odds = np.column_stack(
        [
            frequencies[bit > 0].max(axis=0) / frequencies[bit < 0].max(axis=0)
            for bit in code_matrix.T
        ]
    )
    quantized = np.round(
        np.clip(np.log(odds), -_WEIGHT_LIMIT, _WEIGHT_LIMIT) * _WEIGHT_STEPS
    )
    return np.ascontiguousarray(quantized / _WEIGHT_STEPS, np.float32)


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each classifier's log odds per text, normalized for text length.

    The divisor is the square root of the overlapping n-gram count plus ``_PRIOR_NGRAM_COUNT``.
    """
    buckets = _extract_ngram_buckets(texts)
    ones = np.ones(_EXACT_TERMS, np.float32)
    sums = np.zeros((len(texts), weights.shape[1]))
    for total, text_buckets in zip(sums, buckets.rows()):
        for start in range(0, len(text_buckets), _EXACT_TERMS):
            terms = weights.take(text_buckets[start : start + _EXACT_TERMS], axis=0)
            total += ones[: len(terms)] @ terms
    return sums / np.sqrt(buckets.lengths + _PRIOR_NGRAM_COUNT)[:, None]


def _estimate_bit_reliability(
    sample_df: DataFrame, weights: np.ndarray, code_matrix: np.ndarray
) -> np.ndarray:
    """Estimate each bit's accuracy for each language, normalized to a mean of 1 per language."""
    broadcast_weights = sample_df.sparkSession.sparkContext.broadcast(weights)

    def count_correct_bits(batches):
        partial_counts = np.zeros(code_matrix.shape, np.int64)
        for batch in batches:
            for block in split_into_blocks(batch["text"]):
                labels = batch["label"][block].to_numpy()
                margins = _compute_margins(
                    batch["text"][block], broadcast_weights.value
                )
                np.add.at(partial_counts, labels, margins * code_matrix[labels] > 0)
        flat_indices = np.flatnonzero(partial_counts)
        yield flat_indices, partial_counts.ravel()[flat_indices]

    correct_counts = np.ones(code_matrix.shape)
    counts_df = map_batches(sample_df, "cell long, right long", count_correct_bits)
    for flat_index, count in counts_df.groupBy("cell").sum("right").collect():
        correct_counts.flat[flat_index] += count
    return correct_counts / correct_counts.mean(axis=1, keepdims=True)
