"""Select documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-hashed-n-gram models are fitted, one on target text and one on the raw corpus. A
document's importance weight is its likelihood ratio under the two models, and the Gumbel top-k
trick samples documents in proportion to their weights, without replacement.

A few slurs barely affect the weight of fluent text, so a separate model learns words that are far
more common in toxic than non-toxic examples. Texts with many of them are excluded before sampling.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.llm.counts import count_buckets_by_label
from epitally.llm.frames import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    body,
    build_doc_key,
    scratch_tables,
    with_arrow_columns,
)
from epitally.llm.texts import (
    ALNUM_TOKEN_CLASSES,
    WORD_PUNCT_TOKEN_CLASSES,
    Ragged,
    hash_ngrams,
    run_start_mask,
    hash_tokens,
)
from epitally.operators.joins import broadcast_if_small
from epitally.session import checkpoint_to_shared_root

NUM_BUCKETS = 1 << 19

# Pseudocount, in raw occurrences, that shrinks each ratio towards 1 to downweight rare n-grams.
_PRIOR_OCCURRENCES = 30
# Assumed frequency ratio of a toxic word in toxic versus non-toxic texts.
_TOXIC_RATIO = 100
# Prior odds that a word is toxic, and the cutoff below which probabilities are set to zero.
_TOXIC_ODDS, _LEAST_TOXIC = 0.001, 0.1
# Added to each text's word count so that one borderline word does not flag a short text.
_PRIOR_WORD_COUNT = 200
# Log ratios and sampling keys are stored as fixed-point integers so that sums are exact.
_FIXED_POINT_SCALE = 1 << 20
# Histogram bins per unit of score for threshold calibration.
_HISTOGRAM_RESOLUTION = 1 << 11
_RADIX_BITS = 16


def fit_log_ratios(raw: DataFrame, target: DataFrame) -> np.ndarray:
    """Return the log ratio of each n-gram bucket's relative frequency in ``target`` versus ``raw``.

    All rows of both inputs are counted. If the target has no text, every ratio is 1 (log ratio 0).
    """
    labelled = raw.select(F.lit(0).alias("label"), body().alias("text")).union(
        target.select(F.lit(1), body())
    )

    def extract_buckets(texts: pa.Array) -> np.ndarray:
        return np.concatenate([group.values for group in _extract_features(texts)])

    raw_counts, target_counts = count_buckets_by_label(
        labelled, extract_buckets, 2, NUM_BUCKETS
    )
    scaled_counts = (
        target_counts * (raw_counts.sum() / target_counts.sum())
        if target_counts.any()
        else raw_counts
    )
    return np.log(
        (scaled_counts + _PRIOR_OCCURRENCES) / (raw_counts + _PRIOR_OCCURRENCES)
    )


def fit_toxic_words(examples: DataFrame) -> tuple[np.ndarray, float]:
    """Return each word bucket's probability of being toxic, and the toxicity threshold.

    ``examples`` needs ``text`` and ``toxic``. Words are counted once per text, so repetition in one
    toxic text cannot flag its topic words. The threshold is calibrated on leave-one-out scores.
    Unless both labels are present, no word is considered toxic.
    """

    def extract_distinct_words(texts: pa.Array) -> np.ndarray:
        words = _extract_word_buckets(texts)
        for row in words.rows():
            row.sort()
        return words.values[run_start_mask(words.values, words.owners())]

    label = F.col("toxic").cast("int").alias("label")
    labelled = examples.select(label, body().alias("text")).dropna()
    non_toxic_counts, toxic_counts = count_buckets_by_label(
        labelled, extract_distinct_words, 2, NUM_BUCKETS
    )
    if not (non_toxic_counts.any() and toxic_counts.any()):
        return np.zeros(NUM_BUCKETS), 0.0
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + non_toxic_counts.sum())
    leave_one_out = _broadcast_quantized_weights(
        examples,
        _compute_toxic_probabilities(non_toxic_counts - 1, toxic_counts, base_rate),
        _compute_toxic_probabilities(non_toxic_counts, toxic_counts - 1, base_rate),
    )

    def score_batch(texts: pa.Array, labels: pa.Array):
        words = _extract_word_buckets(texts)
        return [
            labels.to_numpy().choose(
                [_score_toxicity(weights, words) for weights in leave_one_out.value]
            )
        ]

    scored = with_arrow_columns(
        labelled, "toxicity double", score_batch, F.col("text"), F.col("label")
    )
    threshold = -_find_best_threshold(scored, -F.col("toxicity"), F.col("label") == 0)
    return (
        _compute_toxic_probabilities(non_toxic_counts, toxic_counts, base_rate),
        threshold,
    )


def with_scores(
    docs: DataFrame, log_ratios: np.ndarray, toxic_probabilities: np.ndarray
) -> DataFrame:
    """Add ``n_features``, ``log_weight`` (summed log ratios) and ``toxicity`` (per 100 words).

    All three are 0 for a null or blank text.
    """
    broadcast_weights = _broadcast_quantized_weights(
        docs, log_ratios, toxic_probabilities
    )

    def score_batch(texts: pa.Array):
        (ratios, probabilities), feature_groups = (
            broadcast_weights.value,
            _extract_features(texts),
        )
        return (
            sum(group.lengths for group in feature_groups),
            sum(_sum_bucket_weights(ratios, group) for group in feature_groups),
            _score_toxicity(probabilities, _extract_word_buckets(texts)),
        )

    return with_arrow_columns(
        docs, "n_features long, log_weight double, toxicity double", score_batch, body()
    )


def gumbel_top_k(df: DataFrame, log_weight: Column, row_hash: Column, k: int) -> Column:
    """Return a filter condition that samples ``k`` rows in proportion to their weights.

    Noise is derived from ``row_hash``, so task retries are deterministic. Rows with a null weight
    are never sampled, and all ties at the cutoff are included. The cutoff is found by radix
    selection over histograms, so rows are never sorted or collected, regardless of ``k``.
    """
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    key = F.floor((log_weight - F.log(-F.log(uniform))) * _FIXED_POINT_SCALE)
    keys = df.select(key.alias("key"))
    count, lower_bound, max_key = keys.agg(
        F.count("key"), F.min("key"), F.max("key")
    ).first()
    if k <= 0 or k >= count:
        return key.isNotNull() & F.lit(k > 0)
    bits = (max_key - lower_bound).bit_length()
    while bits:
        candidates = keys.where(
            F.col("key").between(lower_bound, lower_bound + (1 << bits) - 1)
        )
        bits = max(bits - _RADIX_BITS, 0)
        histogram = candidates.groupBy(
            F.shiftright(F.col("key") - lower_bound, bits)
        ).count()
        for digit, bin_count in sorted(histogram.collect(), reverse=True):
            if bin_count >= k:
                lower_bound += digit << bits
                bits = 0 if bin_count == k else bits
                break
            k -= bin_count
    return F.coalesce(key >= lower_bound, F.lit(False))


def classify_quality(
    docs: DataFrame, examples: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``log_weight`` and the ``toxic`` and ``keep`` flags for each row.

    ``examples`` provides ``good`` and ``toxic`` labels for a subset of ``doc_id`` values. Good,
    non-toxic examples form the target. A quarter of the labelled texts is held out to calibrate the
    mean log ratio threshold that best separates good from bad, and weights are relative to it.
    ``k`` defaults to the number of non-toxic documents that reach the threshold, so sampling acts
    as a filter and is random only near the threshold.

    Texts are not truncated. Null or blank texts have a null weight and are never kept, and rows
    with a null id are treated as unlabelled. Rows with the same id and text share one sampling
    decision, and all ties at the cutoff are kept. Examples are deduplicated by text when fitting
    thresholds and toxic words. Null labels are ignored, and conflicts resolve to the worse label.
    With no examples, every non-blank text is kept. Empty input returns no rows, and other columns
    are ignored.
    """
    return _judge(docs, examples, k, seed).select(
        "doc_id", "log_weight", "toxic", "keep"
    )


def drop_low_quality(
    docs: DataFrame, examples: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows that ``classify_quality`` marks as ``keep``, unchanged."""
    rejected = (
        _judge(docs, examples, k, seed)
        .where(~F.col("keep"))
        .select(*DOC_KEY_COLUMNS, "keep")
    )
    joined, rejection_col = join_doc_results(docs, rejected.distinct())
    return joined.where(F.col(rejection_col).isNull()).drop(rejection_col)


def _judge(docs: DataFrame, examples: DataFrame, k: int | None, seed: int) -> DataFrame:
    worst_label_aggs = F.every("good").alias("good"), F.some("toxic").alias("toxic")
    good, toxic = F.col("good"), F.col("toxic")
    is_held_out = F.pmod(F.xxhash64("place"), F.lit(4)) == 0
    texts = docs.select("doc_id", *build_doc_key(), "text")
    with scratch_tables(docs.sparkSession) as materialize:
        labels_by_id = broadcast_if_small(
            examples.groupBy("doc_id").agg(*worst_label_aggs)
        )
        labelled = materialize(texts.join(labels_by_id, "doc_id"))
        # Keep duplicates in the target, as in the corpus, or heavily duplicated good texts would score low.
        target = labelled.where(good & ~toxic.eqNullSafe(True) & ~is_held_out)
        log_ratios = fit_log_ratios(texts, target)
        labels_by_text = labelled.groupBy("text_key").agg(
            F.min("place").alias("place"), *worst_label_aggs
        )
        labels = broadcast_if_small(labels_by_text)
        distinct_examples = labelled.select(*DOC_KEY_COLUMNS, "text").join(
            labels, [*DOC_KEY_COLUMNS]
        )
        toxic_probabilities, toxicity_threshold = fit_toxic_words(distinct_examples)
    scored = checkpoint_to_shared_root(
        with_scores(texts, log_ratios, toxic_probabilities).drop("text")
    )

    num_features = F.nullif("n_features", F.lit(0))
    # Bad texts are never in the target, so all of them can be used to calibrate the threshold.
    calibration_set = scored.join(labels, [*DOC_KEY_COLUMNS]).where(
        num_features.isNotNull() & (is_held_out | ~good)
    )
    quality_threshold = _find_best_threshold(
        calibration_set, F.col("log_weight") / num_features, good
    )
    log_weight = F.col("log_weight") - quality_threshold * num_features
    is_toxic = F.col("toxicity") > max(toxicity_threshold, 0)
    eligible_log_weight = F.when(~is_toxic, log_weight)
    k = scored.where(eligible_log_weight >= 0).count() if k is None else k
    keep = gumbel_top_k(
        scored, eligible_log_weight, F.xxhash64(*DOC_KEY_COLUMNS, F.lit(seed)), k
    )
    return scored.withColumns(
        {"log_weight": log_weight, "toxic": is_toxic, "keep": keep}
    )


def _find_best_threshold(
    held_out: DataFrame, score: Column, is_positive: Column
) -> float:
    """Return the lowest-cost ``score`` threshold; a false negative costs three false positives.

    Only a histogram is collected, and its size is bounded by the range of ``score``. Return 0
    unless both classes are present.
    """
    counts = held_out.groupBy(F.floor(score * _HISTOGRAM_RESOLUTION)).agg(
        F.count_if(is_positive), F.count_if(~is_positive)
    )
    histogram = sorted(counts.collect())
    if not (
        any(positives for _, positives, _ in histogram)
        and any(negatives for _, _, negatives in histogram)
    ):
        return 0.0
    costs = list(
        accumulate(
            (3 * positives - negatives for _, positives, negatives in histogram[:-1]),
            initial=0,
        )
    )
    best_split = costs.index(min(costs))
    upper_bin = histogram[best_split][0]
    return (
        (upper_bin + (histogram[best_split - 1][0] + 1 if best_split else upper_bin))
        / 2
        / _HISTOGRAM_RESOLUTION
    )


def _compute_toxic_probabilities(
    non_toxic_counts: np.ndarray, toxic_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each word's posterior probability of being toxic from per-class document frequencies.

    ``base_rate`` is the toxic fraction of texts containing a neutral word. A toxic word multiplies
    those odds by ``_TOXIC_RATIO``.
    """
    log_odds = (
        np.log(_TOXIC_ODDS)
        + toxic_counts * np.log(_TOXIC_RATIO)
        - (toxic_counts + non_toxic_counts) * np.log1p((_TOXIC_RATIO - 1) * base_rate)
    )
    probabilities = np.exp(-np.logaddexp(0, -log_odds))
    return np.where(probabilities >= _LEAST_TOXIC, probabilities, 0)


def _broadcast_quantized_weights(df: DataFrame, *weights: np.ndarray) -> Broadcast:
    quantized_weights = np.rint(np.stack(weights) * _FIXED_POINT_SCALE).astype(np.int32)
    return df.sparkSession.sparkContext.broadcast(quantized_weights)


def _sum_bucket_weights(quantized_weights: np.ndarray, buckets: Ragged) -> np.ndarray:
    return (
        Ragged(quantized_weights.take(buckets.values), buckets.offsets).sums()
        / _FIXED_POINT_SCALE
    )


def _score_toxicity(quantized_weights: np.ndarray, words: Ragged) -> np.ndarray:
    return (
        100
        * _sum_bucket_weights(quantized_weights, words)
        / (words.lengths + _PRIOR_WORD_COUNT)
    )


def _extract_features(texts: pa.Array) -> list[Ragged]:
    """Return hash buckets for word and punctuation unigrams and bigrams, plus repetition features.

    A bag of n-grams cannot detect repetitive text, so each repeat of a trigram within a text counts
    towards bucket 0, and each consecutive duplicate token towards bucket 1.
    """
    tokens = hash_tokens(texts, WORD_PUNCT_TOKEN_CLASSES)
    trigrams = hash_ngrams(tokens, 3)
    for row in trigrams.rows():
        row.sort()
    repeated_trigrams = trigrams.where(
        ~run_start_mask(trigrams.values, trigrams.owners())
    )
    repeated_tokens = tokens.where(~run_start_mask(tokens.values, tokens.owners()))
    feature_groups = [
        tokens,
        hash_ngrams(tokens, 2),
        Ragged(np.zeros_like(repeated_trigrams.values), repeated_trigrams.offsets),
        Ragged(np.ones_like(repeated_tokens.values), repeated_tokens.offsets),
    ]
    return [_to_buckets(group) for group in feature_groups]


def _extract_word_buckets(texts: pa.Array) -> Ragged:
    return _to_buckets(hash_tokens(pc.utf8_lower(texts), ALNUM_TOKEN_CLASSES))


def _to_buckets(hashes: Ragged) -> Ragged:
    return Ragged(
        (hashes.values & np.uint64(NUM_BUCKETS - 1)).view(np.int64), hashes.offsets
    )
