"""Build word shingle sets and routing keys such that similar sets always share a key.

Each set is hash-partitioned into parts, and each part is hashed to a key. Sets that differ in at
most ``d`` shingles differ in at most ``d`` keys, so their first ``d + 1`` keys overlap under any
common ordering (prefix filtering). Unlike a single shingle, a whole part rarely matches between
texts that only share a passage.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.llm.texts import (
    GOLDEN_RATIO_64,
    NON_SPACE_TOKEN_CLASSES,
    Ragged,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    hash_tokens,
)

# Number of hash buckets for counting keys, so that frequent keys can be ranked last.
FREQUENCY_BUCKETS = 1 << 20
# Minimum number of parts per required key. The spare parts let a set skip frequent keys.
_PART_HEADROOM_FACTOR = 1.5
_MAX_FREQUENCY_LEVEL = _FULLEST = 15


class SimilarityConfig(NamedTuple):
    """The shingle size in ``words`` and the Jaccard similarity threshold in ``percent``."""

    words: int = 5
    percent: int = 80

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing."""
        tokens = hash_tokens(pc.ascii_lower(texts), NON_SPACE_TOKEN_CLASSES)
        shingles = hash_ngrams(tokens, self.words, keep_short=True)
        for row in shingles.rows():
            row.sort()
        return shingles.where(run_start_mask(shingles.values, shingles.owners()))

    def key_buckets(self, texts: pa.Array) -> np.ndarray:
        """Return the frequency bucket of every candidate routing key in the texts."""
        sets = self.sets(texts)
        keys = [
            _compute_part_keys(sets, n_parts)[0]
            for n_parts in self._part_counts(sets.lengths)
        ]
        return _to_frequency_buckets(np.concatenate(keys))

    def routing_keys(self, sets: Ragged, frequency_levels: np.ndarray) -> Ragged:
        """Select each set's routing keys, preferring rarer keys and then larger parts."""
        selected_keys, row_id_arrays = [], []
        for n_parts in self._part_counts(sets.lengths):
            keys, sizes = _compute_part_keys(sets, n_parts)
            levels = np.where(
                sizes > 0,
                frequency_levels[_to_frequency_buckets(keys)],
                _MAX_FREQUENCY_LEVEL,
            ).astype(np.int64)
            rank = (levels << 4 | (_FULLEST - np.minimum(sizes, _FULLEST))).astype(
                np.uint64
            )
            ranked = Ragged(
                rank << np.uint64(56) | keys >> np.uint64(8),
                lengths_to_offsets(n_parts),
            )
            for row in ranked.rows():
                row.sort()
            prefix_lengths = np.minimum(
                self._keys_needed(sets.lengths),
                (n_parts / _PART_HEADROOM_FACTOR).astype(int),
            )
            selected_keys.append(
                ranked.values[concat_ranges(ranked.offsets[:-1], prefix_lengths)]
            )
            row_id_arrays.append(np.repeat(np.arange(len(n_parts)), prefix_lengths))
        row_ids = np.concatenate(row_id_arrays)
        counts = np.bincount(row_ids, minlength=len(sets.lengths))
        return Ragged(
            np.concatenate(selected_keys)[np.argsort(row_ids, kind="stable")],
            lengths_to_offsets(counts),
        )

    def _keys_needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix lengths: the most shingles by which a matching set can differ, plus one."""
        return sizes * (100 - self.percent) // self.percent + 1

    def _part_counts(self, sizes: np.ndarray) -> list[np.ndarray]:
        """Return each set's part count followed by successive halvings, with 0 where not needed.

        A pair is compared at the smaller set's part count, so each set must also be partitioned
        at the part counts of the smaller sets it could match.
        """
        min_match_sizes = -(-sizes * self.percent // 100)
        max_bits, min_bits = (
            np.ceil(np.log2(_PART_HEADROOM_FACTOR * self._keys_needed(size))).astype(
                np.int64
            )
            for size in (sizes, min_match_sizes)
        )
        return [
            np.where(
                (sizes > 0) & (max_bits - shift >= min_bits),
                (1 << max_bits) >> shift,
                0,
            )
            for shift in range((max_bits - min_bits).max(initial=0) + 1)
        ]


def compute_frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Return the base-4 log of each bucket's excess over the noise floor, or 0 if it has none."""
    median = np.median(counts)
    excess = np.maximum(counts - median - 4 * np.sqrt(median + 1), 1)
    return np.minimum(np.ceil(np.log2(excess) / 2), _MAX_FREQUENCY_LEVEL).astype(
        np.uint8
    )


def compute_set_ids(sets: Ragged) -> Ragged:
    """Return a 128-bit hash of each set as two integers."""
    halves = np.column_stack(
        [sets.sums(), Ragged(mix64(sets.values), sets.offsets).sums()]
    )
    return Ragged(halves.ravel(), 2 * np.arange(len(sets.offsets)))


def _compute_part_keys(
    sets: Ragged, n_parts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each part's key and size. Parts are hash ranges, so are contiguous in a sorted set."""
    if not n_parts.all():
        sets = sets.where(np.repeat(n_parts > 0, sets.lengths))
    offsets = lengths_to_offsets(n_parts)
    lengths = sets.lengths
    top_bits = (sets.values >> np.uint64(33)).view(np.int64)
    part_ids = np.repeat(offsets[:-1], lengths) + (
        top_bits * np.repeat(n_parts, lengths) >> 31
    )
    sizes = np.bincount(part_ids, minlength=offsets[-1])
    salts = concat_ranges(n_parts, n_parts).astype(np.uint64) * GOLDEN_RATIO_64
    return mix64(Ragged(sets.values, lengths_to_offsets(sizes)).sums() + salts), sizes


def _to_frequency_buckets(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(FREQUENCY_BUCKETS - 1)).view(np.int64)
