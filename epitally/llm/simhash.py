"""Sliding-window SimHash fingerprints and an index for exact Hamming radius search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from epitally.llm.texts import lengths_to_offsets, concat_ranges, run_start_mask

_BLOCKS, _BLOCK_BITS = 4, 16
# Masks for the lowest and highest bit of the four 16-bit counters packed into a uint64.
_LOW_BITS = np.uint64(0x0001000100010001)
_HIGH_BITS = np.uint64(0x8000800080008000)
_CANDIDATES_PER_BATCH = 1 << 18


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash, setting the bits that win a strict weighted majority.

    Votes come from prefix sums with four counters packed per integer, so the cost per window is
    independent of its length. A window's weights must sum to less than 32,768.
    """
    weights = weights.astype(np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(weights, out=prefix_sums[1:])
    bias = (
        np.uint64(0x7FFF) - (prefix_sums[ends] - prefix_sums[starts]) // 2
    ) * _LOW_BITS
    fingerprints = np.zeros(len(starts), np.uint64)
    for bit in np.arange(16, dtype=np.uint64):
        np.cumsum((hashes >> bit & _LOW_BITS) * weights, out=prefix_sums[1:])
        votes = prefix_sums.take(ends) - prefix_sums.take(starts) + bias
        fingerprints |= (votes & _HIGH_BITS) >> (15 - bit)
    return fingerprints


class HammingIndex(NamedTuple):
    """Multi-index hashing over four blocks of bits (after Norouzi, Punjani and Fleet, 2012).

    Per-block radii are chosen so that any fingerprint within ``radius`` matches at least one block.
    Each block has an inverted index from a value to the fingerprints within that block's radius.
    """

    fingerprints: np.ndarray
    radius: int
    lists: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, fingerprints: np.ndarray, radius: int) -> "HammingIndex":
        """Index the fingerprints for searches within Hamming distance ``radius``."""
        values = np.arange(1 << _BLOCK_BITS, dtype=np.uint16)
        posting_lists = []
        for block, block_values in enumerate(_split_fingerprints(fingerprints)):
            flip_masks = values[np.bitwise_count(values) <= (radius - block) // _BLOCKS]
            neighbours = (block_values[:, None] ^ flip_masks).ravel()
            postings = np.argsort(neighbours, kind="stable") // max(len(flip_masks), 1)
            offsets = lengths_to_offsets(np.bincount(neighbours, minlength=len(values)))
            posting_lists.append((postings.astype(np.int32), offsets.astype(np.int32)))
        return cls(fingerprints, radius, posting_lists)

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all (query, fingerprint) indices within the radius. Pairs may repeat."""
        for block_values, (postings, offsets) in zip(
            _split_fingerprints(queries).astype(np.intp), self.lists
        ):
            starts = offsets.take(block_values)
            counts = offsets[1:].take(block_values) - starts
            hits = np.flatnonzero(counts)
            batch_starts = np.flatnonzero(
                run_start_mask(np.cumsum(counts[hits]) // _CANDIDATES_PER_BATCH)
            )
            for batch in np.split(hits, batch_starts[1:]):
                query_ids = np.repeat(batch, counts[batch])
                candidate_ids = postings[concat_ranges(starts[batch], counts[batch])]
                is_match = (
                    np.bitwise_count(
                        queries[query_ids] ^ self.fingerprints[candidate_ids]
                    )
                    <= self.radius
                )
                yield query_ids[is_match], candidate_ids[is_match]


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
