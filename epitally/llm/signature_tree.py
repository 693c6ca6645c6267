"""Exact Jaccard self-join of the sets in one tile, using dual traversal of a signature tree."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from epitally.llm.texts import Ragged

_FAN_OUT = 4
# Caps bitmap width at this many bits per token of the average set. Past the cap, tokens collide.
_BITS_PER_TOKEN = 16
# Number of bitmap words compared per batch, which bounds memory use during traversal.
_WORDS_PER_BATCH = 1 << 18


class _Level(NamedTuple):
    """One level of the tree. Each node aggregates the sets in its subtree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    # Maximum per-set counts in the subtree: tokens that also occur in another set (shared), and
    # shared tokens lost to bit collisions (hidden).
    shared: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.smallest), _FAN_OUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum
        return _Level(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Check whether the Jaccard upper bound for nodes ``a`` and ``b`` meets the threshold."""
        overlap = np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        overlap += np.minimum(self.hidden[a], self.hidden[b])
        for bound in (self.shared, self.largest):
            overlap = np.minimum(overlap, np.minimum(bound[a], bound[b]))
        sizes = np.maximum(self.smallest[a], overlap) + np.maximum(
            self.smallest[b], overlap
        )
        return 100 * overlap >= threshold_pct * (sizes - overlap)


def cluster_similar_sets(
    sets: Ragged, threshold_pct: int, labels: np.ndarray
) -> np.ndarray:
    """Merge the cluster ``labels`` of sets whose Jaccard similarity is at least ``threshold_pct``.

    Sets must be sorted and non-empty. A merged cluster takes its smallest label. Pairs already in
    the same cluster are skipped, so a group of near-duplicates costs one comparison per member.
    """
    order = np.lexsort((sets.lengths, sets.values[sets.offsets[:-1]]))
    levels = [_Level(*(field[order] for field in _build_leaf_level(sets)))]
    while len(levels[-1].smallest) > _FAN_OUT:
        levels.append(levels[-1].parents())

    rows, labels = sets.rows(), labels.copy()
    for a, b in _iter_candidate_pairs(levels, threshold_pct):
        labels_differ = labels[order[a]] != labels[order[b]]
        a, b = a[labels_differ], b[labels_differ]
        is_candidate = levels[0].may_link(a, b, threshold_pct)
        for i, j in zip(
            order[a[is_candidate]].tolist(), order[b[is_candidate]].tolist()
        ):
            if labels[i] != labels[j] and _meets_jaccard_threshold(
                rows[i], rows[j], threshold_pct
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
    return labels


def _build_leaf_level(sets: Ragged) -> _Level:
    """Build sparse leaf bitmaps, omitting tokens unique to one set since they cannot overlap."""
    n_sets = len(sets.lengths)
    _, token_ids, token_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared_ids = np.cumsum(token_counts > 1)
    shared = Ragged(shared_ids[token_ids], sets.offsets).where(
        token_counts[token_ids] > 1
    )
    width = 64 * (
        min(shared_ids[-1], _BITS_PER_TOKEN * len(sets.values) // n_sets) // 64 + 1
    )
    bits = np.zeros((n_sets, width), bool)
    bits[shared.owners(), shared.values % width] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    collisions = shared.lengths - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    return _Level(bitmaps, sets.lengths, sets.lengths, shared.lengths, collisions)


def _iter_candidate_pairs(
    levels: list[_Level], threshold_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf pairs depth first, pruning subtree pairs that cannot match."""
    batch_size = max(1, _WORDS_PER_BATCH // (levels[0].bitmaps.shape[1] * _FAN_OUT**2))
    left, right = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, a, b = stack.pop()
        a = (a[:, None] * _FAN_OUT + left).ravel()
        b = (b[:, None] * _FAN_OUT + right).ravel()
        is_valid = (a <= b) & (b < len(levels[height].smallest))
        a, b = a[is_valid], b[is_valid]
        if height == 0:
            yield a, b
            continue
        is_candidate = levels[height].may_link(a, b, threshold_pct)
        a, b = a[is_candidate], b[is_candidate]
        for start in range(0, len(a), batch_size):
            stack.append(
                (
                    height - 1,
                    a[start : start + batch_size],
                    b[start : start + batch_size],
                )
            )


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold_pct: int
) -> bool:
    overlap = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
