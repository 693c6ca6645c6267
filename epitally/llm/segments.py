"""Executor-side steps of ``substring_dedup``: compute anchors, slice segments and find repeats."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.llm.burrows_wheeler import mark_repeated_substrings
from epitally.llm.frames import (
    DOC_KEY_COLUMNS,
    split_into_blocks,
    chunk_by_size,
    iter_sorted_groups,
)
from epitally.llm.sharing import assign_key_roles
from epitally.llm.texts import (
    GOLDEN_RATIO_64,
    Ragged,
    sliding_integer_view,
    mix64,
    concat_ranges,
    run_start_mask,
    sliding_minimum,
    to_utf8_bytes,
)

# The document and start offset of a text fragment. These columns are also the fragments' sort key.
POSITION_COLUMNS = (*DOC_KEY_COLUMNS, "offset")

_ANCHOR_BYTES = 32
# Approximate block size for computing anchors and for batching small tiles into one transform.
_BLOCK_BYTES = 96 << 10


class DedupPass(NamedTuple):
    """One deduplication pass over text fragments. No two may cover the same document window."""

    number: int
    min_length: int
    tile_bytes: int

    @property
    def piece(self) -> int:
        """Windows per chunk, kept below half a tile's capacity so every pass makes progress."""
        return self.tile_bytes // (3 * self.min_length)

    def find_anchors(self, batches):
        """Yield runs of consecutive windows that share an anchor, split at chunk boundaries."""
        for batch in batches:
            sources, first_indices = np.unique(
                batch["source"].to_numpy(), return_index=True
            )
            batch, runs = batch.take(first_indices), []
            for block in split_into_blocks(batch["bytes"], _BLOCK_BYTES):
                keys, rows, starts, lengths = self._anchor_runs(
                    to_utf8_bytes(batch["bytes"][block])
                )
                runs.append((keys, sources[block][rows], starts, lengths))
            keys, *run_columns = map(np.concatenate, zip(*runs))
            yield keys, assign_key_roles(keys), *run_columns

    def find_repeats(self, batches):
        """Yield duplicate and unresolved spans. Tiles must arrive complete and contiguous."""
        tiles = iter_sorted_groups(batches, "tile")
        for block in chunk_by_size(
            tiles, _BLOCK_BYTES, lambda tile: tile["bytes"].total_values_length
        ):
            yield from self._judge(pa.concat_batches(block))

    def _anchor_runs(self, fragments: Ragged) -> tuple[np.ndarray, ...]:
        anchor_length = (
            self.min_length if self.number else min(_ANCHOR_BYTES, self.min_length)
        )
        hashes_per_window = self.min_length - anchor_length + 1
        hashes = _hash_substrings(fragments.values, anchor_length)
        anchors = sliding_minimum(hashes, hashes_per_window)
        row_starts = fragments.offsets[:-1]
        window_counts = self._windows(fragments)
        n_chunks = -(-window_counts // self.piece)

        is_boundary = np.zeros(len(fragments.values) + 1, bool)
        is_boundary[: len(anchors)] = run_start_mask(anchors)
        is_boundary[
            np.repeat(row_starts, n_chunks)
            + self.piece * concat_ranges(0 * n_chunks, n_chunks)
        ] = True
        is_boundary[row_starts + window_counts] = True
        # Also split a run where its anchor first recurs, so the anchor is counted as a duplicate.
        events = np.flatnonzero(
            is_boundary[: len(anchors)] | (hashes[hashes_per_window - 1 :] == anchors)
        )
        is_boundary[events[1:][is_boundary[events[:-1]]]] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = fragments.owners_of(boundaries[:-1])
        runs = np.flatnonzero(boundaries[:-1] - row_starts[rows] < window_counts[rows])
        starts, rows = boundaries[runs], rows[runs]
        return (
            anchors[starts],
            rows,
            starts - row_starts[rows],
            boundaries[runs + 1] - starts,
        )

    def _judge(self, segments: pa.RecordBatch):
        segments = segments.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
        place, text_key, offset = (
            segments[name].to_numpy() for name in POSITION_COLUMNS
        )

        def build_spans(rows, starts, ends, content=None):
            content = pa.nulls(len(rows)) if content is None else content
            return (
                place[rows],
                text_key[rows],
                offset[rows] + starts,
                offset[rows] + ends,
                content,
            )

        # Deduplicate identical segments before the transform, keeping the first occurrence.
        encoded = pc.dictionary_encode(segments["bytes"])
        distinct = to_utf8_bytes(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        is_first = run_start_mask(np.maximum.accumulate(codes))
        first_rows = np.flatnonzero(is_first)
        duplicate_rows = np.flatnonzero(~is_first)
        yield build_spans(duplicate_rows, 0, distinct.lengths[codes[duplicate_rows]])

        is_window_start = np.zeros(len(distinct.values), bool)
        is_window_start[
            concat_ranges(distinct.offsets[:-1], self._windows(distinct))
        ] = True
        is_duplicate = mark_repeated_substrings(
            distinct.values, is_window_start, self.min_length
        )
        rows, starts, ends = self._covered(distinct, is_duplicate)
        yield build_spans(first_rows[rows], starts, ends)

        is_split = segments["tile"].to_numpy()[first_rows] % 2 == 1
        if is_split.any():
            is_unresolved = (
                is_window_start & ~is_duplicate & np.repeat(is_split, distinct.lengths)
            )
            rows, starts, ends = self._covered(distinct, is_unresolved)
            yield build_spans(
                first_rows[rows], starts, ends, _slices(distinct, rows, starts, ends)
            )

    def _covered(self, fragments: Ragged, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row, start byte and end byte of each run of windows selected by ``mask``."""
        is_boundary = np.append(run_start_mask(mask), True)
        is_boundary[fragments.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(mask[boundaries[:-1]])
        rows = fragments.owners_of(boundaries[runs])
        row_starts = fragments.offsets[rows]
        return (
            rows,
            boundaries[runs] - row_starts,
            boundaries[runs + 1] - row_starts + self.min_length - 1,
        )

    def _windows(self, fragments: Ragged) -> np.ndarray:
        return np.maximum(fragments.lengths - self.min_length + 1, 0)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by prefix doubling from 8-byte hashes."""
    prefix_length = min(length, 8)
    hashes = sliding_integer_view(data)[
        : max(len(data) - prefix_length + 1, 0)
    ] << np.uint64(64 - 8 * prefix_length)
    hashes = mix64(hashes)
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * prefix_length))
            + hashes[step:]
        )
        prefix_length += step
    return hashes


def cut_segments(batches):
    """Slice each fragment into the segments listed in its ``routes``, tagged with tile ids."""
    for batch in batches:
        rows = pc.list_parent_indices(batch["routes"]).to_numpy()[::2]
        packed_bounds, tile = batch["routes"].flatten().to_numpy().reshape(-1, 2).T
        starts, ends = np.divmod(packed_bounds, 1 << 32)
        place, text_key, offset = (
            batch[name].to_numpy()[rows] for name in POSITION_COLUMNS
        )
        content = _slices(to_utf8_bytes(batch["bytes"]), rows, starts, ends)
        yield tile, place, text_key, offset + starts, content


def _slices(
    fragments: Ragged, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list:
    data = fragments.values.tobytes()
    row_starts = fragments.offsets[rows]
    return [
        data[a:b]
        for a, b in zip((row_starts + starts).tolist(), (row_starts + ends).tolist())
    ]
