"""Vectorized tokenization and hashing of text batches, avoiding a Python object per token."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_byte_classes(punctuation: int) -> bytes:
    """Map whitespace to class 0, alphanumerics and non-ASCII to 1, the rest to ``punctuation``."""
    return bytes(
        (
            0
            if byte in WHITESPACE
            else 1 if byte > 127 or chr(byte).isalnum() else punctuation
        )
        for byte in range(256)
    )


# Tokenizer lookup tables: a token is a run of bytes with the same non-zero class.
ALNUM_TOKEN_CLASSES = _build_byte_classes(punctuation=0)
NON_SPACE_TOKEN_CLASSES = _build_byte_classes(punctuation=1)
WORD_PUNCT_TOKEN_CLASSES = _build_byte_classes(punctuation=2)


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Sum each row of integers; unsigned sums wrap around on overflow."""
        prefix_sums = np.insert(np.cumsum(self.values), 0, 0)
        return np.diff(prefix_sums[self.offsets])


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.insert(np.cumsum(lengths, dtype=np.int64), 0, 0)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixer with full avalanche, to uint64 values."""
    mixed = values >> np.uint64(30)
    mixed ^= values
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text; nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def to_binary_array(ragged: Ragged) -> pa.Array:
    """Return an Arrow binary array containing the raw bytes of each row."""
    offsets = ragged.offsets.astype(np.int64) * ragged.values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(ragged.values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_integer_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a strided view of the integer starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    chunks = sliding_integer_view(data)
    lengths = ends - starts
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) >> 3
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        span_ids = np.repeat(long_spans, tail_counts)
        tail_chunks = (
            chunks[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        tail_chunks += offsets.astype(np.uint64) * GOLDEN_RATIO_64
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_chunks), lengths_to_offsets(tail_counts)[:-1]
        )
    return hashes


def hash_tokens(texts: pa.Array, class_table: bytes) -> Ragged:
    """Tokenize each text and return its token hashes in order."""
    data, offsets = to_utf8_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.append(run_start_mask(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]
    return Ragged(hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def hash_ngrams(tokens: Ragged, n: int, keep_short: bool = False) -> Ragged:
    """Hash every sequence of ``n`` consecutive tokens within each row.

    With ``keep_short``, a non-empty row with fewer than ``n`` tokens yields one whole-row hash.
    """
    lengths = tokens.lengths
    hashes = np.zeros(len(tokens.values), np.uint64)
    short_rows = []
    for shift in range(n):
        shifted = tokens.values[shift:]
        hashes *= GOLDEN_RATIO_64
        hashes[: len(shifted)] += shifted
        short_row_starts = tokens.offsets[:-1][lengths == shift + 1]
        short_rows.append((short_row_starts, hashes[short_row_starts]))
    for starts, row_hashes in short_rows:
        hashes[starts] = row_hashes
    counts = np.maximum(lengths - n + 1, (lengths > 0) & keep_short)
    return Ragged(
        mix64(hashes[concat_ranges(tokens.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
