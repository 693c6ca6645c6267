"""Byte-level BPE encoding, incremental re-encoding and decoding of documents.

No step requires a shuffle. Token ids are stored as ``array<int>`` or, when packed, as a binary of
little-endian unsigned 32-bit integers, the format that training data loaders read.
"""

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.frames import body, with_arrow_columns
from epitally.llm.prefix_tokens import PrefixEncoder, Vocabulary, parse_ranks
from epitally.llm.texts import (
    WHITESPACE,
    Ragged,
    to_binary_array,
    lengths_to_offsets,
    to_utf8_bytes,
)

# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 16 << 20

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*WHITESPACE, 0xC2, 0xE1, 0xE2, 0xE3]
)
# To bound memory, the piece cache is cleared at this size and skips pieces over this length.
_REMEMBERED_PIECES = 1 << 18
_REMEMBERED_CHARS = 64
# Encoding a block uses roughly 20 times its size in memory.
_BLOCK_BYTES = 512 << 10


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a rank file of at most ``MAX_VOCABULARY_BYTES`` from any path that Spark can open."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).getLen() > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary that every task holds.")
    stream = fs.open(hadoop_path)
    try:
        return parse_ranks(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def encode(docs: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Encode ``text`` into ``n_tokens`` and ``ids`` columns, without truncation or special tokens.

    Null and empty texts produce no tokens, and duplicate rows get identical results. Runtime is
    linear in text length, even for text without spaces. Empty input produces empty output.
    Other columns are preserved unless an output column has the same name.
    """
    tokenizer = _BroadcastTokenizer(docs.sparkSession, vocabulary)

    def encode_texts(texts: pa.Array):
        return _ids_to_columns(tokenizer.encode(to_utf8_bytes(texts)), packed)

    return with_arrow_columns(
        docs, _token_id_schema(packed), encode_texts, body(), block_bytes=_BLOCK_BYTES
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column.

    Null arrays and null elements produce no bytes. An unknown id raises an error.
    """
    tokenizer = _BroadcastTokenizer(encoded_df.sparkSession, vocabulary)

    def decode_ids(ids: pa.Array):
        return [to_binary_array(tokenizer.decode(_ids_to_ragged(ids)))]

    return with_arrow_columns(
        encoded_df, "decoded binary", decode_ids, F.col("ids"), block_bytes=None
    )


def apply_edits(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Update ``ids`` and ``n_tokens`` for one edit per row, re-encoding only the surrounding words.

    The byte range ``[edit_start, edit_end)``, which must not split a character, is replaced with
    ``replacement``. A null start appends, a null end inserts and a null replacement deletes.
    Offsets are clamped to the text. The result matches a full encoding of the edited text.
    """
    tokenizer = _BroadcastTokenizer(encoded_df.sparkSession, vocabulary)
    packed = dict(encoded_df.dtypes)["ids"] == "binary"

    def edit_ids(ids: pa.Array, *edit_cols: pa.Array):
        rows = list(
            map(
                tokenizer.edit,
                _ids_to_ragged(ids).rows(),
                *(col.to_pylist() for col in edit_cols),
            )
        )
        edited = Ragged(
            np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
        )
        return _ids_to_columns(edited, packed)

    bounds = [F.col(name).cast("long") for name in ("edit_start", "edit_end")]
    inputs = [F.col("ids"), *bounds, F.col("replacement").cast("string").cast("binary")]
    return with_arrow_columns(
        encoded_df, _token_id_schema(packed), edit_ids, *inputs, block_bytes=None
    )


class _BroadcastTokenizer:
    """Tokenizer backed by a broadcast vocabulary, with lookup tables built lazily in each task."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._shared = spark.sparkContext.broadcast(tuple(vocabulary))
        self._newer = _build_newer_unicode_class()

    @cached_property
    def _pieces(self) -> "_EncodedPieces":
        return _EncodedPieces(PrefixEncoder(Vocabulary(*self._shared.value)))

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(self._shared.value[0], pa.large_binary())

    def encode(self, texts: Ragged) -> Ragged:
        """Split the texts into words, then pre-tokenize and encode each distinct word once."""
        is_boundary = np.append(_word_start_mask(texts.values), True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(Ragged(texts.values, boundaries)))
        unique_words = words.dictionary.cast(pa.large_string())
        split = self._pattern(unique_words).findall
        encode_piece = self._pieces.__getitem__
        encodings = [
            b"".join(map(encode_piece, split(word)))
            for word in np.asarray(unique_words)
        ]
        id_bytes, offsets = to_utf8_bytes(
            pa.array(encodings, pa.large_binary()).take(words.indices)
        )
        return Ragged(
            id_bytes.view("<i4"),
            offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
        )

    def decode(self, ids: Ragged) -> Ragged:
        data, offsets = to_utf8_bytes(self._tokens.take(ids.values))
        return Ragged(data, offsets[ids.offsets])

    def edit(self, ids: np.ndarray, start, end, replacement) -> np.ndarray:
        data, token_starts = to_utf8_bytes(self._tokens.take(ids))
        start = len(data) if start is None else min(max(start, 0), len(data))
        end = start if end is None else min(max(end, start), len(data))
        # A word boundary depends on a space and the next byte, so both must be outside the edit.
        word_starts = np.flatnonzero(_word_start_mask(data))
        span_start = word_starts[word_starts + 2 <= start].max(initial=0)
        span_end = word_starts[word_starts >= end].min(initial=len(data))
        inserted = np.frombuffer(replacement or b"", np.uint8)
        edited_span = np.concatenate(
            [data[span_start:start], inserted, data[end:span_end]]
        )
        span_ids = self.encode(
            Ragged(edited_span, np.array([0, len(edited_span)]))
        ).values
        prefix_end, suffix_start = np.searchsorted(token_starts, [span_start, span_end])
        return np.concatenate([ids[:prefix_end], span_ids, ids[suffix_start:]])

    def _pattern(self, words: pa.Array) -> "regex.Pattern":
        """Compile the split pattern.

        The slower variant that excludes newer Unicode characters is used only if any are present.
        """
        if not pc.any(pc.match_substring_regex(words, self._newer)).as_py():
            return regex.compile(SPLIT_PATTERN)
        restricted = regex.sub(
            r"\\p\{[LN]\}", lambda m: f"[{m[0]}--{self._newer}]", SPLIT_PATTERN
        )
        return regex.compile(restricted, regex.VERSION1)


class _EncodedPieces(dict):
    """Bounded cache of packed token ids by piece, populated on first lookup."""

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self._encode = encoder.encode

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= _REMEMBERED_CHARS:
            self[piece] = packed
        return packed


def _build_newer_unicode_class() -> str:
    """Build a character class of the letters and numbers recognized by ``regex`` but not Arrow.

    Like tiktoken, Arrow uses Unicode 16, so characters added later do not count as letters.
    """
    code_points = np.r_[:0xD800, 0xE000:0x40000].astype("<u4")
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", code_points.tobytes().decode("utf-32-le"))
    )
    newer_chars = alnum_chars.filter(
        pc.invert(pc.utf8_is_printable(alnum_chars))
    ).to_pylist()
    # U+10FFFF is a permanent noncharacter, used as a sentinel to keep the class non-empty.
    newer_codes = np.array([*map(ord, newer_chars), 0x10FFFF])
    runs = np.split(newer_codes, np.flatnonzero(np.diff(newer_codes) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark spaces followed by non-whitespace, where ``SPLIT_PATTERN`` always splits."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    mask = np.zeros(len(data), bool)
    mask[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    return mask


def _token_id_schema(packed: bool) -> str:
    return f"n_tokens long, ids {'binary' if packed else 'array<int>'}"


def _ids_to_columns(ids: Ragged, packed: bool) -> tuple[np.ndarray, pa.Array]:
    if packed:
        return ids.lengths, to_binary_array(ids)
    return ids.lengths, pa.LargeListArray.from_arrays(ids.offsets, ids.values)


def _ids_to_ragged(ids: pa.Array) -> Ragged:
    if pa.types.is_list(ids.type):
        values = ids.flatten().cast(pa.int32())
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        rows = Ragged(values.fill_null(0).to_numpy(), lengths_to_offsets(lengths))
        return rows.where(np.asarray(values.is_valid())) if values.null_count else rows
    data, offsets = to_utf8_bytes(ids)
    return Ragged(data.view("<i4"), offsets // 4)
