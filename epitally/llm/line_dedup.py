"""Remove duplicate runs of lines across a corpus by winnowing over line hashes.

The minimum hash in each window of lines is its fingerprint (Schleimer, Wilkerson and Aiken, 2003),
so duplicate runs at least one window long always share a fingerprint. Only fingerprints are
joined. Matches are expanded in both directions to every window that selected them. Each window is
compared only with its first occurrence, so a footer on every page causes no pairwise blow-up.
A run shorter than a window gets its own fingerprint if it exceeds a word count threshold.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.frames import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    split_into_blocks,
    body,
    unique_column_name,
    build_doc_key,
    map_batches,
    aggregate_per_key,
    scratch_tables,
    with_arrow_columns,
)
from epitally.llm.texts import (
    NON_SPACE_TOKEN_CLASSES,
    WHITESPACE,
    Ragged,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    hash_spans,
    to_utf8_bytes,
)

_WHITESPACE_CHARS = WHITESPACE.decode()


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 3, word_threshold: int = 50
) -> DataFrame:
    """Remove duplicate line runs from ``text`` and add ``removed_runs`` and ``n_removed_lines``.

    A line is removed if it belongs to a run that also starts earlier in the input, either in a
    document with a smaller id or earlier in the same document. The run must have at least
    ``min_run`` lines or more than ``word_threshold`` whitespace-separated words. With ``min_run=1``,
    every duplicate line is removed. Lines are split on line feeds, trimmed and compared by 64-bit
    hash. Blank lines are ignored for matching and removed only inside a run. Runs are reported as
    zero-based line ranges, end exclusive.

    Null and empty texts are unchanged, and a text with all lines removed becomes empty. Texts are
    not truncated. Null ids sort last. Rows with the same id and text are treated as one document
    and get the same result; other rows sharing an id are ordered by text hash.
    Empty input returns no rows. Other columns are preserved unless an output column replaces them.
    """
    with_removals, removal_col = _with_line_removals(docs, min_run, word_threshold)
    removal = F.col(removal_col)
    output_columns = {
        "text": F.coalesce(removal["text"], "text"),
        "removed_runs": F.coalesce(removal["runs"], F.array()),
        "n_removed_lines": F.coalesce(removal["lines"], F.lit(0)),
    }
    return with_removals.withColumns(output_columns).drop(removal_col)


def drop_repeated_lines(
    docs: DataFrame, min_run: int = 3, word_threshold: int = 50
) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines`` and drop rows that become blank.

    No columns are added. If present, ``n_chars`` is updated for modified texts.
    """
    with_removals, removal_col = _with_line_removals(docs, min_run, word_threshold)
    remaining_text = F.col(removal_col)["text"]
    output_columns = {"text": F.coalesce(remaining_text, "text")}
    if "n_chars" in docs.columns:
        output_columns["n_chars"] = F.coalesce(F.length(remaining_text), "n_chars")
    return (
        with_removals.where(remaining_text.isNull() | remaining_text.rlike(r"\S"))
        .withColumns(output_columns)
        .drop(removal_col)
    )


def _with_line_removals(
    docs: DataFrame, min_run: int, word_threshold: int
) -> tuple[DataFrame, str]:
    """Add a struct column with the remaining text, removed runs and removed line count.

    Return the DataFrame and the column name. The struct is null for unchanged documents.
    """
    if min_run < 1:
        raise ValueError("A run needs at least one line.")
    with scratch_tables(docs.sparkSession) as materialize:
        fingerprints = materialize(_compute_fingerprints(docs, min_run, word_threshold))
        windows = materialize(_expand_matches(fingerprints))
        joined, duplicates_col = join_doc_results(
            docs, _find_duplicate_windows(windows)
        )

    def remove_runs(texts: pa.Array, spans: pa.Array):
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return [
            [
                doc_spans and _remove_line_spans(text, doc_spans)
                for text, doc_spans in pairs
            ]
        ]

    removal_col = unique_column_name()
    spans = F.col(duplicates_col)["spans"]
    schema = f"{removal_col} struct<text string, runs array<struct<start int, end int>>, lines long>"
    with_removals = with_arrow_columns(
        joined, schema, remove_runs, F.when(spans.isNotNull(), body()), spans
    )
    return with_removals.drop(duplicates_col), removal_col


def _compute_fingerprints(
    docs: DataFrame, min_run: int, word_threshold: int
) -> DataFrame:
    """Return each fingerprint with its window ``width``, ``first`` line and covered line hashes."""

    def winnow(batches):
        for batch in batches:
            for block in split_into_blocks(batch["text"], 1 << 20):
                line_hashes, word_offsets = _hash_lines(batch["text"][block])
                fingerprint_sets = [_winnow_fingerprints(line_hashes, min_run)]
                fingerprint_sets += [
                    _find_long_runs(line_hashes, word_offsets, size, word_threshold)
                    for size in range(1, min_run)
                ]
                for width, fingerprints, starts, span_lengths in fingerprint_sets:
                    row_indices = line_hashes.owners_of(starts)
                    context_hashes = line_hashes.values[
                        concat_ranges(starts, span_lengths)
                    ]
                    yield (
                        *(
                            batch[name][block].take(row_indices)
                            for name in DOC_KEY_COLUMNS
                        ),
                        fingerprints,
                        np.full(len(row_indices), width),
                        starts - line_hashes.offsets[row_indices],
                        pa.LargeListArray.from_arrays(
                            lengths_to_offsets(span_lengths), context_hashes
                        ),
                    )

    schema = "place long, text_key long, fingerprint long, width int, first int, around array<long>"
    return map_batches(
        docs.select(*build_doc_key(), body().alias("text")), schema, winnow
    )


def _hash_lines(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the hashes of each text's non-blank lines and their cumulative word offsets."""
    lines = pc.split_pattern(texts, "\n")
    data, byte_offsets = to_utf8_bytes(pc.ascii_trim_whitespace(lines.flatten()))
    non_blank = np.flatnonzero(np.diff(byte_offsets))
    hashes = hash_spans(data, byte_offsets[non_blank], byte_offsets[non_blank + 1])
    in_word = np.frombuffer(data.tobytes().translate(NON_SPACE_TOKEN_CLASSES), bool)
    word_ends = np.flatnonzero(in_word[:-1] > in_word[1:])
    word_offsets = lengths_to_offsets(
        np.diff(np.searchsorted(word_ends, byte_offsets))[non_blank] + 1
    )
    return (
        Ragged(
            hashes.view(np.int64), np.searchsorted(non_blank, lines.offsets.to_numpy())
        ),
        word_offsets,
    )


def _window_starts(line_hashes: Ragged, width: int) -> np.ndarray:
    return concat_ranges(
        line_hashes.offsets[:-1], np.maximum(line_hashes.lengths - width + 1, 0)
    )


def _winnow_fingerprints(line_hashes: Ragged, width: int) -> tuple:
    """Return the width, selected hashes, and start and length of the span each one's windows cover."""
    starts = _window_starts(line_hashes, width)
    min_positions = starts + line_hashes.values[
        starts[:, None] + np.arange(width)
    ].argmin(axis=1)
    first_windows = np.flatnonzero(run_start_mask(min_positions))
    span_lengths = np.diff(first_windows, append=len(starts)) + width - 1
    return (
        width,
        line_hashes.values[min_positions[first_windows]],
        starts[first_windows],
        span_lengths,
    )


def _find_long_runs(
    line_hashes: Ragged, word_offsets: np.ndarray, width: int, word_threshold: int
) -> tuple:
    """Return the width, hashes, starts and lengths of ``width``-line runs over ``word_threshold``."""
    starts = _window_starts(line_hashes, width)
    long_runs = np.flatnonzero(
        word_offsets[starts + width] - word_offsets[starts] > word_threshold
    )
    hashes = hash_ngrams(
        Ragged(line_hashes.values.view(np.uint64), line_hashes.offsets), width
    ).values
    return width, hashes[long_runs], starts[long_runs], np.full(len(long_runs), width)


def _expand_matches(fingerprints: DataFrame) -> DataFrame:
    """Return the content hash and ``position`` of every window with a duplicate fingerprint."""
    counts = aggregate_per_key(
        fingerprints, ["fingerprint"], F.count("*").alias("count")
    )
    matches = fingerprints.join(
        counts.where(F.col("count") > 1), "fingerprint", "left_semi"
    )
    width = F.col("width")
    start = F.col("first") + F.col("shift")
    shifted = matches.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("around") - width))
    )
    return shifted.select(
        "fingerprint",
        F.xxhash64(F.slice("around", F.col("shift") + 1, width)).alias("lines"),
        F.struct(
            *DOC_KEY_COLUMNS, start.alias("start"), (start + width).alias("end")
        ).alias("position"),
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return each document's sorted duplicate window ``spans``, excluding first occurrences."""
    join_keys = ["fingerprint", "lines"]
    earliest = aggregate_per_key(
        windows, join_keys, F.min("position").alias("earliest")
    )
    duplicates = windows.join(earliest, join_keys).where(
        F.col("position") > F.col("earliest")
    )
    spans = F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
    return duplicates.select("position.*").groupBy(*DOC_KEY_COLUMNS).agg(spans)


def _remove_line_spans(
    text: str, spans: list[list[int]]
) -> tuple[str, list[tuple[int, int]], int]:
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    lines = text.split("\n")
    non_blank = [
        index for index, line in enumerate(lines) if line.strip(_WHITESPACE_CHARS)
    ]
    runs = [(non_blank[start], non_blank[end - 1] + 1) for start, end in merged]
    boundaries = [0, *(boundary for run in runs for boundary in run), len(lines)]
    remaining_lines = [
        line
        for start, end in zip(boundaries[::2], boundaries[1::2])
        for line in lines[start:end]
    ]
    return "\n".join(remaining_lines), runs, len(lines) - len(remaining_lines)
