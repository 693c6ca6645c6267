"""Exact substring deduplication: remove long substrings that occur earlier in the corpus.

A *window* is a substring of the minimum length. A Burrows-Wheeler transform of the whole corpus
would not fit in one task, so identical windows are co-located first:

1. Compute each window's anchor (minimizer), the minimum hash of its substrings. Identical windows
   have the same anchor, so a window whose anchor occurs only once cannot be a duplicate.
2. Merge the remaining adjacent windows into segments and shuffle them by leader, the text chunk
   that represents their anchor.
3. Transform each tile (group of segments) and find its duplicates with ``burrows_wheeler``.
4. Split any leader with more than one tile of data across several tiles. The first occurrences in
   each go through another pass, anchored by the whole window, until no leader needs splitting.
"""

from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.llm.frames import (
    DOC_KEY_COLUMNS,
    Materializer,
    join_doc_results,
    repartition_and_sort,
    build_doc_key,
    map_batches,
    scratch_tables,
    with_arrow_columns,
)
from epitally.llm.segments import POSITION_COLUMNS, DedupPass, cut_segments
from epitally.llm.sharing import assign_shared_key_leaders
from epitally.operators.joins import broadcast_if_small

TILE_BYTES = 1 << 20


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a ``min_length``-byte substring that also starts earlier,
    either in the same document or in one with a smaller id. Occurrences may overlap, never cross
    documents, and are matched against the original input. ``kept`` is binary because a span may end
    mid-character. A task transforms at most about ``tile_bytes`` at a time.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Rows with the
    same id and text count as one document and get identical results; rows with the same id but
    different text are ordered by text hash.
    Empty input returns an empty DataFrame. Existing columns are kept unless an output column has
    the same name.
    """
    if not 0 < 3 * min_length <= tile_bytes:
        raise ValueError(
            "min_length must be positive and at most a third of tile_bytes."
        )
    text_bytes = F.col("text").cast("string").cast("binary")
    fragments = docs.select(
        *build_doc_key(),
        F.lit(0).cast("long").alias("offset"),
        text_bytes.alias("bytes")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        repeats = []
        for pass_number in count():
            result = _run_pass(
                fragments, DedupPass(pass_number, min_length, tile_bytes), materialize
            )
            repeats.append(result.where(F.col("bytes").isNull()))
            fragments = result.where(F.col("bytes").isNotNull()).drop("end")
            if fragments.isEmpty():
                break
        span = F.array("offset", "end")
        repeats_by_doc = reduce(DataFrame.union, repeats).groupBy(*DOC_KEY_COLUMNS)
        joined, result_col = join_doc_results(
            docs, repeats_by_doc.agg(F.sort_array(F.collect_list(span)).alias("spans"))
        )
    schema = "n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"
    spans = F.col(result_col)["spans"]
    return with_arrow_columns(
        joined, schema, _remove_spans, text_bytes, spans, block_bytes=None
    ).drop(result_col)


def _run_pass(
    fragments: DataFrame, dedup_pass: DedupPass, materialize: Materializer
) -> DataFrame:
    """Return ``[offset, end)`` spans. ``bytes`` is null for duplicates and set if unresolved."""
    fragments = fragments.withColumn("source", F.xxhash64(*POSITION_COLUMNS))
    schema = "key long, role byte, source long, first int, windows int"
    anchors = materialize(
        map_batches(
            fragments.select("source", "bytes"), schema, dedup_pass.find_anchors
        )
    )
    shared_runs = assign_shared_key_leaders(
        anchors, F.xxhash64("source", _chunk_index(dedup_pass)), materialize
    )
    routes = broadcast_if_small(
        _assign_segments_to_tiles(
            materialize(_merge_runs_into_segments(shared_runs, dedup_pass)), dedup_pass
        )
    )
    schema = "tile long, place long, text_key long, offset long, bytes binary"
    segments = map_batches(fragments.join(routes, "source"), schema, cut_segments)
    schema = "place long, text_key long, offset long, end long, bytes binary"
    return materialize(
        map_batches(
            repartition_and_sort(segments.distinct(), "tile"),
            schema,
            dedup_pass.find_repeats,
        )
    )


def _merge_runs_into_segments(runs: DataFrame, dedup_pass: DedupPass) -> DataFrame:
    """Merge adjacent or duplicate runs with the same chunk and leader into one segment."""
    runs = runs.withColumn("piece", _chunk_index(dedup_pass))
    by_chunk = Window.partitionBy("source", "piece").orderBy("first")
    end = F.col("first") + F.col("windows")
    continues_segment = (F.lag(end).over(by_chunk) >= F.col("first")) & (
        F.lag("leader").over(by_chunk) == F.col("leader")
    )
    with_starts = runs.withColumn(
        "start", F.when(continues_segment, None).otherwise(F.col("first"))
    )
    return (
        with_starts.withColumn("start", F.max("start").over(by_chunk))
        .groupBy("source", "piece", "leader", "start")
        .agg((F.max(end) + dedup_pass.min_length - 1).alias("end"))
    )


def _assign_segments_to_tiles(segments: DataFrame, dedup_pass: DedupPass) -> DataFrame:
    """Build each source's ``routes`` of segment bounds and tile ids. Odd ids mark split leaders."""
    n_tiles = F.ceil(
        F.sum(F.col("end") - F.col("start")) / dedup_pass.tile_bytes
    ).alias("tiles")
    skewed_leaders = segments.groupBy("leader").agg(n_tiles).where(F.col("tiles") > 1)
    segments = segments.join(
        broadcast_if_small(skewed_leaders), "leader", "left"
    ).fillna({"tiles": 1})
    salt = F.pmod(
        F.xxhash64("source", "start", F.lit(dedup_pass.number)), F.col("tiles")
    )
    tile = F.shiftleft(F.xxhash64("leader", salt), 1) + (F.col("tiles") > 1).cast("int")
    route = F.array(F.shiftleft(F.col("start").cast("long"), 32) + F.col("end"), tile)
    return segments.groupBy("source").agg(
        F.flatten(F.collect_list(route)).alias("routes")
    )


def _chunk_index(dedup_pass: DedupPass) -> Column:
    return F.floor(F.col("first") / dedup_pass.piece)


def _remove_spans(texts: pa.Array, repeats: pa.Array):
    results = []
    for text, spans in zip(texts.fill_null(b"").to_pylist(), repeats.to_pylist()):
        merged = []
        for start, end in spans or ():
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(merged[-1][1], end)
            else:
                merged.append((start, end))
        boundaries = [0, *(boundary for span in merged for boundary in span), len(text)]
        kept = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results.append((len(text), len(text) - len(kept), merged, kept))
    return list(zip(*results))
