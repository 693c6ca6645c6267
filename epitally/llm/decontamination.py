"""Detect verbatim or edited benchmark items in documents by shingle overlap.

Candidates are found by prefix filtering. An item's anchors are its highest-weight shingles, chosen
so that the remaining shingles cannot reach the similarity threshold. Every match therefore contains
an anchor, wherever it was edited. Each document shingle is looked up in the anchors, and hits are
verified against all item-sized windows. A benchmark that fits in one shard is broadcast and needs
a single scan; a larger one is joined on anchors.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from epitally.llm.counts import count_buckets_by_label
from epitally.llm.frames import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    split_into_blocks,
    body,
    unique_column_name,
    build_doc_key,
    map_batches,
    scratch_tables,
    with_arrow_columns,
)
from epitally.llm.texts import (
    ALNUM_TOKEN_CLASSES,
    Ragged,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    hash_tokens,
)
from epitally.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
PASSAGE_WORDS = 400

_WEIGHT_BUCKETS = 1 << 18
_MAX_WORD_WEIGHT = 15
_ANCHOR_SLOTS = 1 << 19

_LEAKS_SCHEMA = (
    "struct<leaks array<struct<item_id long, similarity double, first_word long>>>"
)


class _Passage(NamedTuple):
    """All or part of a benchmark item.

    ``span`` is the search window's length in shingles. ``shingles`` is sorted and distinct.
    """

    item_id: int | None
    span: int
    shingles: np.ndarray
    weights: np.ndarray


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_similarity: float = 0.8,
    shard_words: int = 50_000,
) -> DataFrame:
    """Add ``leaks``: the ``item_id``, ``similarity`` and ``first_word`` of each item in ``text``.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. Similarity is the
    fraction of an item's distinct five-word shingles found in a window, each weighted by the
    rarity of its words in the benchmark. Windows are padded by an eighth of the item's length at
    each end to allow for inserted words. No window that reaches ``min_similarity`` is missed. The
    best window is reported for each item, with ties going to the earliest.

    Items longer than ``PASSAGE_WORDS`` are split into equal passages, and a match on any passage
    counts. A benchmark of up to about ``shard_words`` words is broadcast. A larger one stays on the
    executors and is joined to the document shingles, taking two corpus scans regardless of size.

    Texts are not truncated. Null or empty texts have no leaks, and items shorter than one shingle
    never match. Duplicate rows get identical results. Items with the same id, including null, are
    reported as one item. Document ids may be null or duplicated. Empty input gives empty output.
    Other columns are preserved unless an output column has the same name.
    """
    annotated_df, result_col = _with_leaks(
        docs_df, benchmark_df, min_similarity, shard_words
    )
    return annotated_df.withColumn(
        "leaks", F.coalesce(F.col(result_col)["leaks"], F.array())
    ).drop(result_col)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_similarity: float = 0.8,
    shard_words: int = 50_000,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a leak, leaving the rest unchanged."""
    annotated_df, result_col = _with_leaks(
        docs_df, benchmark_df, min_similarity, shard_words
    )
    return annotated_df.where(F.col(result_col).isNull()).drop(result_col)


def _with_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, min_similarity: float, shard_words: int
) -> tuple[DataFrame, str]:
    """Add a struct column of ``leaks`` (null if none); return the DataFrame and column name."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), body().alias("text")
    ).distinct()
    result_col = unique_column_name()
    with scratch_tables(docs_df.sparkSession) as materialize:
        items_df = materialize(items_df)
        passages_df = materialize(
            _build_passage_table(
                items_df, _compute_word_weights(items_df), min_similarity
            )
        )
        (total_words,) = passages_df.agg(
            F.sum(F.size("shingles") + SHINGLE_WORDS - 1)
        ).first()
        if (total_words or 0) > shard_words:
            return (
                _search_by_join(docs_df, result_col, passages_df, min_similarity),
                result_col,
            )
        shard = [
            _row_to_passage(row)
            for row in passages_df.select(*_Passage._fields).collect()
        ]
        return (
            _search_by_broadcast(docs_df, result_col, shard, min_similarity),
            result_col,
        )


def _hash_words(texts: pa.Array) -> Ragged:
    return hash_tokens(pc.utf8_lower(texts), ALNUM_TOKEN_CLASSES)


def _to_weight_buckets(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & np.uint64(_WEIGHT_BUCKETS - 1)).view(np.int64)


def _compute_word_weights(items_df: DataFrame) -> np.ndarray:
    """Return a capped inverse-frequency weight per word bucket: ``1 + log2(max_count / count)``."""
    labelled_df = items_df.withColumn("label", F.lit(0))
    counts = (
        count_buckets_by_label(
            labelled_df,
            lambda texts: _to_weight_buckets(_hash_words(texts).values),
            1,
            _WEIGHT_BUCKETS,
        )[0]
        + 1
    )
    return np.minimum(1 + np.log2(counts.max() / counts), _MAX_WORD_WEIGHT).astype(
        np.uint8
    )


def _hash_shingles(word_hashes: Ragged) -> Ragged:
    hashes, offsets = hash_ngrams(word_hashes, SHINGLE_WORDS)
    return Ragged(hashes.view(np.int64), offsets)


def _split_into_passages(
    item_id: int | None, word_hashes: np.ndarray, word_weights: np.ndarray
) -> Iterator[_Passage]:
    """Split an item into equal passages, yielding nothing if it is shorter than one shingle."""
    if len(word_hashes) < SHINGLE_WORDS:
        return
    for chunk in np.array_split(word_hashes, -(-len(word_hashes) // PASSAGE_WORDS)):
        all_shingles = _hash_shingles(
            Ragged(chunk, lengths_to_offsets([len(chunk)]))
        ).values
        shingles, first_indices = np.unique(all_shingles, return_index=True)
        shingle_weights = np.convolve(
            word_weights[_to_weight_buckets(chunk)],
            np.ones(SHINGLE_WORDS, np.int64),
            "valid",
        )
        yield _Passage(
            item_id,
            len(all_shingles) + 2 * (len(chunk) // 8),
            shingles,
            shingle_weights[first_indices],
        )


def _select_anchors(passage: _Passage, min_similarity: float) -> np.ndarray:
    """Return the top-weighted shingles, of which a window needs one to reach ``min_similarity``."""
    order = np.argsort(passage.weights, kind="stable")
    cumulative_fraction = np.cumsum(passage.weights[order]) / passage.weights.sum()
    return passage.shingles[order[cumulative_fraction >= min_similarity]]


def _build_passage_table(
    items_df: DataFrame, word_weights: np.ndarray, min_similarity: float
) -> DataFrame:
    """Return one row per passage, with its ``anchors`` and a surrogate key, ``number``.

    The key is only stable once the result is materialized.
    """

    def split_items(batches):
        for batch in batches:
            for block in split_into_blocks(batch["text"]):
                items = zip(
                    batch["item_id"][block].to_pylist(),
                    _hash_words(batch["text"][block]).rows(),
                )
                passages = [
                    passage
                    for item in items
                    for passage in _split_into_passages(*item, word_weights)
                ]
                if passages:
                    yield *zip(*passages), [
                        _select_anchors(passage, min_similarity) for passage in passages
                    ]

    passage_ddl = "item_id long, span int, shingles array<long>, weights array<long>"
    passages_df = map_batches(
        items_df, f"{passage_ddl}, anchors array<long>", split_items
    )
    return passages_df.withColumn("number", F.monotonically_increasing_id())


def _row_to_passage(row: Row | dict) -> _Passage:
    shingles = np.array(row["shingles"], np.int64)
    weights = np.array(row["weights"], np.int64)
    return _Passage(row["item_id"], row["span"], shingles, weights)


def _search_by_join(
    docs_df: DataFrame, result_col: str, passages_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Add each row's leaks as ``result_col`` by joining to a passage table of any size."""

    def extract_shingles(batches):
        for batch in batches:
            for block in split_into_blocks(batch["text"]):
                values, offsets = _hash_shingles(_hash_words(batch["text"][block]))
                shingle_lists = pa.LargeListArray.from_arrays(offsets, values)
                yield *(
                    batch[column][block] for column in DOC_KEY_COLUMNS
                ), shingle_lists

    def verify_candidates(texts: pa.Array, candidates: pa.Array):
        pairs = zip(
            _hash_shingles(_hash_words(texts)).rows(),
            (passages.as_py() for passages in candidates),
        )
        return [
            [
                passages
                and _find_text_leaks(
                    shingles, map(_row_to_passage, passages), min_similarity
                )
                for shingles, passages in pairs
            ]
        ]

    schema_ddl = "place long, text_key long, shingles array<long>"
    shingle_lists_df = map_batches(
        docs_df.select(*build_doc_key(), body().alias("text")),
        schema_ddl,
        extract_shingles,
    )
    shingles_df = shingle_lists_df.select(
        *DOC_KEY_COLUMNS, F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    anchors_df = broadcast_if_small(
        passages_df.select("number", F.explode("anchors").alias("shingle"))
    )
    hits_df = (
        shingles_df.join(anchors_df, "shingle")
        .drop("shingle")
        .distinct()
        .join(passages_df, "number")
    )
    passages_agg = F.collect_list(F.struct(*_Passage._fields)).alias("passages")
    joined_df, hits_col = join_doc_results(
        docs_df, hits_df.groupBy(*DOC_KEY_COLUMNS).agg(passages_agg)
    )
    candidates = F.col(hits_col)["passages"]
    text = F.when(candidates.isNotNull(), body())
    return with_arrow_columns(
        joined_df, f"{result_col} {_LEAKS_SCHEMA}", verify_candidates, text, candidates
    ).drop(hits_col)


def _search_by_broadcast(
    docs_df: DataFrame, result_col: str, shard: list[_Passage], min_similarity: float
) -> DataFrame:
    """Add each row's leaks as ``result_col`` by broadcasting the passages and their anchors."""
    anchor_arrays = [_select_anchors(passage, min_similarity) for passage in shard]
    all_anchors = Ragged(
        np.concatenate([np.zeros(0, np.int64), *anchor_arrays]),
        lengths_to_offsets(list(map(len, anchor_arrays))),
    )
    order = np.argsort(all_anchors.values)
    anchor_index = (
        list(map(tuple, shard)),
        all_anchors.values[order],
        all_anchors.owners()[order],
    )
    broadcast_index = docs_df.sparkSession.sparkContext.broadcast(anchor_index)

    def find_leaks(texts: pa.Array):
        passages, anchors, passage_indices = broadcast_index.value
        shingles = _hash_shingles(_hash_words(texts))
        leaks = [None] * len(texts)
        shingles_by_text = shingles.rows()
        for text_index, anchor_positions in _find_anchor_matches(shingles, anchors):
            candidates = (
                _Passage(*passages[i])
                for i in np.unique(passage_indices[anchor_positions])
            )
            leaks[text_index] = _find_text_leaks(
                shingles_by_text[text_index], candidates, min_similarity
            )
        return [leaks]

    return with_arrow_columns(
        docs_df, f"{result_col} {_LEAKS_SCHEMA}", find_leaks, body()
    )


def _find_anchor_matches(
    shingles: Ragged, anchors: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matching text's index and the positions of its hits in the sorted ``anchors``."""
    # Prefilter with a bitmap: most shingles map to an empty slot and skip the binary search.
    is_occupied = np.zeros(_ANCHOR_SLOTS, bool)
    is_occupied[anchors & (_ANCHOR_SLOTS - 1)] = True
    candidates = shingles.where(is_occupied[shingles.values & (_ANCHOR_SLOTS - 1)])
    matches = candidates.where(_find_equal_ranges(anchors, candidates.values)[1] > 0)
    for text_index, text_matches in enumerate(matches.rows()):
        if len(text_matches):
            yield text_index, concat_ranges(
                *_find_equal_ranges(anchors, np.unique(text_matches))
            )


def _find_equal_ranges(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each target in ``sorted_values``."""
    starts = np.searchsorted(sorted_values, targets)
    return starts, np.searchsorted(sorted_values, targets, "right") - starts


def _find_text_leaks(
    text_shingles: np.ndarray, candidates: Iterable[_Passage], min_similarity: float
) -> tuple | None:
    """Return a struct with the best window of each item found in a text, or None if none match."""
    order = np.argsort(text_shingles, kind="stable")
    sorted_shingles = text_shingles[order]
    leaks_by_item = defaultdict(list)
    for passage in candidates:
        starts, counts = _find_equal_ranges(sorted_shingles, passage.shingles)
        if passage.weights[counts > 0].sum() / passage.weights.sum() >= min_similarity:
            shingle_positions = Ragged(
                order[concat_ranges(starts, counts)], lengths_to_offsets(counts)
            )
            similarity, first_word = _find_best_window(passage, shingle_positions)
            if similarity >= min_similarity:
                leaks_by_item[passage.item_id].append(
                    (passage.item_id, similarity, first_word)
                )
    best_leaks = [
        max(item_leaks, key=lambda leak: (leak[1], -leak[2]))
        for item_leaks in leaks_by_item.values()
    ]
    return (sorted(best_leaks, key=_nulls_first_key),) if best_leaks else None


def _nulls_first_key(leak: tuple) -> tuple:
    return leak[0] is not None, leak[0]


def _find_best_window(
    passage: _Passage, shingle_positions: Ragged
) -> tuple[float, int]:
    """Return the similarity and first word index of the best-matching window.

    ``shingle_positions`` lists each shingle's positions in the text in ascending order. Only
    windows that start at a shared shingle are tried, since advancing a window to its first shared
    shingle never lowers its score. To avoid double counting, an occurrence contributes only to
    windows that do not contain the previous occurrence of the same shingle.
    """
    positions = shingle_positions.values
    shingle_indices = shingle_positions.owners()
    prev_positions = np.where(
        run_start_mask(shingle_indices), -1, np.roll(positions, 1)
    )
    starts = np.sort(positions)
    weights = passage.weights[shingle_indices]
    added_weights, removed_weights = (
        np.bincount(
            np.searchsorted(starts, boundary, "right"), weights, len(starts) + 1
        )
        for boundary in (
            np.maximum(prev_positions, positions - passage.span),
            positions,
        )
    )
    overlap = np.cumsum(added_weights - removed_weights)
    return float(overlap.max() / passage.weights.sum()), int(starts[overlap.argmax()])
