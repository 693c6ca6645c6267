"""Exact Jaccard self-join of documents on word shingles, grouped into connected components.

1. Deduplicate identical shingle sets and assign routing keys to each set (see ``shingles``).
2. Group sets that share a key into a block, and split each block into tiles of bounded size.
3. Self-join each tile with a signature tree, which returns a spanning forest instead of all pairs.
4. For blocks that were split, compare the sets outside the largest component with all of the
   block's tiles. No edge is missed, and the cost stays linear for huge near-duplicate clusters.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.llm.components import find_connected_components
from epitally.llm.counts import count_buckets_by_label
from epitally.llm.frames import (
    DOC_KEY_COLUMNS,
    Materializer,
    join_doc_results,
    split_into_blocks,
    body,
    repartition_and_sort,
    build_doc_key,
    map_batches,
    aggregate_per_key,
    scratch_tables,
    iter_sorted_groups,
    with_arrow_columns,
)
from epitally.llm.sharing import assign_key_roles, assign_shared_key_leaders
from epitally.llm.shingles import (
    FREQUENCY_BUCKETS,
    SimilarityConfig,
    compute_frequency_levels,
    compute_set_ids,
)
from epitally.llm.signature_tree import cluster_similar_sets
from epitally.llm.texts import to_binary_array, lengths_to_offsets
from epitally.operators.joins import broadcast_if_small
from epitally.session import checkpoint_to_shared_root

SLICE_BYTES = 2 << 20
# Bytes added to each text's estimated size. This also bounds the number of sets per tile.
_TEXT_OVERHEAD = 1000


def find_similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest document id in the row's connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A text's set contains its distinct
    shingles, or a single shingle of all its words if it is too short. Two texts match if their
    sets' Jaccard similarity is greater than or equal to the threshold. Shingles are compared by
    64-bit hash. A task holds two slices, each about ``slice_bytes`` of text or one longer text.

    A null or blank text has no shingles and forms its own component. Duplicate rows get identical
    results, and rows that share only an id are separate documents. Rows with a null id are matched
    normally; ``component_id`` is null only if the component has no non-null id. Other columns are
    ignored, and empty input produces empty output.
    """
    groups = _assign_groups(docs, similarity, slice_bytes)
    return groups.select(
        "own.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_similarity_groups``.

    All columns are preserved. If several rows share that id and text, an arbitrary one is kept.
    """
    dedup_flags = (
        _assign_groups(docs, similarity, SLICE_BYTES)
        .groupBy(*(f"own.{name}" for name in DOC_KEY_COLUMNS))
        .agg(
            F.every(F.col("own") == F.col("first")).alias("stays"),
            F.count("*").alias("rows"),
        )
        .where(~F.col("stays") | (F.col("rows") > 1))
    )
    dedup_flags = checkpoint_to_shared_root(dedup_flags.drop("rows"))
    flagged_docs, flag_col = join_doc_results(docs, dedup_flags)
    deduped = flagged_docs.where(F.col(flag_col).isNull())
    if not dedup_flags.where("stays").isEmpty():
        deduped = deduped.union(
            flagged_docs.where(F.col(flag_col)["stays"]).dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduped.drop(flag_col)


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, slice_bytes: int
) -> DataFrame:
    """Assign each row to a similarity group.

    Returns ``n_shingles`` and two structs of document key and id: ``own`` for the row itself and
    ``first`` for its group's representative.
    """
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be from 1 to 100 percent."
        )
    with scratch_tables(docs.sparkSession) as store:
        profiles = store(_build_set_profiles(docs, similarity))
        shingle_sets = store(
            profiles.where(F.col("n_shingles") > 0)
            .groupBy("set_id", "n_shingles")
            .agg(F.min("own").alias("first"), F.max("n_bytes").alias("n_bytes"))
        )
        members = store(_find_block_members(profiles, shingle_sets, store))
        joiner = _TileJoiner(
            store(_get_member_texts(docs, members)), similarity, slice_bytes, store
        )
        roots = joiner.roots(members).toDF("set_id", "root")

        components = shingle_sets.join(roots, "set_id", "left").withColumn(
            "root", F.coalesce("root", "set_id")
        )
        representatives = aggregate_per_key(
            components, ["root"], F.min("first").alias("first")
        )
        set_groups = components.select("set_id", "root").join(representatives, "root")
        doc_groups = profiles.join(set_groups, "set_id", "left")
        return checkpoint_to_shared_root(
            doc_groups.select(
                "own", "n_shingles", F.coalesce("first", "own").alias("first")
            )
        )


def _build_set_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count key frequencies, then compute each row's shingle set id, size and routing keys."""
    texts = docs.select(
        F.struct(*build_doc_key(), "doc_id").alias("own"), body().alias("text")
    )
    labelled_texts = texts.withColumn("label", F.lit(0))
    (counts,) = count_buckets_by_label(
        labelled_texts, similarity.key_buckets, 1, FREQUENCY_BUCKETS
    )
    frequency_levels = docs.sparkSession.sparkContext.broadcast(
        compute_frequency_levels(counts)
    )

    def profile_batch(batch: pa.Array):
        set_ids, sizes, routing_keys = [], [], []
        for block in split_into_blocks(batch):
            shingle_sets = similarity.sets(batch[block])
            set_ids.append(to_binary_array(compute_set_ids(shingle_sets)))
            sizes.append(shingle_sets.lengths)
            routing_keys.append(
                similarity.routing_keys(shingle_sets, frequency_levels.value)
            )
        keys = np.concatenate([block_keys.values for block_keys in routing_keys]).view(
            np.int64
        )
        offsets = lengths_to_offsets(
            np.concatenate([block_keys.lengths for block_keys in routing_keys])
        )
        list_arrays = (
            pa.LargeListArray.from_arrays(offsets, values)
            for values in (keys, assign_key_roles(keys))
        )
        return pa.concat_arrays(set_ids), np.concatenate(sizes), *list_arrays

    schema = "set_id binary, n_shingles long, key array<long>, role array<byte>"
    sized_texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return with_arrow_columns(
        sized_texts, schema, profile_batch, F.col("text"), block_bytes=None
    ).drop("text")


def _find_block_members(
    profiles: DataFrame, shingle_sets: DataFrame, store: Materializer
) -> DataFrame:
    """Return the sets in each multi-set block, with the block's ``leader`` and total ``weight``."""
    owner = F.xxhash64("set_id").alias("owner")
    entries = profiles.select(owner, F.arrays_zip("key", "role").alias("entries"))
    leaders = assign_shared_key_leaders(
        entries.select("owner", F.inline("entries")), F.col("owner"), store
    )
    members = leaders.distinct().join(shingle_sets.select("*", owner), "owner")
    block_sizes = aggregate_per_key(
        members,
        ["leader"],
        F.sum(_estimate_text_size()).alias("weight"),
        F.count("*").alias("n"),
    )
    return members.join(block_sizes.where(F.col("n") > 1).drop("n"), "leader")


def _get_member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one representative text for each set that belongs to a block."""
    member_keys = members.select(
        "set_id", *(f"first.{name}" for name in DOC_KEY_COLUMNS)
    ).distinct()
    texts = docs.select(*build_doc_key(), body().alias("text"))
    return (
        texts.join(broadcast_if_small(member_keys), [*DOC_KEY_COLUMNS])
        .select("set_id", "text")
        .distinct()
    )


def _estimate_text_size() -> Column:
    return F.col("n_bytes") + _TEXT_OVERHEAD


class _TileJoiner:
    """Splits blocks into tiles and runs a similarity self-join on each tile."""

    def __init__(
        self,
        texts: DataFrame,
        similarity: SimilarityConfig,
        slice_bytes: int,
        store: Materializer,
    ):
        self._texts = texts
        self._similarity = similarity
        self._slice_bytes = slice_bytes
        self._store = store

    def roots(self, members: DataFrame) -> DataFrame:
        """Return the result of ``find_connected_components`` over all edges within blocks."""
        roots = find_connected_components(
            self._links(self._single_slices(members)), self._store
        )
        oversized_blocks = members.where(F.col("weight") > self._slice_bytes)
        if oversized_blocks.isEmpty():
            return roots
        new_edges = self._links(self._slice_pairs(oversized_blocks, roots))
        return (
            roots
            if new_edges.isEmpty()
            else find_connected_components(roots.union(new_edges), self._store)
        )

    def _single_slices(self, members: DataFrame) -> DataFrame:
        """Build one tile per slice, replicating the leader to connect a cluster across slices."""
        num_slices = self._slices(F.col("weight"))
        slice_ids = F.when(
            F.col("owner") == F.col("leader"), F.sequence(F.lit(0), num_slices - 1)
        )
        slice_ids = slice_ids.otherwise(F.array(_assign_slice(num_slices)))
        assignments = members.select(
            "leader", "set_id", F.explode(slice_ids).alias("slice")
        )
        return assignments.select(
            F.xxhash64("leader", "slice").alias("tile"),
            "set_id",
            F.col("set_id").alias("root"),
        )

    def _slice_pairs(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Build one tile per slice pair, skipping pairs within the block's largest component."""
        members = members.join(roots.toDF("set_id", "root"), "set_id", "left")
        members = self._store(members.withColumn("root", F.coalesce("root", "set_id")))
        component_sizes = members.groupBy("leader", "root").agg(
            F.sum(_estimate_text_size()).alias("weight")
        )
        largest_components = aggregate_per_key(
            component_sizes, ["leader"], F.max(F.struct("weight", "root")).alias("core")
        )
        num_core_slices = self._slices(F.col("core.weight"))
        num_other_slices = self._slices(F.col("weight") - F.col("core.weight"))
        in_core = F.col("root") == F.col("core.root")
        core_slice_id = F.when(
            in_core, num_other_slices + _assign_slice(num_core_slices)
        )
        num_partners = num_other_slices + F.when(in_core, 0).otherwise(num_core_slices)
        assignments = (
            members.join(largest_components, "leader")
            .where(num_other_slices > 0)
            .withColumn(
                "slice", core_slice_id.otherwise(_assign_slice(num_other_slices))
            )
            .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        )
        tile_id = F.xxhash64(
            "leader", F.least("slice", "partner"), F.greatest("slice", "partner")
        )
        return assignments.select(tile_id.alias("tile"), "set_id", "root")

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return edges from each ``root`` to the smallest root connected to it within a tile."""
        similarity = self._similarity

        def join_tiles(batches):
            nodes, roots = [], []
            for tile in iter_sorted_groups(batches, "tile"):
                tile = tile.take(pc.sort_indices(tile["root"]))
                encoded_roots = pc.dictionary_encode(tile["root"])
                initial_labels = encoded_roots.indices.to_numpy()
                root_ids = encoded_roots.dictionary.to_pylist()
                merged_labels = cluster_similar_sets(
                    similarity.sets(tile["text"]), similarity.percent, initial_labels
                )
                for node, root in set(
                    zip(initial_labels.tolist(), merged_labels.tolist())
                ):
                    if node != root:
                        nodes.append(root_ids[node])
                        roots.append(root_ids[root])
                if len(nodes) >= 10_000:
                    yield nodes, roots
                    nodes, roots = [], []
            yield nodes, roots

        tile_texts = repartition_and_sort(
            tiles.join(self._texts, "set_id").drop("set_id"), "tile"
        )
        return self._store(
            map_batches(tile_texts, "node binary, root binary", join_tiles)
        )

    def _slices(self, size_bytes: Column) -> Column:
        return F.ceil(size_bytes / self._slice_bytes)


def _assign_slice(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "set_id"), num_slices)
