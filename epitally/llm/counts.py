"""Aggregate hashed feature counts over a corpus into fixed-size histograms."""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.frames import split_into_blocks, chunk_by_size, map_batches
from epitally.llm.texts import Ragged, to_binary_array

# Each task emits its histograms in stripes of this many buckets, which are summed in parallel.
_STRIPE_SIZE = 1 << 11
# Number of features to buffer before updating the histogram.
_FLUSH_THRESHOLD = 1 << 20


def count_buckets_by_label(
    texts_df: DataFrame,
    extract_buckets: Callable[[pa.Array], np.ndarray],
    num_labels: int,
    num_buckets: int,
) -> np.ndarray:
    """Return bucket counts per label as an array of shape ``(num_labels, num_buckets)``.

    ``texts_df`` must have a zero-based ``label`` column and a ``text`` column. ``extract_buckets``
    maps a block of texts to bucket indices, and ``num_buckets`` must be a power of two. Each task
    pre-aggregates its rows before the shuffle, so frequent features and labels cause no skew.
    Only the totals are collected to the driver.
    """
    stripe_size = min(_STRIPE_SIZE, num_buckets)

    def count_features(batches):
        histograms = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in batches:
            for label in pc.unique(batch["label"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for chunk in chunk_by_size(
                    (
                        extract_buckets(texts[block])
                        for block in split_into_blocks(texts)
                    ),
                    _FLUSH_THRESHOLD,
                ):
                    histograms[label] += np.bincount(
                        np.concatenate(chunk), minlength=num_buckets
                    )
        offsets = np.arange(0, num_buckets + 1, stripe_size)
        for label, histogram in histograms.items():
            downcast_counts = histogram.astype(np.min_scalar_type(histogram.max()))
            yield label * num_buckets + offsets[:-1], to_binary_array(
                Ragged(downcast_counts, offsets)
            )

    def sum_stripes(batches):
        sums = defaultdict(lambda: np.zeros(stripe_size, np.uint64))
        for batch in batches:
            for start, counts in zip(
                batch["start"].to_pylist(), batch["counts"].to_pylist()
            ):
                sums[start] += np.frombuffer(counts, f"u{len(counts) // stripe_size}")
        yield list(sums), [total.tobytes() for total in sums.values()]

    schema_ddl = "start long, counts binary"
    stripes_df = map_batches(
        texts_df.select("label", "text"), schema_ddl, count_features
    )
    totals = np.zeros(num_labels * num_buckets, np.int64)
    for row in map_batches(
        stripes_df.repartition(F.col("start")), schema_ddl, sum_stripes
    ).collect():
        totals[row.start : row.start + stripe_size] = np.frombuffer(
            row.counts, np.int64
        )
    return totals.reshape(num_labels, num_buckets)
