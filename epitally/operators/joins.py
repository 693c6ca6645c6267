"""Join helpers: size-checked broadcasts, Bloom filter, salted and as-of joins, and upserts."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.session import checkpoint_to_shared_root

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Number of salt buckets per join key, regardless of how many probe rows share that key.
_NUM_SALTS = 256
# Maximum number of 64-bit words in the ``few_joiner`` Bloom filter; each key sets bits in one word.
_FILTER_WORDS = 1 << 20


def is_small(rows: DataFrame, limit_bytes: int | None = None) -> bool:
    """Check whether ``rows`` fit in ``limit_bytes`` as JSON (default: the broadcast limit)."""
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return size_bytes <= (BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes)


def broadcast_if_small(rows: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if their size is at most ``limit_bytes``.

    Adaptive query execution would choose the same join, but only after shuffling the large side.
    Larger inputs get a sort-merge join hint, which lets it split skewed partitions.
    """
    rows = checkpoint_to_shared_root(rows)
    return F.broadcast(rows) if is_small(rows, limit_bytes) else rows.hint("merge")


def few_joiner(
    few: DataFrame, keys: Sequence[str], cached: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Materialize ``few`` and return a function that left-joins it to mostly unmatched rows.

    If ``few`` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only
    rows that pass the filter are shuffled for the exact join. Both sides need the same key types.
    Set ``cached`` to skip checkpointing when the caller keeps ``few`` cached.
    """
    few, join_keys = few if cached else checkpoint_to_shared_root(few), list(keys)
    if is_small(few):
        return lambda rows: rows.join(F.broadcast(few), join_keys, "left")
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48, 56)
    )
    bit_masks = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_df = few.groupBy(word_index.alias("word")).agg(
        F.bit_or(key_mask).alias("set_bits")
    )
    may_match = F.col("set_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)

    def join_with_bloom_filter(rows: DataFrame) -> DataFrame:
        probed_df = rows.withColumn("word", word_index).join(
            F.broadcast(bloom_df), "word", "left"
        )
        joined_df = (
            probed_df.where(may_match)
            .select(rows.columns)
            .join(few.hint("merge"), join_keys, "left")
        )
        unmatched_df = probed_df.where(~may_match).select(rows.columns)
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    return join_with_bloom_filter


def join_salted(
    probe_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a salted, null-safe inner join against a lookup table with one row per key.

    Salting spreads a hot key across many tasks. Lookup rows are replicated only for the salts that
    occur, so the replicated side never has more rows than ``probe_df``.
    """
    salted_df, salted_keys_df = _add_salt(probe_df, keys)
    matches_df = _join_null_safe(salted_keys_df, lookup_df, keys)
    return _join_null_safe(salted_df, matches_df, salted_keys_df.columns).drop("salt")


def join_as_of(
    probe_df: DataFrame, history_df: DataFrame, keys: Sequence[str], as_of_col: str
) -> DataFrame:
    """Join each probe row to the latest history row for its key with ``obs_date <= as_of_col``.

    History columns are null when there is no match, and keys are compared null-safely.
    ``history_df`` must have one row per key and day. Duplicate probes are looked up once per salt,
    so the date range bounds each window partition, even for hot keys.
    """
    value_cols = [name for name in history_df.columns if name not in keys]
    history_structs_df = history_df.select(
        *keys,
        F.col("obs_date").alias(as_of_col),
        F.struct(*value_cols).alias("history_row"),
    )
    salted_df, salted_keys_df = _add_salt(probe_df, [*keys, as_of_col])
    is_probe = F.col("history_row").isNull()
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(as_of_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches_df = (
        history_structs_df.unionByName(salted_keys_df, allowMissingColumns=True)
        .withColumn("found", F.last("history_row", ignorenulls=True).over(as_of_window))
        .where(is_probe)
        .select(*salted_keys_df.columns, "found.*")
    )
    return _join_null_safe(salted_df, matches_df, salted_keys_df.columns).drop("salt")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df`` by ``keys`` and return the result.

    Each side needs unique keys, which may be null. ``updates_df`` is read exactly once, as
    required for the micro-batches of a stateful stream.
    """
    union_df = target_df.withColumn("changed", F.lit(False)).unionByName(
        updates_df.select(*target_df.columns, F.lit(True).alias("changed"))
    )
    value_cols = [name for name in target_df.columns if name not in keys]
    latest_values = [F.max_by(name, "changed").alias(name) for name in value_cols]
    return union_df.groupBy(*keys).agg(*latest_values).select(*target_df.columns)


def _add_salt(probe_df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``salt`` hashed from all columns, and their distinct salted keys."""
    salted_df = probe_df.withColumn(
        "salt", F.pmod(F.xxhash64(*probe_df.columns), F.lit(_NUM_SALTS))
    )
    return salted_df, salted_df.select(*keys, "salt").distinct()


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_aliases = {name: f"right_{name}" for name in keys}
    condition = reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition).drop(
        *key_aliases.values()
    )
