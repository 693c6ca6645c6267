"""Helpers to run NumPy code on size-bounded Arrow batches and join results back to documents."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.llm.texts import run_start_mask
from epitally.operators.joins import broadcast_if_small
from epitally.session import get_shared_root, register_pickle_by_value, get_parallelism
from epitally.sources.folders import Folder

BATCH_BYTES = 2 << 20
# Process text in blocks of about this size so that the working arrays fit in the CPU cache.
BLOCK_BYTES = 256 << 10

# Composite key that identifies and orders documents; see ``build_doc_key``.
DOC_KEY_COLUMNS = ("place", "text_key")
_NULL_ID_SENTINEL = 2**63 - 1

Materializer = Callable[[DataFrame], DataFrame]


def body() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def build_doc_key() -> list[Column]:
    """Return the ``DOC_KEY_COLUMNS`` expressions: the id (nulls sort last) and the text hash.

    Rows with the same id and text are one document. Rows that share only an id are distinct.
    """
    sort_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [
        sort_id.alias("place"),
        F.xxhash64(F.col("text").cast("string")).alias("text_key"),
    ]


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"scratch_{uuid.uuid4().int}"


def join_doc_results(
    docs_df: DataFrame, results_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``results_df``, which must be unique on ``DOC_KEY_COLUMNS``, to the documents.

    Returns the joined DataFrame and the name of a new struct column, which is null for documents
    with no result. The documents are shuffled only if the results are too large to broadcast.
    """
    id_col = unique_column_name()
    hash_col = unique_column_name()
    result_col = unique_column_name()
    result_struct = F.struct(
        *(column for column in results_df.columns if column not in DOC_KEY_COLUMNS)
    )
    lookup_df = results_df.select(*DOC_KEY_COLUMNS, result_struct).toDF(
        id_col, hash_col, result_col
    )
    keyed_df = docs_df.withColumns(dict(zip((id_col, hash_col), build_doc_key())))
    joined_df = keyed_df.join(broadcast_if_small(lookup_df), [id_col, hash_col], "left")
    return joined_df.drop(id_col, hash_col), result_col


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` for a later join back to rows that may be skewed.

    Adaptive query execution splits a hot key only if both sides are shuffled for the join. Adding
    a hash to the grouping keys stops the join from reusing the aggregation's partitioning.
    """
    hash_col = unique_column_name()
    return (
        rows.groupBy(*keys, F.hash(*keys).alias(hash_col))
        .agg(*aggregates)
        .drop(hash_col)
    )


def with_arrow_columns(
    rows: DataFrame,
    schema_ddl: str,
    compute: Callable[..., Sequence],
    *inputs: Column,
    block_bytes: int | None = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by calling ``compute`` on ``inputs`` as Arrow arrays.

    Each call receives rows totalling about ``block_bytes`` of the first input, or a whole batch
    if ``block_bytes`` is None.
    """
    prepare_tasks(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            results = [
                build_record_batch(
                    arrow_schema, compute(*(column[block] for column in columns))
                )
                for block in (
                    split_into_blocks(columns[0], block_bytes)
                    if block_bytes
                    else [slice(None)]
                )
            ]
            yield pa.concat_arrays([result.to_struct_array() for result in results])
        _release_memory()

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters on its result.
    compute_udf = F.arrow_udf(apply, spark_schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = unique_column_name()
    rows = rows.withColumn(result_col, compute_udf(input_struct)).drop(
        *spark_schema.names
    )
    return rows.select("*", f"{result_col}.*").drop(result_col)


def map_batches(
    rows: DataFrame,
    schema_ddl: str,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches.

    ``transform`` must yield sequences of columns that match ``schema_ddl``.
    """
    prepare_tasks(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield build_record_batch(arrow_schema, columns)
        _release_memory()

    apply.__name__ = transform.__name__
    return rows.mapInArrow(apply, spark_schema)


def build_record_batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    """Build a batch from lists, NumPy or Arrow arrays, reinterpreting NumPy uint64 as int64."""

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(data_type)
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        return pa.array(values, data_type)

    arrays = [
        to_arrow_array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def split_into_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices of whole texts whose start offsets are within ``block_bytes`` of each other."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // block_bytes)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def chunk_by_size(items: Iterable, limit: int, size: Callable = len) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by the integer column ``key``.

    Each group is buffered in memory, so the caller must bound the group size.
    """
    buffer: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(run_start_mask(keys)).tolist()
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            current_key = keys[start]
            buffer.append(batch[start:end])
    if buffer:
        yield pa.concat_batches(buffer)


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the code with each task and cap the Arrow batch size unless it is already configured.

    Spark's default of 10,000 rows or 64 MB a batch is too large for long texts on small executors.
    """
    register_pickle_by_value()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort each partition by ``key``, for work that is CPU-heavy at any data size.

    The partition count comes from the session and should scale with the corpus.
    """
    return rows.repartition(
        get_parallelism(rows.sparkSession), key
    ).sortWithinPartitions(key)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage as Parquet and reads it back.

    The tables survive executor loss but are deleted when the context exits, so any result used
    afterwards must be checkpointed. Shuffle files are not needed once a table is written, so eager
    shuffle cleanup is enabled within the context unless the session already configures it.
    """
    cleanup_conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    was_unset = spark.conf.get(cleanup_conf_key, None) is None
    folder = Folder(spark, get_shared_root(spark))
    scratch_dir = f"{folder.path}/{folder.make(f'epitally-{uuid.uuid4().hex}')}"

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        if was_unset:
            spark.conf.set(cleanup_conf_key, True)
        yield materialize
    finally:
        if was_unset:
            spark.conf.unset(cleanup_conf_key)
        folder.remove_made()


def _release_memory() -> None:
    """Release unused memory so that reused workers do not retain a task's peak allocation."""
    pa.default_memory_pool().release_unused()
    # Trim the C library's heap, where NumPy allocates its arrays.
    pa.system_memory_pool().release_unused()
