"""Tests for operator scalability: bounded batches, skew handling and fault-tolerant tables."""

from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from epitally.llm import frames
from epitally.llm.counts import count_buckets_by_label
from epitally.llm.decontamination import drop_contaminated
from epitally.llm.line_dedup import remove_repeated_lines
from epitally.llm.personal_data import find_personal_data
from epitally.llm.sharing import assign_key_roles, assign_shared_key_leaders
from epitally.llm.texts import to_utf8_bytes
from tests.llm.corpus import make_documents, random_text


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_map_batches_limits_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        yield [[batch.nbytes for batch in batches]]

    texts = spark.range(0, 100, numPartitions=1).select(F.repeat(F.lit("x"), 100_000))
    sizes_df = frames.map_batches(texts.toDF("text"), "size long", get_batch_sizes)
    sizes = [row.size for row in sizes_df.collect()]
    assert sum(sizes) >= 10_000_000 and max(sizes) <= frames.BATCH_BYTES + 200_000


def test_bucket_counts_cover_all_partitions_and_labels(spark):
    df = spark.range(0, 3000, numPartitions=3).select((F.col("id") % 2).alias("label"))
    texts = df.withColumn("text", F.when(F.col("label") == 0, "aab").otherwise("c"))
    counts = count_buckets_by_label(
        texts, lambda batch: to_utf8_bytes(batch).values, 3, 256
    )
    assert counts[:, 97:100].tolist() == [[3000, 1500, 0], [0, 0, 1500], [0, 0, 0]]


def test_join_with_per_key_aggregate_uses_skew_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    df = session.range(20_000).withColumn("key", F.least("id", F.lit(9)))
    joined = df.join(frames.aggregate_per_key(df, ["key"], F.min("id")), "key")
    assert len(joined.collect()) == 20_000 and "SortMergeJoin(skew=true)" in plan_of(
        joined
    )


def test_keys_shared_within_or_across_batches_get_one_leader(spark):
    batches = [{1: 7, 2: 7, 3: 8, 4: 9, 5: 6, 6: 6}, {0: 8, 7: 7, 8: 5}]
    entries = [
        (owner, key, int(role))
        for batch in batches
        for (owner, key), role in zip(
            batch.items(), assign_key_roles(np.array(list(batch.values())))
        )
    ]
    df = spark.createDataFrame(entries, "owner long, key long, role byte")
    with frames.scratch_tables(spark) as materialize:
        leaders = dict(
            assign_shared_key_leaders(
                materialize(df), F.col("owner"), materialize
            ).collect()
        )
    assert leaders == {1: 1, 2: 1, 7: 1, 0: 0, 3: 0, 5: 5, 6: 5}


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with frames.scratch_tables(spark) as materialize:
        file = Path(urlsplit(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.parent.exists()


def test_result_survives_loss_of_shuffle_output_and_cached_blocks(spark):
    result = remove_repeated_lines(
        make_documents(spark, [(1, "a\nb"), (2, "b\nc")]), min_run=1
    )
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert [row.text for row in sorted(result.collect())] == ["a\nb", "c"]


def test_small_benchmark_needs_one_scan_and_no_shuffle(spark, plan_of):
    benchmark = make_documents(spark, [(1, random_text(1, 20))]).toDF("item_id", "text")
    plan = plan_of(drop_contaminated(make_documents(spark, [(1, "text")]), benchmark))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_finds_personal_data_without_python_workers(spark, monkeypatch):
    monkeypatch.delattr(frames, "prepare_tasks")
    # The email address is synthetic.
    docs = spark.sql("SELECT 1 AS doc_id, 'x@example.org' AS text")
    assert find_personal_data(docs).first().findings == [("email", 0, 13, 1.0)]
