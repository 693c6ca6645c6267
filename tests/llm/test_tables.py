"""Tests for when stored tables are repartitioned to the default parallelism."""

from epitally.llm import tables


def test_repartitions_only_small_tables_with_few_files(spark, tmp_path, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    for name, num_files in (("narrow", 1), ("wide", parallelism)):
        spark.range(100, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    single_file_df, multi_file_df = (
        tables.read_table(spark, str(tmp_path), name) for name in ("narrow", "wide")
    )
    repartitioned_df = tables.repartition_if_small(single_file_df)
    assert (
        repartitioned_df.rdd.getNumPartitions() == parallelism
        and sorted(repartitioned_df.collect()) == single_file_df.collect()
    )
    assert tables.repartition_if_small(multi_file_df) is multi_file_df
    monkeypatch.setattr(tables, "_ROW_GROUP_BYTES", 100)
    assert tables.repartition_if_small(single_file_df) is single_file_df
