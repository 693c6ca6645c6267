"""Tests for resuming a checkpointed pipeline after a stage fails."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from epitally.llm.stages import run_with_checkpoints
from tests.llm.corpus import make_documents


def test_failed_run_resumes_from_last_completed_stage(spark, tmp_path):
    for name in ("corpus", "other"):
        make_documents(spark, enumerate("abcd")).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    calls = []

    def drop_first(spark, docs, data_dir):
        calls.append("drop")
        return docs.where(F.col("doc_id") > 0)

    def uppercase_text(spark, docs, data_dir):
        calls.append("shout")
        should_fail = F.lit(calls.count("shout") == 1) & (F.col("doc_id") == 3)
        text = F.when(should_fail, F.raise_error("planned stop")).otherwise(
            F.upper("text")
        )
        return docs.withColumn("text", text)

    def run(name):
        stages = [("drop", drop_first), ("shout", uppercase_text)]
        return run_with_checkpoints(
            spark, stages, f"{tmp_path}/{name}", f"{tmp_path}/work"
        ).collect()

    with pytest.raises(SparkRuntimeException, match="planned stop"):
        run("corpus")
    assert (
        sorted(run("corpus"))
        == sorted(run("corpus/"))
        == [(1, "B"), (2, "C"), (3, "D")]
    )
    assert calls == ["drop", "shout", "shout"]
    assert json.loads((tmp_path / "work" / "shout.json").read_text())["rows"] == 3
    with pytest.raises(ValueError, match="not of .*other"):
        run("other")
