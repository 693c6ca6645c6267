"""Run pipeline stages sequentially, each on the materialized output of the previous stage."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from epitally.llm.frames import scratch_tables
from epitally.llm.tables import read_table
from epitally.session import new_work_folder
from epitally.sources.folders import Folder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_once(spark: SparkSession, stages: Sequence[Stage], data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, keeping only the final output in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in stages)
    output_path = new_work_folder(spark)
    with scratch_tables(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, data_dir))
        final_stage(spark, docs, data_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def run_with_checkpoints(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> DataFrame:
    """Run the stages, skipping any that are already checkpointed in ``work_dir``.

    Each attempt writes to its own folder, and all folders are retained. A stage is complete once
    its ``<name>.json`` manifest records the input, output folder and row count. A checkpoint built
    from a different input raises ``ValueError``. In-place changes to input files are not detected.
    """
    work_folder = Folder(spark, work_dir)
    source = Folder(spark, data_dir).path
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        manifest_file = f"{name}.json"
        if not work_folder.contains(manifest_file):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(
                f"{work_folder.path}/{attempt_dir}"
            )
            n_rows = spark.read.parquet(f"{work_folder.path}/{attempt_dir}").count()
            work_folder.create_text(
                manifest_file,
                json.dumps({"input": source, "folder": attempt_dir, "rows": n_rows}),
            )
        manifest = json.loads(work_folder.read_text(manifest_file))
        if manifest["input"] != source:
            raise ValueError(
                f"{work_folder.path} has {name} of {manifest['input']}, not of {source}."
            )
        source = manifest["folder"]
        docs = spark.read.parquet(f"{work_folder.path}/{source}")
    return docs
