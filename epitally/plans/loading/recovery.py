"""Recovery scenarios: interrupt or reset a load on real data and return the resulting tables.

A restart is simulated with a new job instance that recovers all state from the work directory.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators.feed import list_feed_runs
from epitally.operators.slicing import filter_loaded_before
from epitally.plans.loading.daily_job import DailyJob
from epitally.plans.loading.ingest import ALL_SERIES, FeedIngest
from epitally.plans.loading.refresh import get_new_daily_rows
from epitally.plans.loading.tables import get_daily_table
from epitally.session import new_work_folder
from epitally.sources.inputs import Inputs, read_input, read_raw_tables
from epitally.sources.warehouse import Warehouse


def ingest_restart_after_stop(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Ingest all runs, interrupt the last one before it commits its cursors, then restart it."""
    warehouse_dir = work_dir or new_work_folder(spark)
    ingest = FeedIngest(Warehouse(spark, warehouse_dir))
    feed_runs = list_feed_runs(read_input(spark, inputs, "feed_responses"))
    for feed_run in feed_runs[:-1]:
        ingest.run(feed_run)
    if feed_runs:
        ingest.write_rows(ingest.parse(feed_runs[-1]))
        ingest = FeedIngest(Warehouse(spark, warehouse_dir))
        ingest.run(feed_runs[-1])
    return ingest.stacked()


def refresh_restart_after_stop(
    spark: SparkSession,
    inputs: Inputs,
    work_dir: str | None = None,
    first_run: date = date(2021, 1, 1),
    second_run: date = date(2022, 1, 1),
) -> DataFrame:
    """Load the clean table in three runs; the second is interrupted before commit and restarted.

    The first two runs read the raw tables as of their run dates; the third reads all rows.
    """
    warehouse_dir = work_dir or new_work_folder(spark)
    raw_tables = read_raw_tables(spark, inputs)

    def get_raw_as_of(cutoff_date: date) -> dict[str, DataFrame]:
        return {
            name: filter_loaded_before(df, cutoff_date)
            for name, df in raw_tables.items()
        }

    def run_refresh(
        run_no: int, source_tables: Mapping[str, DataFrame], skip_commit: bool = False
    ) -> DataFrame:
        daily_table = get_daily_table(
            Warehouse(spark, warehouse_dir), extra_columns=["run_no int"]
        )
        result = daily_table.write(
            get_new_daily_rows(daily_table, source_tables).withColumn(
                "run_no", F.lit(run_no)
            )
        )
        if not skip_commit:
            daily_table.commit(result)
        return daily_table.read().drop("yearmo")

    run_refresh(1, get_raw_as_of(first_run))
    run_refresh(2, get_raw_as_of(second_run), skip_commit=True)
    run_refresh(2, get_raw_as_of(second_run))
    return run_refresh(3, raw_tables)


def full_refresh_after_reset(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Load the tables from the earliest run, then reset and rebuild them from the latest run."""
    job = DailyJob(Warehouse(spark, work_dir), ALL_SERIES)
    if feed_runs := list_feed_runs(read_input(spark, inputs, "feed_responses")):
        job.run(feed_runs[0])
        job.full_refresh(feed_runs[-1])
    return job.clean_table()
