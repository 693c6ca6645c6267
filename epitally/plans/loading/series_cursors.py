"""Incremental ingestion with per-series cursors, so lagging or newly added series lose no data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import INITIAL_CURSOR
from epitally.operators.feed import (
    ENTRY_KEYS,
    FEED_SERIES_KEYS,
    FeedRun,
    explode_entries,
    list_feed_runs,
    deduplicate_by_max_total,
)
from epitally.sources.inputs import Inputs, read_input
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

_TOTALS = TableSpec(
    "series_totals",
    "metric string, country string, area string, obs_date date, total bigint, run_date date",
    partition_by=("run_date",),
)
_CURSORS = TableSpec(
    "series_cursors", "metric string, country string, area string, cursor date"
)


class SeriesCursorIngest:
    """Incremental loader for a totals table, backed by a cursor table with one row per series."""

    def __init__(self, warehouse: Warehouse):
        self.totals = warehouse.table(_TOTALS)
        self.cursors = warehouse.snapshot(_CURSORS)

    def run(self, run: FeedRun) -> int:
        """Load one run and return the number of rows appended. Idempotent."""
        appended_count = self.write_rows(run)
        self._save_cursors(run.run_date)
        return appended_count

    def write_rows(self, run: FeedRun) -> int:
        """Append each series' new rows without committing cursors (the write phase of ``run``)."""
        # Join the cursors before exploding each series, so only new entries are shuffled.
        incoming = run.series.where(F.col("dates").isNotNull())
        series = incoming.join(self.cursors.read(), list(FEED_SERIES_KEYS), "left")
        is_new = F.col("obs_date") > F.coalesce("cursor", F.lit(INITIAL_CURSOR))
        totals = deduplicate_by_max_total(
            explode_entries(series).where(is_new), ENTRY_KEYS
        )
        new_rows = totals.withColumn("run_date", F.lit(run.run_date))
        return self.totals.append_missing(
            new_rows, self._uncommitted(run.run_date), ENTRY_KEYS
        )["rows"]

    def _save_cursors(self, run_date: date) -> None:
        updates = self._uncommitted(run_date).select(
            *FEED_SERIES_KEYS, F.col("obs_date").alias("cursor")
        )
        if not updates.isEmpty():
            combined = self.cursors.read().unionByName(updates)
            cursors = combined.groupBy(*FEED_SERIES_KEYS).agg(
                F.max("cursor").alias("cursor")
            )
            self.cursors.replace(cursors, marker=run_date)

    def _uncommitted(self, run_date: date) -> DataFrame:
        """Return rows written by this run or interrupted runs, which the cursors may not cover."""
        last_committed_run = F.lit(self.cursors.marker()).cast("date")
        is_uncommitted = last_committed_run.isNull() | (
            F.col("run_date") > last_committed_run
        )
        return self.totals.read().where(
            is_uncommitted | (F.col("run_date") == run_date)
        )


def ingest_per_series_cursor(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Ingest all runs with per-series cursors, so lagging series lose no data."""
    loader = SeriesCursorIngest(Warehouse(spark, work_dir))
    for run in list_feed_runs(read_input(spark, inputs, "feed_responses")):
        loader.run(run)
    return loader.totals.read()
