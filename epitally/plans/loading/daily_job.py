"""The scheduled job: ingest both feeds, then incrementally load the clean table."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import INITIAL_CURSOR, NATIONAL_AREA, TRACKED_CONTINENT
from epitally.operators.feed import FeedRun, list_feed_runs
from epitally.operators.series import join_totals, get_latest_rows, to_deltas
from epitally.operators.slicing import filter_through_date
from epitally.plans.loading.ingest import (
    ALL_SERIES,
    TRACKED,
    FeedIngest,
    FeedScope,
    IncompleteFeedError,
)
from epitally.plans.loading.tables import (
    to_daily_schema,
    get_daily_table,
    key_columns_ddl,
)
from epitally.session import concurrently
from epitally.sources.cursors import LoadResult, read_load_log, filter_after_cursor
from epitally.sources.inputs import Inputs, read_input
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class DailyJob:
    """Orchestrates loads of the cases, deaths and clean tables, each with its own cursor.

    The job also stores a snapshot of each series' latest joined totals. This is the baseline for
    the next daily delta, so a run reads only new dates and never rescans the stored history.
    """

    def __init__(self, warehouse: Warehouse, scope: FeedScope = TRACKED):
        self._warehouse = warehouse
        self._scope = scope
        self.ingest = FeedIngest(warehouse, scope)
        self.daily = get_daily_table(warehouse, scope.keys)
        schema_ddl = (
            f"obs_date date, {key_columns_ddl(scope.keys)}, cases bigint, deaths bigint"
        )
        self._base = warehouse.snapshot(TableSpec("base_totals", schema_ddl))

    def run(self, feed_run: FeedRun) -> list[LoadResult]:
        """Process one run: append cases and deaths, then update the clean table.

        An ``IncompleteFeedError`` aborts the remaining steps. Reruns are idempotent.
        """
        results = self.ingest.run(feed_run)
        # A rerun must not join dates that were written by a later, incomplete run.
        if any(
            table.last_run() > feed_run.run_date
            for table in self.ingest.tables.values()
        ):
            return [*results, self.daily.empty_load()]
        return [*results, self.extend_daily(feed_run.run_date)]

    def try_run(self, feed_run: FeedRun) -> None:
        """Process one run, logging a warning instead of raising if its feed is incomplete."""
        try:
            self.run(feed_run)
        except IncompleteFeedError as error:
            log.warning("Run ended early: %s", error)

    def catch_up(self, responses_df: DataFrame) -> None:
        """Process all runs in ``responses_df`` in date order, continuing past rejected runs."""
        for feed_run in list_feed_runs(responses_df):
            self.try_run(feed_run)

    def full_refresh(self, feed_run: FeedRun) -> list[LoadResult]:
        """Reset all cursors and rebuild the three tables from one run's feeds.

        An incomplete feed is rejected before anything is cleared. The clean table is reset first,
        so that after an interruption even an incremental run keeps it consistent with the totals.
        """
        if self._scope.countries:
            self.ingest.parse(feed_run).require_complete()
        self._base.clear()
        for table in (self.daily, *self.ingest.tables.values()):
            table.reset()
        return self.run(feed_run)

    def extend_daily(self, run_date: date | None = None) -> LoadResult:
        """Append daily deltas for the new dates present in both totals tables."""
        # The baseline may lag the clean table's cursor after an interruption, but is never ahead.
        baseline_date = date.fromisoformat(
            self._base.marker() or INITIAL_CURSOR.isoformat()
        )
        loaded_through = min(table.cursor() for table in self.ingest.tables.values())
        backfill_countries = self._countries_without_base()
        if loaded_through <= baseline_date and not backfill_countries:
            return self.daily.commit(self.daily.empty_load(), run_date)
        keys = self._scope.keys
        joined_df = self._paired_totals(
            baseline_date, loaded_through, backfill_countries
        )
        totals_df = joined_df.unionByName(self._base.read())
        new_countries = backfill_countries and sorted(
            set(backfill_countries).difference(self.daily.countries())
        )
        daily_df = to_daily_schema(to_deltas(totals_df, keys=keys), keys)
        baseline_df = get_latest_rows(totals_df, keys)
        result, baseline_version = concurrently(
            self._warehouse.spark,
            [
                lambda: self.daily.write(daily_df, new_countries),
                lambda: self._base.stage(baseline_df),
            ],
        )
        self.daily.commit(result, run_date)
        self._base.publish(baseline_version, loaded_through)
        return result

    def clean_table(self) -> DataFrame:
        """Return the daily counts loaded so far."""
        return self.daily.read().drop("yearmo")

    def as_inputs(self) -> dict[str, DataFrame]:
        """Return the clean table as the ``daily_counts`` input for downstream jobs."""
        extra_cols = {"area": F.lit(NATIONAL_AREA)} if self._scope.countries else {}
        return {"daily_counts": self.daily.read().withColumns(extra_cols)}

    def audit_log(self) -> DataFrame:
        """Return the appended row count and the cursor before and after, per run and table."""
        return (
            read_load_log(self._warehouse)
            .where(F.col("run_date").isNotNull())
            .groupBy("run_date", "dataset")
            .agg(
                F.sum("rows_appended").alias("rows_appended"),
                F.min("cursor_before").alias("cursor_before"),
                F.max("cursor_after").alias("cursor_after"),
            )
        )

    def _countries_without_base(self) -> list[str] | None:
        """Return countries in both totals tables with no baseline, or None if backfill is off."""
        if not self._scope.backfill:
            return None
        case_countries, death_countries = (
            set(table.countries()) for table in self.ingest.tables.values()
        )
        return sorted(
            case_countries
            & death_countries - {row.country for row in self._base.read().collect()}
        )

    def _paired_totals(
        self, cursor: date, end_date: date, backfill_countries: list[str] | None
    ) -> DataFrame:
        totals = {}
        for measure, table in self.ingest.tables.items():
            incremental_df = filter_through_date(
                filter_after_cursor(table.read(), cursor, backfill_countries), end_date
            )
            totals[measure.name] = incremental_df.withColumnRenamed(
                measure.total_column, "total"
            )
        return join_totals(totals, self._scope.keys)


def daily_run_end_to_end(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Process every run for the tracked countries and return the clean table."""
    return _run_pending_loads(spark, inputs, work_dir, TRACKED).clean_table()


def tracked_on(run_date: date) -> tuple[str, ...]:
    """Return the default countries for ``change_tracked_countries``; the list changes in 2021."""
    if run_date < date(2021, 1, 1):
        return "Greece", "Italy", "Norway"
    return "Italy", "Norway", "Romania", "Austria", "Portugal", "Poland"


def change_tracked_countries(
    spark: SparkSession,
    inputs: Inputs,
    work_dir: str | None = None,
    countries_on: Callable[[date], tuple[str, ...]] = tracked_on,
) -> DataFrame:
    """Process each run for the countries tracked on its date, backfilling newly added ones."""
    warehouse = Warehouse(spark, work_dir)
    for feed_run in list_feed_runs(read_input(spark, inputs, "feed_responses")):
        scope = FeedScope(
            TRACKED_CONTINENT, countries_on(feed_run.run_date), backfill=True
        )
        DailyJob(warehouse, scope).try_run(feed_run)
    return DailyJob(warehouse).clean_table()


def daily_run_all_series(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Process every run for all countries and areas and return the clean table."""
    return _run_pending_loads(spark, inputs, work_dir, ALL_SERIES).clean_table()


def run_audit_log(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Process every run for all series; return appended counts and cursors per run and table."""
    return _run_pending_loads(spark, inputs, work_dir, ALL_SERIES).audit_log()


def _run_pending_loads(
    spark: SparkSession, inputs: Inputs, work_dir: str | None, scope: FeedScope
) -> DailyJob:
    job = DailyJob(Warehouse(spark, work_dir), scope)
    job.catch_up(read_input(spark, inputs, "feed_responses"))
    return job
