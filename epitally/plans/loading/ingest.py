"""Incrementally load the feed into one totals table per measure, appending dates after a cursor.

Every run refetches the full history. All series in a table share one cursor, so late-arriving
entries and revisions dated on or before it are skipped; a full refresh picks them up.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epitally.domain import (
    CASES,
    DEATHS,
    INITIAL_CURSOR,
    MEASURES,
    NATIONAL_AREA,
    SERIES_KEYS,
    TRACKED_CONTINENT,
    TRACKED_COUNTRIES,
    Measure,
)
from epitally.operators.feed import (
    FeedRun,
    explode_items,
    list_feed_runs,
    quarantine_reason,
    deduplicate_by_max_total,
)
from epitally.operators.series import union_with_label
from epitally.plans.loading.tables import FEED_QUARANTINE, get_totals_table
from epitally.session import checkpoint_to_shared_root, concurrently
from epitally.sources.cursors import LoadResult
from epitally.sources.inputs import Inputs, read_input
from epitally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedScope:
    """Defines the subset of the feed to load.

    If ``countries`` is set, only their national series are loaded, keyed by country alone, and each
    must be present in every run. Otherwise, every area of every country is loaded.

    If ``backfill`` is enabled, the list may change between runs: countries missing from a table
    are backfilled with their full history, and removed countries keep their existing rows.
    """

    continent: str | None = None
    countries: tuple[str, ...] = ()
    backfill: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a series in the loaded tables."""
        return ("country",) if self.countries else SERIES_KEYS

    def covers(self) -> Column:
        """Return a predicate matching a run's in-scope series rows, including rejected pages."""
        in_scope = (
            F.col("continent") == self.continent if self.continent else F.lit(True)
        )
        if self.countries:
            is_tracked_national = F.col("country").isin(*self.countries) & (
                F.col("area") == NATIONAL_AREA
            )
            in_scope &= is_tracked_national | (F.col("verdict") != "ok")
        return in_scope


TRACKED = FeedScope(TRACKED_CONTINENT, TRACKED_COUNTRIES)
ALL_SERIES = FeedScope()


class IncompleteFeedError(Exception):
    """Raised when a run's feed has no entry for a country that the scope requires."""

    def __init__(self, run_date: date, metric: str, countries: Sequence[str]):
        super().__init__(
            f"The {metric} feed of {run_date} lacks {', '.join(countries)}"
        )
        self.countries = tuple(countries)


@dataclass(frozen=True)
class ParsedRun:
    """A run's new entries and rejected rows, with validation results collected before loading."""

    run_date: date
    items: DataFrame
    has_rejects: bool
    metrics_with_news: Sequence[str]
    missing_countries: Mapping[str, Sequence[str]]

    def require_complete(self) -> None:
        """Raise ``IncompleteFeedError`` for the first metric that lacks a required country."""
        for metric, countries in self.missing_countries.items():
            if countries:
                raise IncompleteFeedError(self.run_date, metric, countries)


def parse_run(
    feed_run: FeedRun,
    scope: FeedScope,
    cursors: Mapping[str, date],
    backfill_by_metric: Mapping[str, Sequence[str]],
) -> ParsedRun:
    """Parse each document once, keeping only invalid rows and rows after their metric's cursor.

    Countries listed for a metric in ``backfill_by_metric`` use the initial cursor instead.
    """
    metric = F.col("metric")
    cursor = F.create_map(
        *(F.lit(value) for pair in cursors.items() for value in pair)
    )[metric]
    for name, countries in backfill_by_metric.items():
        needs_backfill = (metric == name) & F.col("country").isin(*countries)
        cursor = F.when(needs_backfill, INITIAL_CURSOR).otherwise(cursor)
    is_required_entry = (
        F.col("country").isin(*scope.countries) & F.col("obs_date").isNotNull()
    )
    observation = Observation()
    items_df = checkpoint_to_shared_root(
        explode_items(feed_run.series.where(metric.isin(*cursors) & scope.covers()))
        .withColumns(
            {"reason": quarantine_reason(), "is_new": F.col("obs_date") > cursor}
        )
        .observe(
            observation,
            F.count("reason").alias("rejects"),
            F.collect_set(F.when(F.col("is_new"), metric)).alias("with_news"),
            F.collect_set(F.when(is_required_entry, F.array(metric, "country"))).alias(
                "present"
            ),
        )
        .where(F.col("is_new") | F.col("reason").isNotNull())
        .drop("continent", "fetched_at", "page_no", "verdict")
    )
    stats = observation.get
    present_keys = set(map(tuple, stats["present"]))
    missing_countries = {
        name: [
            country
            for country in scope.countries
            if (name, country) not in present_keys
        ]
        for name in cursors
    }
    run_items_df = items_df.withColumn("run_date", F.lit(feed_run.run_date))
    return ParsedRun(
        feed_run.run_date,
        run_items_df,
        stats["rejects"] > 0,
        stats["with_news"],
        missing_countries,
    )


class FeedIngest:
    """Appends each run's new dates to the totals tables, creating the tables if needed."""

    def __init__(
        self,
        warehouse: Warehouse,
        scope: FeedScope = ALL_SERIES,
        measures: Sequence[Measure] = MEASURES,
    ):
        self._spark = warehouse.spark
        self._scope = scope
        self.tables = {
            measure: get_totals_table(warehouse, measure, scope.keys)
            for measure in measures
        }
        self.quarantine = warehouse.table(FEED_QUARANTINE)

    def run(self, feed_run: FeedRun) -> list[LoadResult]:
        """Load one run and commit the cursors. Reruns are idempotent.

        Raises ``IncompleteFeedError`` for the first measure that lacks a required country. Earlier
        measures stay committed; nothing is appended for that measure or any later one.
        """
        parsed_run = self.parse(feed_run)
        results = self.write_rows(parsed_run)
        for measure, result in results.items():
            self.tables[measure].commit(result, feed_run.run_date)
        parsed_run.require_complete()
        return list(results.values())

    def parse(self, feed_run: FeedRun) -> ParsedRun:
        """Identify new rows, invalid rows and missing countries (first step of ``run``)."""
        cursors = {
            measure.metric: table.cursor() for measure, table in self.tables.items()
        }
        backfill_by_metric = {
            measure.metric: countries
            for measure in self.tables
            if (countries := self._added(measure))
        }
        return parse_run(feed_run, self._scope, cursors, backfill_by_metric)

    def write_rows(self, parsed_run: ParsedRun) -> dict[Measure, LoadResult]:
        """Append new and rejected rows without committing cursors (second step of ``run``)."""
        missing_countries = parsed_run.missing_countries
        complete_measures = list(
            takewhile(
                lambda measure: not missing_countries[measure.metric], self.tables
            )
        )
        append_tasks = [
            partial(self._append, measure, parsed_run) for measure in complete_measures
        ]
        *results, _ = concurrently(
            self._spark, [*append_tasks, partial(self._quarantine, parsed_run)]
        )
        return dict(zip(complete_measures, results, strict=True))

    def stacked(self) -> DataFrame:
        """Return the union of the totals tables, labelled by ``metric``."""
        keys = self._scope.keys
        tables = {
            measure.metric: table.read().select(
                *keys,
                "obs_date",
                F.col(measure.total_column).alias("total"),
                "run_date",
            )
            for measure, table in self.tables.items()
        }
        return union_with_label(tables, "metric")

    def _append(self, measure: Measure, parsed_run: ParsedRun) -> LoadResult:
        table = self.tables[measure]
        if measure.metric not in parsed_run.metrics_with_news:
            return table.empty_load()
        entries_df = parsed_run.items.where(
            F.col("is_new") & (F.col("metric") == measure.metric)
        )
        deduplicated_df = deduplicate_by_max_total(
            entries_df, [*self._scope.keys, "obs_date", "run_date"]
        )
        totals_df = deduplicated_df.withColumnRenamed("total", measure.total_column)
        return table.write(totals_df, self._added(measure))

    def _added(self, measure: Measure) -> list[str] | None:
        """Return in-scope countries not yet in the measure's table, or None if backfill is off."""
        if not self._scope.backfill:
            return None
        return sorted(
            set(self._scope.countries).difference(self.tables[measure].countries())
        )

    def _quarantine(self, parsed_run: ParsedRun) -> None:
        """Quarantine rejected rows, skipping those recorded by an earlier fetch of the same run."""
        if parsed_run.has_rejects:
            existing_df = self.quarantine.read().where(
                F.col("run_date") == parsed_run.run_date
            )
            dedup_key = F.struct(
                *(name for name in existing_df.columns if name != "response_id")
            )
            rejected_df = parsed_run.items.dropna(subset="reason").withColumn(
                "fault", dedup_key
            )
            self.quarantine.append_missing(
                rejected_df, existing_df.withColumn("fault", dedup_key), ["fault"]
            )


def ingest_cases_feed(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Load the tracked countries' cumulative cases from the feed, run by run."""
    return _ingest_tracked(spark, inputs, work_dir, CASES)


def ingest_deaths_feed(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Load the tracked countries' cumulative deaths from the feed, run by run."""
    return _ingest_tracked(spark, inputs, work_dir, DEATHS)


def _ingest_tracked(
    spark: SparkSession, inputs: Inputs, work_dir: str | None, measure: Measure
) -> DataFrame:
    ingest = FeedIngest(Warehouse(spark, work_dir), TRACKED, [measure])
    for feed_run in list_feed_runs(read_input(spark, inputs, "feed_responses")):
        try:
            ingest.run(feed_run)
        except IncompleteFeedError as error:
            log.warning("Run rejected: %s", error)
    return (
        ingest.tables[measure]
        .read()
        .select("obs_date", measure.total_column, "country")
    )
