"""Append-only daily tables, each with a cursor that tracks the last loaded date.

A table and its cursor cannot be updated in one transaction, so a load has two steps: ``write``
appends the rows and ``commit`` saves the cursor. If a job fails in between, the next ``write``
detects the uncommitted rows, appends only the missing ones, and returns a cursor covering both.

Each commit is one row in the warehouse's ``load_log`` table, and the cursor is the
``cursor_after`` of the latest row, so the audit trail is always consistent with the state.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.domain import INITIAL_CURSOR
from epitally.functions.dates import parse_iso_date
from epitally.operators.slicing import (
    filter_after_date,
    filter_through_date,
    with_month,
)
from epitally.sources.journal import Journal
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOAD_LOG = "load_log"


@dataclass(frozen=True)
class LoadResult:
    """The number of rows appended by a load, and the table's cursor before and after it.

    ``countries`` lists all countries in the table after the load, if the load tracked them.
    """

    dataset: str
    rows_appended: int
    cursor_before: date
    cursor_after: date
    countries: list[str] | None = field(default=None, compare=False)


class CursorTable:
    """A table with one row per ``keys`` and ``obs_date``, partitioned by month."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        keys: Sequence[str],
        cursor_name: str,
    ):
        self._dataset = spec.name
        self._table = warehouse.table(spec.by_month())
        self.keys = tuple(keys)
        self._row_key = [*keys, "obs_date"]
        self._journal = Journal(
            warehouse.spark, f"{warehouse.folder}/{_LOAD_LOG}/{cursor_name}"
        )

    def read(self) -> DataFrame:
        """Return the stored rows, including the ``yearmo`` partition column."""
        return self._table.read()

    def cursor(self) -> date:
        """Return the last date that was loaded and committed."""
        saved_cursor = self._journal.last().get("cursor_after")
        return date.fromisoformat(saved_cursor) if saved_cursor else INITIAL_CURSOR

    def last_run(self) -> date:
        """Return the run date of the latest commit, or ``date.min`` if there is none."""
        return date.fromisoformat(
            self._journal.last().get("run_date") or date.min.isoformat()
        )

    def countries(self) -> list[str]:
        """Return the countries with committed rows. The number of countries must be bounded."""
        countries = self._journal.last().get("countries")
        if countries is None and self.cursor() > INITIAL_CURSOR:
            stored_df = (
                filter_through_date(self.read(), self.cursor())
                .select("country")
                .distinct()
            )
            countries = [row.country for row in stored_df.collect()]
        return countries or []

    def empty_load(self) -> LoadResult:
        """Return the load result for a run with no new rows."""
        cursor = self.cursor()
        return LoadResult(
            self._dataset, 0, cursor, cursor, self._journal.last().get("countries")
        )

    def write(
        self, rows: DataFrame, new_countries: Sequence[str] | None = None
    ) -> LoadResult:
        """Append rows dated after the cursor that are not yet stored, without advancing the cursor.

        Earlier dates are backfilled for ``new_countries``, which must not be in ``countries()``.
        """
        cursor = self.cursor()
        rows = filter_after_cursor(rows, cursor, new_countries)
        new_country = F.when(
            F.col("country").isin(*new_countries or ()), F.col("country")
        )
        metrics = F.max("obs_date").alias("through"), F.collect_set(new_country).alias(
            "newcomers"
        )
        write_stats = []
        uncommitted_df = filter_after_cursor(self.read(), cursor, new_countries)
        if not uncommitted_df.isEmpty():
            write_stats.append(
                prior := uncommitted_df.agg(
                    F.count("*").alias("rows"), *metrics
                ).first()
            )
            log.warning(
                "%s: keeping %d rows that a stopped run wrote",
                self._dataset,
                prior.rows,
            )
            rows = rows.join(uncommitted_df, self._row_key, "left_anti")
        write_stats.append(self._table.append(with_month(rows), *metrics))
        loaded_countries = {
            country for stats in write_stats for country in stats["newcomers"]
        }
        return LoadResult(
            self._dataset,
            sum(stats["rows"] for stats in write_stats),
            cursor,
            max(cursor, *(stats["through"] or cursor for stats in write_stats)),
            (
                None
                if new_countries is None
                else sorted(loaded_countries.union(self.countries()))
            ),
        )

    def commit(self, load: LoadResult, run_date: date | None = None) -> LoadResult:
        """Record a written load's cursor and metrics as one row in the load log.

        An empty load is recorded only if its run is newer than the last recorded run, so a
        rerun leaves the log unchanged.
        """
        if load.rows_appended or (run_date and run_date > self.last_run()):
            self._journal.append({"run_date": run_date, **asdict(load)})
        log.info(
            "%(dataset)s: %(rows_appended)d rows, cursor %(cursor_before)s to %(cursor_after)s",
            asdict(load),
        )
        return load

    def start_from(self, cursor: date) -> None:
        """Initialise the cursor from an external value, unless the table already has one."""
        if not self._journal.last():
            self._move_cursor(cursor)

    def reset(self) -> None:
        """Reset the cursor and truncate the table for a full reload."""
        self._move_cursor(INITIAL_CURSOR)
        self._table.clear()

    def _move_cursor(self, cursor: date) -> None:
        self._journal.append(
            asdict(LoadResult(self._dataset, 0, self.cursor(), cursor))
        )


def filter_after_cursor(
    rows: DataFrame, cursor: date, new_countries: Sequence[str] | None
) -> DataFrame:
    """Return rows dated after ``cursor``, or after the initial cursor for ``new_countries``."""
    if not new_countries:
        return filter_after_date(rows, cursor)
    should_load = (F.col("obs_date") > cursor) | F.col("country").isin(*new_countries)
    return filter_after_date(rows, INITIAL_CURSOR).where(should_load)


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Read the audit table of all commits in the warehouse. Resets have a null ``run_date``."""
    spark = warehouse.spark
    table_name = f"{warehouse.schema}.{_LOAD_LOG}"
    spark.sql(
        """CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) (
               run_date date, dataset string, rows_appended bigint,
               cursor_before date, cursor_after date
           ) USING json OPTIONS (recursiveFileLookup = true) LOCATION :folder""",
        {"name": table_name, "folder": f"{warehouse.folder}/{_LOAD_LOG}"},
    )
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def cursor_from_properties(properties_df: DataFrame, name: str) -> date:
    """Read a cursor from job properties, using the initial cursor if it is missing or invalid."""
    row = (
        properties_df.where(F.col("property_name") == name)
        .select("property_value", parse_iso_date("property_value").alias("cursor"))
        .first()
    )
    if row is None:
        return INITIAL_CURSOR
    if row.cursor is None:
        log.warning("Cursor %s is no date: %r. Using %s.", name, row[0], INITIAL_CURSOR)
    return row.cursor or INITIAL_CURSOR
