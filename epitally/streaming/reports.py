"""Streaming reports over daily rows that may be late or duplicated.

There is no lateness limit, so all received rows are retained in Parquet files. Each batch uses them
to recompute the periods it affects. Identical rows are deduplicated, so replaying a batch is
idempotent.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.functions.counts import (
    incidence,
    alias_report_counts,
    meets_incidence_threshold,
    sum_counts,
)
from epitally.functions.dates import month_start, week_start, year_month
from epitally.operators.cleaning import (
    deduplicate_reports,
    get_latest_populations,
    filter_valid_rows,
)
from epitally.operators.joins import broadcast_if_small, upsert
from epitally.session import TASKS_PER_SPLIT, estimate_num_partitions
from epitally.sources.splits import read_files
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse
from epitally.streaming.base import DeliveryJob

_INPUT_COLUMNS = (
    "obs_date date, country string, area string, "
    "number_of_covid_cases_daily int, number_of_covid_deaths_daily int"
)
_MONTHLY_TOTALS = TableSpec(
    "monthly_totals",
    "yearmo string, country string, number_of_covid_cases_monthly bigint, "
    "number_of_covid_deaths_monthly bigint, last_date date",
)
_ALERTS = TableSpec(
    "alerts",
    "country string, area string, window_start date, cases bigint, population bigint",
).by_month()


class _DailyRowsJob(DeliveryJob):
    """Base class for jobs that recompute periods from the received daily rows.

    A period is identified by its start date in epoch days. The calendar bounds the number of
    periods, so they are safe to collect to the driver.
    """

    tables = ("daily_counts",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._arrived = f"{warehouse.folder}/arrived_rows"

    def combine(self, inputs: Mapping[str, DataFrame]) -> DataFrame:
        return inputs["daily_counts"]

    def transform(self, df: DataFrame) -> DataFrame:
        return filter_valid_rows(df)

    def _keep(self, batch_df: DataFrame, period_start: Column) -> list[int]:
        """Append the batch to the stored rows and return the periods it affects."""
        batch_df.write.parquet(self._arrived, "append")
        return [
            row[0]
            for row in batch_df.select(F.unix_date(period_start)).distinct().collect()
        ]

    def _rows_in(
        self, periods: Sequence[int], period_start: Column, max_days: int
    ) -> DataFrame:
        """Read the deduplicated rows for the given periods, each at most ``max_days`` long."""
        bounds = (
            F.date_from_unix_date(F.lit(n))
            for n in (min(periods), max(periods) + max_days - 1)
        )
        history_df = read_files(self.warehouse.spark, _INPUT_COLUMNS, self._arrived)
        in_periods = F.col("obs_date").between(*bounds) & F.unix_date(
            period_start
        ).isin(*periods)
        # Duplicates are rare, so deduplicating before the shuffle would buffer all of a task's rows.
        num_partitions = estimate_num_partitions(history_df, TASKS_PER_SPLIT)
        return deduplicate_reports(
            history_df.where(in_periods).repartition(
                num_partitions, *SERIES_KEYS, "obs_date"
            )
        )


class MonthlyTotalsStream(_DailyRowsJob):
    """Sums cases and deaths per country and month, handling late and duplicate daily rows."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._report = warehouse.snapshot(_MONTHLY_TOTALS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        month = month_start("obs_date")
        if not (months := self._keep(batch_df, month)):
            return
        totals = (
            self._rows_in(months, month, 31)
            .groupBy("country", month.alias("month"))
            .agg(*sum_counts(), F.max("obs_date").alias("last_date"))
            .withColumn("yearmo", year_month("month"))
            .select("yearmo", "country", *alias_report_counts("monthly"), "last_date")
        )
        self._report.replace(upsert(self.read(), totals, ["country", "yearmo"]))

    def read(self) -> DataFrame:
        return self._report.read()


class IncidenceAlertStream(_DailyRowsJob):
    """Flags each series and two-week window with at least ``threshold`` cases per 100,000 people.

    A window starts every Monday. A negative correction can retract an alert. Populations are
    materialized once per job start, and a batch rewrites only the months of the windows it affects.
    """

    def __init__(self, warehouse: Warehouse, areas: DataFrame, threshold: int = 500):
        super().__init__(warehouse)
        self._populations = broadcast_if_small(
            get_latest_populations(areas).where(F.col("population") > 0)
        )
        self._level = threshold
        self._alerts = warehouse.snapshot(_ALERTS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        monday = week_start("obs_date")
        window_starts = {
            week - offset for week in self._keep(batch_df, monday) for offset in (0, 7)
        }
        if not window_starts:
            return
        weeks = sorted({start + offset for start in window_starts for offset in (0, 7)})
        is_affected = F.unix_date("window_start").isin(window_starts)
        alerts = self._alerts_in(self._rows_in(weeks, monday, 7)).where(is_affected)
        months = sorted({str(np.datetime64(start, "D"))[:7] for start in window_starts})
        self._alerts.replace_months(
            alerts.unionByName(self._alerts.read().where(~is_affected)), months
        )

    def read(self) -> DataFrame:
        rate = incidence(F.col("cases"), F.col("population"))
        return (
            self._alerts.read()
            .withColumn("incidence", rate)
            .drop("population", "yearmo")
        )

    def _alerts_in(self, reports: DataFrame) -> DataFrame:
        """Compute alerts, using one shuffle by series for both aggregations and the population join."""
        return (
            reports.repartition(*SERIES_KEYS)
            .groupBy(*SERIES_KEYS, week_start("obs_date").alias("week"))
            .agg(F.sum("cases").alias("cases"))
            .withColumn(
                "window_start", F.explode(F.array("week", F.date_sub("week", 7)))
            )
            .groupBy(*SERIES_KEYS, "window_start")
            .agg(F.sum("cases").alias("cases"))
            .join(self._populations, list(SERIES_KEYS))
            .where(
                meets_incidence_threshold(
                    F.col("cases"), F.col("population"), self._level
                )
            )
            .withColumn("yearmo", year_month("window_start"))
        )
