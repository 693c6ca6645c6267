"""Build report page data for one country, month and date range, or for the full dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import (
    DEFAULT_END,
    DEFAULT_START,
    REPORT_YEARS,
    SERIES_KEYS,
    TRACKED_COUNTRIES,
)
from epitally.functions.counts import alias_report_counts
from epitally.operators.periods import sum_by_month
from epitally.operators.reports import (
    country_days,
    country_totals,
    day_listing,
    select_countries,
    select_month,
)
from epitally.operators.series import get_latest_rows
from epitally.operators.slicing import filter_date_range
from epitally.session import checkpoint_to_shared_root
from epitally.sources.inputs import Inputs, read_input
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

DAY_LISTING = TableSpec(
    "day_listing",
    "country string, row_no int, date date, number_of_covid_cases_daily bigint, "
    "number_of_covid_deaths_daily bigint",
)


@dataclass(frozen=True)
class ReportPage:
    """Report sections: three summaries of at most one row and a listing in ascending date order."""

    latest_day: DataFrame
    month: DataFrame
    range_totals: DataFrame
    listing: DataFrame


@dataclass(frozen=True)
class Dashboard:
    """``figures`` has one row per country and month; ``listing`` has daily rows for the range."""

    figures: DataFrame
    listing: DataFrame


def build_report_page(
    daily_counts_df: DataFrame,
    country: str,
    year: int,
    month_name: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    keys: Sequence[str] = SERIES_KEYS,
) -> ReportPage:
    """Build one country's latest-day, monthly and date range sections from a single scan."""
    daily_df = checkpoint_to_shared_root(
        country_days(select_countries(daily_counts_df, [country]), keys)
    )
    in_range_df = filter_date_range(daily_df, start, end)
    return ReportPage(
        _get_latest_day(daily_df),
        _get_monthly_totals(select_month(daily_df, year, month_name)),
        country_totals(in_range_df),
        _get_sorted_listing(in_range_df),
    )


def build_dashboard(
    daily_counts_df: DataFrame,
    countries: Sequence[str] = TRACKED_COUNTRIES,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    years: Sequence[int] = REPORT_YEARS,
    keys: Sequence[str] = SERIES_KEYS,
) -> Dashboard:
    """Build latest-day, monthly (for ``years``) and range data from one scan of the clean table."""
    daily_df = checkpoint_to_shared_root(
        country_days(select_countries(daily_counts_df, countries), keys)
    )
    in_range_df = filter_date_range(daily_df, start, end)
    latest_df = _get_latest_day(daily_df)
    monthly_df = _get_monthly_totals(daily_df.where(F.year("obs_date").isin(*years)))
    figures_df = (
        monthly_df.join(latest_df, "country")
        .select("country", "yearmo", *latest_df.columns[1:], *monthly_df.columns[2:])
        .join(country_totals(in_range_df), "country", "left")
    )
    return Dashboard(figures_df, _get_sorted_listing(in_range_df))


def dashboard_figures(
    spark: SparkSession,
    inputs: Inputs,
    work_dir: str | None = None,
    countries: Sequence[str] = TRACKED_COUNTRIES,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Return dashboard figures per country and month, and write daily rows to ``day_listing``."""
    dashboard = build_dashboard(
        read_input(spark, inputs, "daily_counts"), countries, start, end
    )
    Warehouse(spark, work_dir).save(DAY_LISTING, dashboard.listing)
    return dashboard.figures


def _get_latest_day(daily_df: DataFrame) -> DataFrame:
    last_date = F.col("obs_date").alias("last_date")
    return get_latest_rows(daily_df, ["country"]).select(
        "country", last_date, *alias_report_counts("daily")
    )


def _get_monthly_totals(daily_df: DataFrame) -> DataFrame:
    return sum_by_month(daily_df, ["country"]).select(
        "country", "yearmo", *alias_report_counts("monthly")
    )


def _get_sorted_listing(daily_df: DataFrame) -> DataFrame:
    return day_listing(daily_df).orderBy("country", "date")
