"""Aggregate stored daily rows by calendar week or month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.functions.counts import sum_counts
from epitally.functions.dates import month_start, week_start, year_month
from epitally.operators.cleaning import deduplicate_reports


def sum_by_month(counts_df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Sum ``cases`` and ``deaths`` by ``keys`` and the month of ``obs_date`` (``yearmo``)."""
    return (
        counts_df.groupBy(*keys, month_start("obs_date").alias("yearmo"))
        .agg(*sum_counts())
        .withColumn("yearmo", year_month("yearmo"))
    )


def aggregate_monthly_counts(reports_df: DataFrame) -> DataFrame:
    """Sum ``cases`` and ``deaths`` per series and ``yearmo``; omit empty months."""
    return sum_by_month(deduplicate_reports(reports_df))


def aggregate_weekly_counts(reports_df: DataFrame) -> DataFrame:
    """Sum ``cases`` and ``deaths`` per series and ``week_start`` (Monday); omit empty weeks."""
    return (
        deduplicate_reports(reports_df)
        .groupBy(*SERIES_KEYS, week_start("obs_date").alias("week_start"))
        .agg(*sum_counts())
    )


def aggregate_weekly_cases(reports_df: DataFrame) -> DataFrame:
    """Return weekly ``cases`` for modelling, clipping negative sums caused by corrections to 0."""
    return aggregate_weekly_counts(reports_df).select(
        *SERIES_KEYS, "week_start", F.greatest("cases", F.lit(0)).alias("cases")
    )
