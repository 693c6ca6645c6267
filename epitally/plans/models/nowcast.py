"""Estimate totals for recent days that a series has not reported yet.

A lagging series is extrapolated from the daily case rate of its last reported week, adjusted each
day by the growth of the areas in its country that did report.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import CASES, SERIES_KEYS
from epitally.functions.counts import clamp, safe_divide
from epitally.operators.cleaning import get_non_null_totals
from epitally.operators.series import calendar_range_window, ordered_series_window
from epitally.operators.slicing import (
    filter_date_range,
    filter_from_date,
    filter_loaded_before,
)
from epitally.session import checkpoint_to_shared_root
from epitally.sources.inputs import Inputs, read_raw

# A series with no report for longer than this is treated as discontinued.
MAX_REPORTING_GAP = timedelta(days=28)
# Regularise country growth with a daily cap and a prior equivalent to two zero-growth areas.
_MAX_DAILY_GROWTH = 0.1
_PRIOR_AREAS = 2


def nowcast(raw_df: DataFrame, today: date) -> DataFrame:
    """Return ``estimated_total`` for days strictly between a series' last report and ``today``."""
    # Compute rates over the full history, then keep only those that affect an estimated day.
    history = _add_daily_case_rate(
        get_non_null_totals(filter_loaded_before(raw_df, today))
    )
    rates = checkpoint_to_shared_root(
        filter_from_date(history, today - MAX_REPORTING_GAP)
    )
    yesterday = today - timedelta(days=1)
    last_reports = rates.where("is_last")
    lagging_series = filter_date_range(
        last_reports, today - MAX_REPORTING_GAP, yesterday - timedelta(days=1)
    )
    missing_days = F.explode(F.sequence(F.date_add("obs_date", 1), F.lit(yesterday)))
    running_window = ordered_series_window()
    return (
        lagging_series.withColumn("obs_date", missing_days)
        .join(_compute_country_growth(rates), ["country", "obs_date"], "left")
        .withColumn(
            "speed_up",
            F.exp(F.sum(F.coalesce("growth", F.lit(0.0))).over(running_window)),
        )
        .withColumn(
            "added", F.sum(F.col("pace") * F.col("speed_up")).over(running_window)
        )
        .select(
            *SERIES_KEYS,
            "obs_date",
            F.col("total").alias("last_total"),
            (F.greatest("total", F.lit(0)) + F.col("added")).alias("estimated_total"),
        )
    )


def nowcast_late_reports(
    spark: SparkSession, inputs: Inputs, today: date = date(2022, 1, 1)
) -> DataFrame:
    """Estimate each series' cumulative cases for recent days not yet reported as of ``today``."""
    return nowcast(read_raw(spark, inputs, CASES), today)


def _add_daily_case_rate(totals: DataFrame) -> DataFrame:
    """Add the daily case rate over the last week, or since the previous report if that is older."""
    report = F.struct("obs_date", "total")
    earliest_in_week = F.min(report).over(calendar_range_window(-7, -1))
    baseline = F.coalesce(earliest_in_week, F.lag(report).over(ordered_series_window()))
    rate = safe_divide(
        F.col("total") - F.col("base.total"), F.datediff("obs_date", "base.obs_date")
    )
    return (
        totals.withColumn("base", baseline)
        .withColumn(
            "is_last", F.lead("obs_date").over(ordered_series_window()).isNull()
        )
        .withColumn("pace", F.greatest(rate, F.lit(0.0)))
        .withColumn("earlier_pace", F.max("pace").over(calendar_range_window(-7, -7)))
    )


def _compute_country_growth(rates: DataFrame) -> DataFrame:
    """Compute the regularised median daily log growth of area case rates per country and day."""
    growth = (F.log1p("pace") - F.log1p("earlier_pace")) / 7
    shrinkage = F.count("*") / (F.count("*") + _PRIOR_AREAS)
    return (
        rates.where((F.col("pace") > 0) & (F.col("earlier_pace") > 0))
        .groupBy("country", "obs_date")
        .agg(
            clamp(
                F.percentile_approx(growth, 0.5) * shrinkage, _MAX_DAILY_GROWTH
            ).alias("growth")
        )
    )
