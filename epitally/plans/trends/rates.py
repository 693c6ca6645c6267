"""Rates per series: incidence, weekly growth and fatality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import COUNT_COLUMNS, SERIES_KEYS
from epitally.functions.counts import incidence, safe_divide
from epitally.functions.dates import month_start, year_month
from epitally.operators.cleaning import (
    aggregate_daily_counts,
    deduplicate_reports,
    get_latest_populations,
)
from epitally.operators.periods import aggregate_weekly_counts
from epitally.operators.series import calendar_range_window
from epitally.sources.inputs import Inputs, read_input

# Deaths are compared with cases reported this many days earlier. Must be shorter than any month.
FATALITY_LAG_DAYS = 14


def rolling_incidence(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute 7-day rolling averages and 14-day incidence per 100,000 for each series and date."""
    window_7d = calendar_range_window(-6, 0)
    window_14d = calendar_range_window(-13, 0)
    rolling_df = aggregate_daily_counts(
        read_input(spark, inputs, "daily_counts")
    ).select(
        *SERIES_KEYS,
        "obs_date",
        *(
            (F.sum(name).over(window_7d) / 7).alias(f"{name}_avg_7")
            for name in COUNT_COLUMNS
        ),
        F.sum("cases").over(window_14d).alias("cases_14"),
    )
    return (
        rolling_df.join(
            get_latest_populations(read_input(spark, inputs, "areas")),
            list(SERIES_KEYS),
            "left",
        )
        .withColumn("incidence_14", incidence(F.col("cases_14"), F.col("population")))
        .drop("cases_14", "population")
    )


def weekly_growth(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each series' weekly cases with the previous week and the same week a year earlier."""

    def get_lagged_cases(lag_days: int) -> Column:
        return F.sum("cases").over(
            calendar_range_window(-lag_days, -lag_days, "week_start")
        )

    return (
        aggregate_weekly_counts(read_input(spark, inputs, "daily_counts"))
        .select(
            *SERIES_KEYS,
            "week_start",
            "cases",
            get_lagged_cases(7).alias("previous_cases"),
            get_lagged_cases(364).alias("year_ago_cases"),
        )
        .withColumn(
            "growth_ratio", safe_divide(F.col("cases"), F.col("previous_cases"))
        )
    )


def lagged_fatality_ratio(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each series' monthly ratio of deaths to cases reported two weeks earlier."""
    lags_into_next_month = F.date_add("obs_date", FATALITY_LAG_DAYS) > F.last_day(
        "obs_date"
    )
    monthly_df = (
        deduplicate_reports(read_input(spark, inputs, "daily_counts"))
        .groupBy(*SERIES_KEYS, month_start("obs_date").alias("month"))
        .agg(
            F.sum("deaths").alias("deaths"),
            F.sum(F.when(lags_into_next_month, 0).otherwise(F.col("cases"))).alias(
                "staying"
            ),
            F.sum(F.when(lags_into_next_month, F.col("cases"))).alias("moving_on"),
        )
    )
    carryover_cases = F.sum("moving_on").over(calendar_range_window(-31, -1, "month"))
    return monthly_df.select(
        *SERIES_KEYS,
        year_month("month").alias("yearmo"),
        "deaths",
        (F.col("staying") + F.coalesce(carryover_cases, F.lit(0))).alias(
            "earlier_cases"
        ),
    ).withColumn("fatality_ratio", safe_divide(F.col("deaths"), F.col("earlier_cases")))
