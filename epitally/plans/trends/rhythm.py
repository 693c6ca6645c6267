"""Measure day-of-week reporting effects and smooth daily counts across reporting gaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import COUNT_COLUMNS, SERIES_KEYS
from epitally.functions.counts import alias_report_counts, safe_divide, sum_counts
from epitally.operators.cleaning import aggregate_daily_counts
from epitally.operators.deltas import all_deltas
from epitally.operators.series import series_window, ordered_series_window
from epitally.sources.inputs import Inputs, read_input, read_raw_tables


def weekday_reporting_factors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the ratio of each weekday's counts to the country's average across all weekdays.

    Weekdays are numbered 1 (Monday) to 7, and all seven are returned for each country. All rows
    are included and unreported days count as 0, so a country that reports evenly from Monday to
    Friday has a factor of 1.4 on those days.
    """
    country_window = series_window(["country"])
    weekday_totals_df = (
        aggregate_daily_counts(read_input(spark, inputs, "daily_counts"))
        .groupBy("country", (F.weekday("obs_date") + 1).alias("reported_on"))
        .agg(F.count("*").alias("days_reported"), *sum_counts())
    )
    weekday_mask = (F.col("weekday") == F.col("reported_on")).cast("int")
    return (
        weekday_totals_df.withColumn(
            "weekday", F.explode(F.sequence(F.lit(1), F.lit(7)))
        )
        .groupBy("country", "weekday")
        .agg(
            *(
                F.sum(F.col(name) * weekday_mask).alias(name)
                for name in ("days_reported", *COUNT_COLUMNS)
            )
        )
        .select(
            "country",
            "weekday",
            "days_reported",
            *(
                safe_divide(F.col(name), F.avg(name).over(country_window)).alias(
                    f"{name}_factor"
                )
                for name in COUNT_COLUMNS
            ),
        )
    )


def spread_gap_figures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return counts for every calendar day, distributing each delta evenly over its reporting gap.

    The daily shares are integers that differ by at most one and sum exactly to the delta.
    """
    span, step = F.col("span"), F.col("step")
    days_since_previous = F.datediff(
        "obs_date", F.lag("obs_date").over(ordered_series_window())
    )

    def compute_daily_share(name: str) -> Column:
        return F.floor(F.col(name) * step / span) - F.floor(
            F.col(name) * (step - 1) / span
        )

    return (
        all_deltas(read_raw_tables(spark, inputs))
        .withColumn("span", F.coalesce(days_since_previous, F.lit(1)))
        .withColumn("step", F.explode(F.sequence(F.lit(1), span)))
        .withColumns({name: compute_daily_share(name) for name in COUNT_COLUMNS})
        .select(
            F.date_sub("obs_date", span - step).alias("obs_date"),
            *SERIES_KEYS,
            (step == span).alias("reported"),
            *alias_report_counts("daily"),
        )
    )
