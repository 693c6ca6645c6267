"""Standard reports covering all series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.domain import DEFAULT_END, DEFAULT_START
from epitally.functions.counts import alias_report_counts, safe_divide, sum_counts
from epitally.operators import reports
from epitally.operators.deltas import all_deltas
from epitally.operators.periods import aggregate_monthly_counts, sum_by_month
from epitally.operators.slicing import filter_date_range
from epitally.sources.inputs import Inputs, read_input, read_raw_tables


def report_latest_day(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the latest daily cases and deaths for each series, including stale series."""
    return reports.latest_day(read_input(spark, inputs, "daily_counts"))


def report_monthly_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sum new cases and deaths by series and calendar month."""
    return reports.monthly_totals(read_input(spark, inputs, "daily_counts"))


def report_range_totals(
    spark: SparkSession,
    inputs: Inputs,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Sum new cases and deaths by country over a date range."""
    return reports.range_totals(read_input(spark, inputs, "daily_counts"), start, end)


def report_range_detail(
    spark: SparkSession,
    inputs: Inputs,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Return daily new cases and deaths for each country over a date range."""
    in_range_df = filter_date_range(
        read_input(spark, inputs, "daily_counts"), start, end
    )
    return reports.day_listing(reports.country_days(in_range_df))


def preview_daily_rows(spark: SparkSession, inputs: Inputs, size: int = 5) -> DataFrame:
    """Return the first ``size`` rows of the clean table by country and date, both descending."""
    return reports.preview(read_input(spark, inputs, "daily_counts"), size)


def monthly_report_from_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute new cases and deaths by country and month directly from raw cumulative totals."""
    monthly_df = sum_by_month(all_deltas(read_raw_tables(spark, inputs)), ["country"])
    return monthly_df.select("yearmo", "country", *alias_report_counts("monthly"))


def monthly_continent_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up monthly cases and deaths to country, continent and world level in one report."""
    country_monthly_df = (
        aggregate_monthly_counts(read_input(spark, inputs, "daily_counts"))
        .groupBy("country", "yearmo")
        .agg(F.count("*").alias("series_count"), *sum_counts())
    )
    place_by_grain = F.map_from_arrays(
        F.lit(["country", "continent", "world"]),
        F.array("country", F.coalesce("continent", F.lit("Unknown")), F.lit("World")),
    )
    return (
        country_monthly_df.join(
            read_input(spark, inputs, "countries"), "country", "left"
        )
        .select("*", F.explode(place_by_grain).alias("grain", "place"))
        .groupBy("yearmo", "grain", "place")
        .agg(F.sum("series_count").alias("series_count"), *sum_counts())
        .select(
            "yearmo", "grain", "place", "series_count", *alias_report_counts("monthly")
        )
    )


def top_areas_by_month(spark: SparkSession, inputs: Inputs, size: int = 5) -> DataFrame:
    """Return the top areas by new cases per country and month, with their share of the total.

    Country totals use a separate aggregation instead of a window sum. This lets Spark apply the
    top-N limit to each partition before the shuffle, so no single task receives all rows of a
    large country.
    """
    monthly_df = aggregate_monthly_counts(read_input(spark, inputs, "daily_counts"))
    keys = ["country", "yearmo"]
    rank_no = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("cases"), "area")
    )
    top_areas_df = monthly_df.withColumn("rank_no", rank_no).where(
        F.col("rank_no") <= size
    )
    country_totals_df = monthly_df.groupBy(*keys).agg(
        F.sum("cases").alias("country_cases")
    )
    return top_areas_df.join(country_totals_df, keys).select(
        *keys,
        "rank_no",
        "area",
        F.col("cases").alias("number_of_covid_cases_monthly"),
        safe_divide(F.col("cases"), F.col("country_cases")).alias("case_share"),
    )
