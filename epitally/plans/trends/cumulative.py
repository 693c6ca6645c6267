"""Cumulative metrics: gap-filled totals, country totals, running totals and doubling times."""

from bisect import bisect_right

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.domain import CASES, COUNT_COLUMNS, MEASURES, SERIES_KEYS
from epitally.functions.dates import month_start
from epitally.operators.cleaning import aggregate_daily_counts, get_non_null_totals
from epitally.operators.per_series import map_series
from epitally.operators.series import ordered_series_window, to_deltas
from epitally.sources.inputs import Inputs, read_input, read_raw


def fill_calendar_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fill date gaps in each cases series with forward-filled and linearly interpolated totals."""
    window = ordered_series_window()
    days_to_next = F.coalesce(
        F.datediff(F.lead("obs_date").over(window), "obs_date"), F.lit(1)
    )
    delta_to_next = F.coalesce(F.lead("total").over(window) - F.col("total"), F.lit(0))
    interpolated_total = F.col("total") + F.col("rise") * F.col("offset") / F.col(
        "span"
    )
    return (
        get_non_null_totals(read_raw(spark, inputs, CASES))
        .withColumns({"span": days_to_next, "rise": delta_to_next})
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            *SERIES_KEYS,
            F.date_add("obs_date", "offset").alias("obs_date"),
            (F.col("offset") == 0).alias("reported"),
            F.col("total").alias("carried_total"),
            interpolated_total.alias("interpolated_total"),
        )
    )


def country_cumulative_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each country's cumulative cases from areas that report on different days.

    Area deltas are aggregated by country and date. A running sum over that small result gives the
    same totals as forward-filling each area, without generating rows for its missing dates.
    """
    is_first = F.lag("obs_date").over(ordered_series_window()).isNull()
    deltas_df = to_deltas(
        get_non_null_totals(read_raw(spark, inputs, CASES)), ["total"]
    )
    country_daily_df = (
        deltas_df.withColumn("is_first", is_first)
        .groupBy("country", "obs_date")
        .agg(
            F.sum("total").alias("change"),
            F.count_if("is_first").alias("new_areas"),
            F.count("*").alias("areas_reporting"),
        )
    )
    running_window = ordered_series_window(["country"])
    return country_daily_df.select(
        "country",
        "obs_date",
        F.sum("change").over(running_window).alias("number_of_cases"),
        F.sum("new_areas").over(running_window).alias("areas_known"),
        "areas_reporting",
    )


def running_totals_from_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute overall and month-to-date running totals from the stored daily counts."""
    running_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_new_month = F.lag("obs_date").over(ordered_series_window()) < month_start(
        "obs_date"
    )
    totals_df = aggregate_daily_counts(
        read_input(spark, inputs, "daily_counts")
    ).select(
        *SERIES_KEYS,
        "obs_date",
        *COUNT_COLUMNS,
        is_new_month.alias("opens_month"),
        *(
            F.sum(measure.name).over(running_window).alias(measure.total_column)
            for measure in MEASURES
        ),
    )
    # Subtract each month's opening total to avoid a second sort by month.
    for measure in MEASURES:
        total = F.col(measure.total_column)
        opening_total = F.last(
            F.when(F.col("opens_month"), total - F.col(measure.name)), True
        )
        month_to_date = total - F.coalesce(opening_total.over(running_window), F.lit(0))
        totals_df = totals_df.withColumn(f"{measure.name}_month_to_date", month_to_date)
    return totals_df.drop(*COUNT_COLUMNS, "opens_month")


def days_since_half(days: np.ndarray, totals: np.ndarray) -> list[int | None]:
    """Return, for each day, the days since the total was last at most half its current value.

    The result is None where there is no such day. A day remains a candidate only while all later
    totals are higher, so candidates are kept in a monotonic stack and found by binary search.
    """
    candidate_totals = []
    candidate_days = []
    doubling_days = []
    for day, total in zip(days.tolist(), totals.tolist(), strict=True):
        num_matches = bisect_right(candidate_totals, total // 2)
        doubling_days.append(
            day - candidate_days[num_matches - 1] if num_matches else None
        )
        while candidate_totals and candidate_totals[-1] >= total:
            candidate_totals.pop()
            candidate_days.pop()
        candidate_totals.append(total)
        candidate_days.append(day)
    return doubling_days


def doubling_time(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the days since cumulative cases were at most half as high, per series and date."""
    positive_totals_df = get_non_null_totals(read_raw(spark, inputs, CASES)).where(
        F.col("total") > 0
    )
    doubling_df = map_series(
        positive_totals_df,
        ["obs_date", "total"],
        lambda days, totals: (days, totals, days_since_half(days, totals)),
        "obs_date date, number_of_cases bigint, doubling_days int",
    )
    half_date = F.date_sub("obs_date", "doubling_days").alias("half_date")
    return doubling_df.select(
        *SERIES_KEYS, "obs_date", "number_of_cases", half_date, "doubling_days"
    )
