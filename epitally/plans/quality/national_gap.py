"""Reconcile a feed's national totals against the sum of its area totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import NATIONAL_AREA
from epitally.operators.feed import extract_feed_entries, deduplicate_by_max_total
from epitally.operators.series import series_day_keys, ordered_series_window
from epitally.sources.inputs import Inputs, read_input

_COUNTRY_KEY = ("run_date", "metric", "country")
_AREA_KEY = (*_COUNTRY_KEY, "area")


def national_series_gap(
    spark: SparkSession, inputs: Inputs, feed: str = "regional_responses"
) -> DataFrame:
    """Compare each country's national total with the sum of its areas, per run, metric and day.

    Each area's latest total is carried forward indefinitely. Using a running sum of area deltas
    avoids joining each area to a date spine and keeps the country window to one row per day.
    """
    entries_df = extract_feed_entries(read_input(spark, inputs, feed)).where(
        F.col("total").isNotNull()
    )
    is_subnational = F.col("area") != NATIONAL_AREA
    total = F.col("total")
    national_total = F.col("national")
    delta = total - F.coalesce("previous", F.lit(0))
    daily_df = (
        deduplicate_by_max_total(entries_df, series_day_keys(_AREA_KEY))
        .withColumn("previous", F.lag(total).over(ordered_series_window(_AREA_KEY)))
        .groupBy(*_COUNTRY_KEY, "obs_date")
        .agg(
            F.max(F.when(~is_subnational, total)).alias("national"),
            F.sum(F.when(is_subnational, delta)).alias("change"),
            F.count_if(is_subnational & F.col("previous").isNull()).alias(
                "areas_starting"
            ),
            F.count_if(is_subnational).alias("areas_reporting"),
        )
    )
    running_window = ordered_series_window(_COUNTRY_KEY)
    area_total = F.sum("change").over(running_window)
    return daily_df.select(
        *_COUNTRY_KEY,
        "obs_date",
        national_total.alias("national_total"),
        area_total.alias("area_total"),
        F.sum("areas_starting").over(running_window).alias("areas_known"),
        "areas_reporting",
        (national_total - area_total).alias("gap"),
        F.try_divide(national_total - area_total, national_total).alias("gap_share"),
    )
