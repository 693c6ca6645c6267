"""Detection of outbreak episodes and single-day spikes in each series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.functions.counts import meets_incidence_threshold, sum_counts
from epitally.operators.cleaning import aggregate_daily_counts, get_latest_populations
from epitally.operators.periods import aggregate_weekly_counts
from epitally.operators.series import calendar_range_window, ordered_series_window
from epitally.sources.inputs import Inputs, read_input

# The baseline is the median over the preceding days and requires a minimum number of reports.
BASELINE_DAYS = 28
BASELINE_MIN_REPORTS = 7
# A spike's deviation from the baseline must exceed both the absolute and the relative threshold.
SPIKE_MIN_CASES = 50
SPIKE_MIN_FACTOR = 5


def outbreak_episodes(
    spark: SparkSession, inputs: Inputs, level: int = 100
) -> DataFrame:
    """Find outbreaks per series: consecutive weeks with at least ``level`` cases per 100,000."""
    outbreak_weeks_df = (
        aggregate_weekly_counts(read_input(spark, inputs, "daily_counts"))
        .join(
            get_latest_populations(read_input(spark, inputs, "areas")),
            list(SERIES_KEYS),
        )
        .where(meets_incidence_threshold(F.col("cases"), F.col("population"), level))
    )
    # Gaps and islands: subtracting the row number in weeks gives consecutive weeks the same key.
    row_number = F.row_number().over(ordered_series_window(day="week_start"))
    return (
        outbreak_weeks_df.withColumn(
            "episode", F.date_sub("week_start", row_number * 7)
        )
        .groupBy(*SERIES_KEYS, "episode")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            *sum_counts(),
            F.min_by("week_start", F.struct(-F.col("cases"), "week_start")).alias(
                "peak_week"
            ),
            F.max("cases").alias("peak_cases"),
        )
        .drop("episode")
    )


def spike_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return days whose cases are outliers against the series' rolling median, such as backlogs."""
    recent_cases = F.collect_list("cases").over(
        calendar_range_window(-BASELINE_DAYS, -1)
    )
    size = F.size("recent")
    median_low, median_high = (
        F.get("recent", F.shiftright(index, 1)) for index in (size - 1, size)
    )
    baseline = F.col("baseline")
    threshold = F.greatest(F.lit(SPIKE_MIN_CASES), SPIKE_MIN_FACTOR * F.abs(baseline))
    return (
        aggregate_daily_counts(read_input(spark, inputs, "daily_counts"))
        .withColumn("recent", recent_cases)
        .where(size >= BASELINE_MIN_REPORTS)
        # Wrap the sort in explode so it runs once; a plain alias would be inlined into the filter.
        .withColumn("recent", F.explode(F.array(F.sort_array("recent"))))
        .select(
            *SERIES_KEYS,
            "obs_date",
            "cases",
            ((median_low + median_high) / 2).alias("baseline"),
        )
        .where(F.abs(F.col("cases") - baseline) > threshold)
    )
