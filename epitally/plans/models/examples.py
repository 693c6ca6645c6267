"""Weekly training examples and features for the forecast model and the surge classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.functions.counts import clamp
from epitally.operators.cleaning import filter_valid_rows
from epitally.operators.periods import aggregate_weekly_cases
from epitally.operators.series import ordered_series_window
from epitally.session import checkpoint_to_shared_root

# A log change beyond this (about a doubling) is more often a backlog or recount than real growth.
_JUMP_THRESHOLD = 0.7
# Weight of the zero-growth prior in a country's mean growth, which matters when few areas report.
_PRIOR_WEIGHT = 5.0


def build_weekly_examples(daily_counts: DataFrame) -> DataFrame:
    """Build examples for weeks that follow three consecutive reported weeks.

    ``features`` uses only those three weeks. The result covers reported weeks that are complete as
    of the table's latest date, plus the first incomplete week, for which ``cases`` is null.
    """
    max_date = F.lit(filter_valid_rows(daily_counts).agg(F.max("obs_date")).first()[0])
    window = ordered_series_window(day="week_start")

    def cases_at_offset(week_offset: int) -> Column:
        day_offset = F.datediff(
            F.lead("week_start", week_offset).over(window), "week_start"
        )
        return F.when(
            day_offset == 7 * week_offset, F.lead("cases", week_offset).over(window)
        )

    # Each row targets the week after a reported week, whether or not the target week was reported.
    # This prevents the country growth feature from leaking which areas continued to report.
    lagged_cases = aggregate_weekly_cases(daily_counts).select(
        *SERIES_KEYS,
        F.date_add("week_start", 7).alias("week_start"),
        cases_at_offset(1).alias("cases"),
        F.col("cases").alias("previous_cases"),
        cases_at_offset(-1).alias("second_last"),
        cases_at_offset(-2).alias("third_last"),
    )
    is_complete = F.date_add("week_start", 6) <= max_date
    is_forecast_week = ~is_complete & (F.date_sub("week_start", 1) <= max_date)
    return checkpoint_to_shared_root(
        lagged_cases.dropna(subset=["second_last", "third_last"])
        .where((is_complete & F.col("cases").isNotNull()) | is_forecast_week)
        .join(_compute_country_growth(lagged_cases), ["country", "week_start"])
        .select(
            *SERIES_KEYS,
            "week_start",
            F.when(is_complete, F.col("cases")).alias("cases"),
            "previous_cases",
            _median_recent_cases().alias("usual_cases"),
            F.array(*growth_features()).alias("features"),
        )
    )


def growth_features() -> list[Column]:
    """Return features for recent series and country log growth, and anomalies in the last week."""
    log_lag1, log_lag2, log_lag3 = map(
        F.log1p, ("previous_cases", "second_last", "third_last")
    )
    return [
        clamp(log_lag1 - log_lag2, 1.0),
        clamp(log_lag2 - log_lag3, 1.0),
        F.col("country_growth"),
        F.greatest(log_lag1 - log_lag2 - _JUMP_THRESHOLD, F.lit(0.0)),
        F.least(log_lag1 - log_lag2 + _JUMP_THRESHOLD, F.lit(0.0)),
        F.log1p(_median_recent_cases()) - log_lag1,
    ]


def _compute_country_growth(lagged_cases: DataFrame) -> DataFrame:
    """Average the prior week's growth over each country's areas, weighted by log case count."""
    weight = F.log1p(F.least("previous_cases", "second_last"))
    growth = clamp(F.log1p("previous_cases") - F.log1p("second_last"), 1.0)
    return (
        lagged_cases.dropna(subset="second_last")
        .groupBy("country", "week_start")
        .agg(
            (F.sum(growth * weight) / (F.sum(weight) + _PRIOR_WEIGHT)).alias(
                "country_growth"
            )
        )
    )


def _median_recent_cases() -> Column:
    return F.sort_array(F.array("previous_cases", "second_last", "third_last"))[1]
