"""Models of case growth and of the lagged relationship between cases and deaths."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.functions.dates import month_start, year_month
from epitally.operators.cleaning import aggregate_daily_counts
from epitally.operators.per_series import map_series
from epitally.operators.periods import aggregate_weekly_counts
from epitally.operators.series import ordered_series_window
from epitally.session import register_pickle_by_value
from epitally.sources.inputs import Inputs, read_input

MIN_GROWTH_DAYS = 5
MID_MONTH = 15

MAX_DEATH_LAG = 28
MIN_LAG_PAIRS = 30
# Correlations within this tolerance of the maximum are tied; ties resolve to the shortest lag.
CORRELATION_TIE_TOLERANCE = 1e-9

_LAG_WEEKS = (1, 2, 3)


def growth_rate_fit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit exponential growth to the positive daily cases of every series and month."""
    log_cases = F.log("cases")
    centred_day = F.dayofmonth("obs_date") - MID_MONTH
    return (
        aggregate_daily_counts(read_input(spark, inputs, "daily_counts"))
        .where(F.col("cases") > 0)
        .groupBy(*SERIES_KEYS, month_start("obs_date").alias("yearmo"))
        .agg(
            F.count("*").alias("days_used"),
            F.exp(F.regr_slope(log_cases, centred_day)).alias("daily_factor"),
            F.exp(F.regr_intercept(log_cases, centred_day)).alias("mid_month_cases"),
        )
        .where(F.col("days_used") >= MIN_GROWTH_DAYS)
        .withColumn("yearmo", year_month("yearmo"))
    )


def case_death_lag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the lag in days between cases and deaths for each series."""
    return map_series(
        aggregate_daily_counts(read_input(spark, inputs, "daily_counts")),
        ["obs_date", "cases", "deaths"],
        best_lag,
        "lag_days int, correlation double",
    )


def best_lag(days: np.ndarray, cases: np.ndarray, deaths: np.ndarray) -> tuple:
    """Return the lag that maximises the correlation of cases and deaths, with that correlation.

    Returns an empty tuple if no lag has enough paired observations and non-zero variance.
    """
    target_days = days + np.arange(MAX_DEATH_LAG + 1)[:, None]
    target_indices = np.minimum(np.searchsorted(days, target_days), len(days) - 1)
    is_paired = days[target_indices] == target_days
    num_pairs = is_paired.sum(axis=1, keepdims=True)
    x, y = (
        (
            values
            - (values * is_paired).sum(axis=1, keepdims=True) / np.maximum(num_pairs, 1)
        )
        * is_paired
        for values in (cases, deaths[target_indices])
    )
    norm_product = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    valid_lags = np.flatnonzero((num_pairs[:, 0] >= MIN_LAG_PAIRS) & (norm_product > 0))
    if not len(valid_lags):
        return ()
    correlations = (x * y).sum(axis=1)[valid_lags] / norm_product[valid_lags]
    max_corr = correlations.max()
    return [int(valid_lags[correlations >= max_corr - CORRELATION_TIE_TOLERANCE][0])], [
        max_corr
    ]


def deaths_from_cases_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a per-country ridge regression of weekly deaths on the previous three weeks' cases.

    Spark aggregates the normal equations, so a country's rows are never collected into one task;
    only its 3 x 3 system is solved in Python.
    """
    register_pickle_by_value()
    window = ordered_series_window(day="week_start")
    decimal_type = "decimal(18,0)"
    examples = (
        aggregate_weekly_counts(read_input(spark, inputs, "daily_counts"))
        .select(
            "country",
            F.col("deaths").cast(decimal_type),
            *(
                F.lag("cases", n).over(window).cast(decimal_type).alias(f"cases_{n}")
                for n in _LAG_WEEKS
            ),
            F.datediff("week_start", F.lag("week_start", 3).over(window)).alias(
                "days_back"
            ),
        )
        .where(F.col("days_back") == 21)
    )
    lag_columns = [F.col(f"cases_{n}") for n in _LAG_WEEKS]
    product_sums = [
        F.sum(a * b) for a, b in product([*lag_columns, F.col("deaths")], lag_columns)
    ]
    normal_equations = examples.groupBy("country").agg(
        F.count("*").alias("example_count"), F.array(*product_sums).alias("sums")
    )

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        return pa.array(map(ridge_weights, sums.to_pylist()), pa.list_(pa.float64()))

    return normal_equations.withColumn("weights", solve("sums")).select(
        "country",
        "example_count",
        *(F.col("weights")[n - 1].alias(f"weight_{n}") for n in _LAG_WEEKS),
    )


def ridge_weights(sums: Sequence) -> list[float]:
    """Solve ``(X'X + I) w = X'y``, given the nine sums of ``X'X`` and the three of ``X'y``.

    Consecutive weeks are nearly collinear, so this uses Cramer's rule in exact integer arithmetic.
    """
    moments = np.array([int(value) for value in sums], object).reshape(4, 3)
    a, b, c = moments[:3] + np.identity(3, object)
    adjugate = np.array([np.cross(b, c), np.cross(c, a), np.cross(a, b)])
    return (adjugate @ moments[3] / (adjugate[0] @ a)).tolist()
