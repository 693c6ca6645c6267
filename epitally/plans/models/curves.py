"""Per-series corrections and decompositions, each a short recurrence over the series' history."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from epitally.domain import CASES
from epitally.operators.cleaning import aggregate_daily_counts, get_non_null_totals
from epitally.operators.per_series import map_series
from epitally.operators.periods import aggregate_weekly_cases
from epitally.sources.inputs import Inputs, read_input, read_raw

# Holt smoothing factors for the level (alpha) and trend (beta).
LEVEL_WEIGHT = 0.5
TREND_WEIGHT = 0.25

# The delay from infection to report is uniformly distributed over three to nine days.
MIN_DELAY = 3
MAX_DELAY = 9
PROJECTION_STEPS = 10

# The serial interval in days is gamma distributed with this mean and standard deviation.
SERIAL_INTERVAL_MEAN = 4.7
SERIAL_INTERVAL_DEVIATION = 2.9
SERIAL_INTERVAL_DAYS = 14
# Below this many new or infectious cases per week, the reproduction number is mostly noise.
MIN_WEEK_CASES = 12

# Penalty per segment: the reduction in squared error of ln(1 + weekly cases) needed to add one.
PHASE_PENALTY = 3.0


def monotone_totals_fit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit the closest non-decreasing curve to each series' cumulative cases."""
    return map_series(
        get_non_null_totals(read_raw(spark, inputs, CASES)),
        ["obs_date", "total"],
        lambda days, totals: (days, totals, fit_isotonic_regression(totals)),
        "obs_date date, number_of_cases bigint, fitted_total double",
    )


def smoothed_trend_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Smooth each series' weekly cases with Holt's method and forecast one week ahead."""
    return map_series(
        aggregate_weekly_cases(read_input(spark, inputs, "daily_counts")),
        ["week_start", "cases"],
        smooth_trend,
        "week_start date, cases bigint, smoothed_cases double, next_week_cases double",
    )


def infection_back_projection(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate daily infections by deconvolving the reporting delay from reported cases."""
    return map_series(
        aggregate_daily_counts(read_input(spark, inputs, "daily_counts")),
        ["obs_date", "cases"],
        back_project,
        "infection_date date, infections double",
    )


def reproduction_number(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the effective reproduction number per series and day over the trailing week."""
    return map_series(
        aggregate_daily_counts(read_input(spark, inputs, "daily_counts")),
        ["obs_date", "cases"],
        renewal_ratio,
        "obs_date date, week_cases bigint, reproduction_number double, standard_error double, "
        "thin_week boolean, short_history boolean",
    )


def wave_change_points(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the minimum-cost piecewise-constant segmentation of each series' weekly cases."""
    return map_series(
        aggregate_weekly_cases(read_input(spark, inputs, "daily_counts")),
        ["week_start", "cases"],
        split_into_phases,
        "week_count bigint, least_cost double, phase_starts array<date>",
    )


def fit_isotonic_regression(totals: np.ndarray) -> np.ndarray:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA)."""
    block_sums, block_sizes = [], []
    for total in totals.tolist():
        size = 1
        while block_sums and block_sums[-1] * size > total * block_sizes[-1]:
            total += block_sums.pop()
            size += block_sizes.pop()
        block_sums.append(total)
        block_sizes.append(size)
    return np.repeat(np.divide(block_sums, block_sizes), block_sizes)


def smooth_trend(weeks: np.ndarray, reported: np.ndarray) -> tuple:
    """Apply Holt's linear smoothing from the first week to the last, zero-filling gaps."""
    week_starts, cases = _fill_missing_dates(weeks, reported, step=7)
    level, trend = float(cases[0]), 0.0
    levels, forecasts = [level], [level]
    for observed in cases[1:].tolist():
        previous_level = level
        level = LEVEL_WEIGHT * observed + (1 - LEVEL_WEIGHT) * (previous_level + trend)
        trend = TREND_WEIGHT * (level - previous_level) + (1 - TREND_WEIGHT) * trend
        levels.append(level)
        forecasts.append(level + trend)
    return week_starts, cases, levels, forecasts


def back_project(days: np.ndarray, reported: np.ndarray) -> tuple:
    """Deconvolve the reporting delay with Richardson-Lucy, initialised at one infection per day."""
    _, cases = _fill_missing_dates(days, np.maximum(reported, 0), step=1)
    delay_kernel = np.ones(MAX_DELAY - MIN_DELAY + 1)
    normaliser = np.convolve(np.ones(len(cases)), delay_kernel)
    infections = np.ones(len(normaliser))
    for _ in range(PROJECTION_STEPS):
        expected = np.convolve(infections, delay_kernel, "valid") / len(delay_kernel)
        ratio = np.divide(cases, expected, out=np.zeros(len(cases)), where=expected > 0)
        infections *= np.convolve(ratio, delay_kernel) / normaliser
    return days[0] - MAX_DELAY + np.arange(len(infections)), infections


def renewal_ratio(days: np.ndarray, reported: np.ndarray) -> tuple:
    """Compute the ratio of trailing 7-day cases to total infectiousness (Cori et al., 2013).

    Returns one row per day in the series' date range; the ratio is null where infectiousness is
    zero. Flags mark weeks with too few cases or less than a full serial interval of prior history.
    """
    dates, cases = _fill_missing_dates(days, np.maximum(reported, 0), step=1)
    scale = SERIAL_INTERVAL_DEVIATION**2 / SERIAL_INTERVAL_MEAN
    lags = np.arange(SERIAL_INTERVAL_DAYS + 1)
    weights = lags ** (SERIAL_INTERVAL_MEAN / scale - 1) * np.exp(-lags / scale)
    week_cases = np.convolve(cases, np.ones(7, int))[: len(cases)]
    infectiousness = np.convolve(week_cases, weights / weights.sum())[: len(cases)]
    divisor = np.ma.masked_equal(infectiousness, 0)
    return (
        dates,
        week_cases,
        week_cases / divisor,
        np.sqrt(week_cases) / divisor,
        np.minimum(week_cases, np.rint(infectiousness)) < MIN_WEEK_CASES,
        dates < dates[0] + SERIAL_INTERVAL_DAYS + 6,
    )


def split_into_phases(weeks: np.ndarray, cases: np.ndarray) -> tuple:
    """Detect change points by optimal partitioning (dynamic programming over prefixes)."""
    log_cases = np.log1p(cases)
    sums, sq_sums = (
        np.concatenate([[0.0], np.cumsum(log_cases**power)]) for power in (1, 2)
    )
    min_cost = np.zeros(len(sums))
    last_start = np.zeros(len(sums), int)
    for end in range(1, len(sums)):
        lengths = np.arange(end, 0, -1)
        squared_error = (
            sq_sums[end] - sq_sums[:end] - (sums[end] - sums[:end]) ** 2 / lengths
        )
        costs = min_cost[:end] + squared_error + PHASE_PENALTY
        last_start[end] = costs.argmin()
        min_cost[end] = costs[last_start[end]]
    starts = [last_start[-1]]
    while starts[-1]:
        starts.append(last_start[starts[-1]])
    return [len(weeks)], [min_cost[-1]], [weeks[starts[::-1]].tolist()]


def _fill_missing_dates(days: np.ndarray, values: np.ndarray, step: int) -> tuple:
    """Reindex to every ``step``-th day from the first date to the last, zero-filling gaps."""
    dates = np.arange(days[0], days[-1] + 1, step)
    filled = np.zeros(len(dates), values.dtype)
    filled[(days - days[0]) // step] = values
    return dates, filled
