"""Aggregates, ratios and report aliases for case and death counts."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.domain import COUNT_COLUMNS

INCIDENCE_SCALE = 100_000


def sum_counts() -> list[Column]:
    """Return sum aggregates for ``cases`` and ``deaths``, preserving the column names."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def alias_report_counts(period: Literal["daily", "monthly", "custom"]) -> list[Column]:
    """Alias ``cases`` and ``deaths`` to their report column names for the given period."""
    return [
        F.col(name).alias(f"number_of_covid_{name}_{period}") for name in COUNT_COLUMNS
    ]


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    return F.when(divisor > 0, dividend / divisor)


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``."""
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def incidence(cases: Column, population: Column) -> Column:
    """Return cases per 100,000 people if the population is positive, otherwise null."""
    return safe_divide(cases * float(INCIDENCE_SCALE), population)


def meets_incidence_threshold(
    cases: Column, population: Column, threshold: int
) -> Column:
    """Check for at least ``threshold`` cases per 100,000 people, using exact arithmetic."""
    decimal_type = "decimal(20,0)"
    return (population > 0) & (
        cases.cast(decimal_type) * INCIDENCE_SCALE
        >= population.cast(decimal_type) * threshold
    )
