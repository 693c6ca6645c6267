"""Summarise series-level checks in one row per series to show which sources need attention."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import CASES, SERIES_KEYS
from epitally.operators.cleaning import get_non_null_totals
from epitally.plans.loading.bucketing import RAW_TABLES, bucket_by_series
from epitally.plans.quality.series_checks import (
    implausible_totals,
    reconcile_daily_to_totals,
    reporting_gaps,
    unmatched_days,
)
from epitally.sources.inputs import Inputs, read_raw
from epitally.sources.warehouse import Warehouse


def series_scorecard(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Count reported, missing, unmatched and implausible days and lost cases per cases series.

    The raw tables are cleaned and bucketed once, so all checks and joins reuse that partitioning.
    """
    bucketed_inputs = bucket_by_series(
        Warehouse(spark, work_dir), inputs, tuple(RAW_TABLES)
    )
    checks = {
        "days_reported": (
            get_non_null_totals(read_raw(spark, bucketed_inputs, CASES)),
            F.count("*"),
        ),
        "missing_days": (reporting_gaps(spark, bucketed_inputs), F.sum("missing_days")),
        "unmatched_days": (unmatched_days(spark, bucketed_inputs), F.count("*")),
        "implausible_days": (
            implausible_totals(spark, bucketed_inputs),
            F.count_distinct("obs_date"),
        ),
        "cases_lost": (
            reconcile_daily_to_totals(spark, bucketed_inputs),
            F.sum("cases_lost"),
        ),
    }
    metric_dfs = [
        df.groupBy(*SERIES_KEYS).agg(agg_expr.alias(name))
        for name, (df, agg_expr) in checks.items()
    ]
    return reduce(
        lambda acc, df: acc.join(df, list(SERIES_KEYS), "left"), metric_dfs
    ).fillna(0)
