"""Date filters that support predicate pushdown and partition pruning.

They compare ``obs_date`` in its stored type, so Parquet statistics and JDBC sources can skip
rows even when dates are stored as ISO strings. The bound is also applied to the ``yearmo``
partition column, if present. Invalid date strings may pass; cleaning removes them downstream.
"""

from collections.abc import Callable
from datetime import date
from operator import ge, gt, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.dates import year_month


def filter_after_date(df: DataFrame, cutoff: date) -> DataFrame:
    """Keep rows dated strictly after ``cutoff``."""
    return _filter_by_date_bound(df, cutoff, gt, ge)


def is_after(df: DataFrame, cutoff: date) -> Column:
    """Return the ``filter_after_date`` predicate, for use in compound conditions."""
    return _build_date_predicate(df, cutoff, gt, ge)


def filter_from_date(df: DataFrame, start: date) -> DataFrame:
    """Keep rows dated on or after ``start``."""
    return _filter_by_date_bound(df, start, ge, ge)


def filter_through_date(df: DataFrame, end: date) -> DataFrame:
    """Keep rows dated on or before ``end``."""
    return _filter_by_date_bound(df, end, le, le)


def filter_date_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Keep rows from ``start`` to ``end`` inclusive; the result is empty if ``start > end``."""
    return filter_through_date(filter_from_date(df, start), end)


def filter_loaded_before(df: DataFrame, cutoff: date) -> DataFrame:
    """Keep raw rows loaded before the start of the ``cutoff`` date."""
    return df.where(
        F.col("loaded_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    )


def filter_loaded_since(df: DataFrame, cutoff: date) -> DataFrame:
    """Keep raw rows loaded on or after the ``cutoff`` date."""
    return df.where(
        F.col("loaded_at") >= F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add ``yearmo``, the partition column of stored daily tables."""
    return df.withColumn("yearmo", year_month("obs_date"))


def _filter_by_date_bound(
    df: DataFrame, bound: date, date_op: Callable, month_op: Callable
) -> DataFrame:
    return df.where(_build_date_predicate(df, bound, date_op, month_op))


def _build_date_predicate(
    df: DataFrame, bound: date, date_op: Callable, month_op: Callable
) -> Column:
    predicate = date_op(
        F.col("obs_date"), F.lit(str(bound)).cast(dict(df.dtypes)["obs_date"])
    )
    if "yearmo" in df.columns:
        predicate &= month_op(F.col("yearmo"), str(bound)[:7])
    return predicate
