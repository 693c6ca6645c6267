"""Validate and deduplicate stored rows to produce one row per series and day.

Raw rows have the key columns, ``obs_date``, ``total`` and ``loaded_at``. Stored daily rows have
the key columns, ``obs_date`` and the two published daily counts. Names are compared exactly.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from epitally.domain import COUNT_COLUMNS, SERIES_KEYS
from epitally.functions.counts import sum_counts
from epitally.functions.dates import is_iso_date
from epitally.operators.series import series_day_keys, union_with_label


def invalid_key_reason(keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Return ``null_key`` or ``bad_date`` for an invalid series key or date, otherwise null."""
    has_key = reduce(and_, (F.col(name).isNotNull() for name in (*keys, "obs_date")))
    return F.when(~has_key, "null_key").when(~is_iso_date("obs_date"), "bad_date")


def filter_valid_rows(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Keep rows with no ``invalid_key_reason`` and cast ``obs_date`` to a date."""
    non_null_df = df.where(
        reduce(and_, (F.col(name).isNotNull() for name in (*keys, "obs_date")))
    )
    if df.schema["obs_date"].dataType == DateType():
        return non_null_df
    valid_df = non_null_df.where(is_iso_date("obs_date"))
    return valid_df.withColumn("obs_date", F.col("obs_date").try_cast("date"))


def filter_invalid_rows(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, unchanged, with a ``reason`` column."""
    return df.withColumn("reason", invalid_key_reason(keys)).where(
        F.col("reason").isNotNull()
    )


def get_current_totals(
    raw_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the most recently loaded total per series and day, breaking ties by largest total.

    The selected total can be null. ``copies`` counts the raw rows for that series and day.
    """
    return (
        filter_valid_rows(raw_df, keys)
        .groupBy(*series_day_keys(keys))
        .agg(
            F.max(F.struct("loaded_at", "total")).alias("winner"),
            F.count("*").alias("copies"),
        )
        .select(*keys, "obs_date", "winner.total", "winner.loaded_at", "copies")
    )


def get_non_null_totals(
    raw_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Drop rows with a null total, then apply ``get_current_totals``."""
    return get_current_totals(raw_df.where(F.col("total").isNotNull()), keys)


def pivot_current_totals(
    raw_dfs: Mapping[str, DataFrame], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Pivot current totals into one column per table, keeping days present in any table.

    ``has_<name>`` distinguishes a null total from a missing row. This is equivalent to a full outer
    join, but uses a single aggregation because the join would lose any partitioning by series.
    """
    # Spark only recognizes that the tables share a bucketing once table qualifiers are removed.
    unqualified_dfs = {name: df.toDF(*df.columns) for name, df in raw_dfs.items()}
    return pivot_totals_by_dataset(
        filter_valid_rows(union_with_label(unqualified_dfs), keys),
        list(raw_dfs),
        series_day_keys(keys),
    )


def pivot_totals_by_dataset(
    union_df: DataFrame, datasets: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Pivot already validated and unioned rows by ``group_keys``; see ``pivot_current_totals``."""
    record = F.struct("loaded_at", "total")
    latest_by_dataset = {
        name: F.max(F.when(F.col("dataset") == name, record)) for name in datasets
    }
    return union_df.groupBy(*group_keys).agg(
        *(latest.total.alias(name) for name, latest in latest_by_dataset.items()),
        *(
            latest.isNotNull().alias(f"has_{name}")
            for name, latest in latest_by_dataset.items()
        ),
    )


def deduplicate_reports(
    reports_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Deduplicate stored daily rows into ``cases`` and ``deaths`` that are safe to sum.

    Exact duplicates come from retried runs and are dropped. Other rows for the same day are
    amendments and are kept. Null counts become 0. Also supports streaming DataFrames.
    """
    count_cols = [
        F.col(f"number_of_covid_{name}_daily").alias(name) for name in COUNT_COLUMNS
    ]
    return (
        filter_valid_rows(reports_df, keys)
        .select(*keys, "obs_date", *count_cols)
        .distinct()
        .withColumns(
            {
                name: F.coalesce(F.col(name).cast("bigint"), F.lit(0))
                for name in COUNT_COLUMNS
            }
        )
    )


def aggregate_daily_counts(
    reports_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Deduplicate stored daily rows and sum ``cases`` and ``deaths`` per series and day."""
    return (
        deduplicate_reports(reports_df, keys)
        .groupBy(*keys, "obs_date")
        .agg(*sum_counts())
    )


def get_latest_populations(areas: DataFrame) -> DataFrame:
    """Return each series' ``population`` from its latest area record (highest ``area_id``)."""
    return areas.groupBy(*SERIES_KEYS).agg(
        F.max_by("population", "area_id").alias("population")
    )
