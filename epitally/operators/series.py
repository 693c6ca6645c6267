"""Core operations on cumulative time series, with configurable key, date and counter columns.

Every function expects at most one row per series and day.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epitally.domain import COUNT_COLUMNS, SERIES_KEYS


def series_day_keys(
    keys: Sequence[str] = SERIES_KEYS, day: str = "obs_date"
) -> list[str]:
    """Return the key columns for a series and day, ordered to minimize sort cost."""
    return [day, *reversed(keys)]


def series_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a window partitioned by series, most granular key first to reduce sort comparisons."""
    return Window.partitionBy(*reversed(keys))


def ordered_series_window(
    keys: Sequence[str] = SERIES_KEYS, day: str = "obs_date"
) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending date."""
    return series_window(keys).orderBy(day)


def calendar_range_window(
    start_offset: int, end_offset: int, day: str = "obs_date"
) -> WindowSpec:
    """Return a per-series range window with offsets in calendar days, regardless of date gaps."""
    return (
        series_window().orderBy(F.unix_date(day)).rangeBetween(start_offset, end_offset)
    )


def join_totals(
    totals_dfs: Mapping[str, DataFrame],
    keys: Sequence[str] = SERIES_KEYS,
    day: str = "obs_date",
) -> DataFrame:
    """Inner-join the DataFrames on series and day, renaming each ``total`` to its mapping key.

    Only days present in every input are kept. Uses a sort-merge join because the inputs are
    similar in size and usually already partitioned and sorted by the join key.
    """
    join_keys = series_day_keys(keys, day)
    renamed_dfs = [
        df.select(*join_keys, F.col("total").alias(name))
        for name, df in totals_dfs.items()
    ]
    return reduce(
        lambda left, right: left.join(right.hint("merge"), join_keys), renamed_dfs
    )


def to_deltas(
    totals_df: DataFrame,
    counter_cols: Sequence[str] = COUNT_COLUMNS,
    keys: Sequence[str] = SERIES_KEYS,
    day: str = "obs_date",
) -> DataFrame:
    """Replace each cumulative counter with its delta from the previous row in the series.

    The first delta equals the first total. A missing day's change is included in the next reported
    day. A decreasing total gives a negative delta, and a null total sets both adjacent deltas to 0.
    """
    window = ordered_series_window(keys, day)
    return totals_df.withColumns(
        {
            name: F.coalesce(F.col(name) - F.lag(name, 1, 0).over(window), F.lit(0))
            for name in counter_cols
        }
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, day: str = "obs_date"
) -> DataFrame:
    """Return the latest row per series. Spark applies a partial group limit before the shuffle."""
    recency_rank = F.row_number().over(series_window(keys).orderBy(F.desc(day)))
    return (
        df.withColumn("recency", recency_rank)
        .where(F.col("recency") == 1)
        .drop("recency")
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "dataset"
) -> DataFrame:
    """Union the DataFrames by column name, labelling each row with its mapping key.

    Duplicates are kept, and missing columns are filled with nulls.
    """
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
