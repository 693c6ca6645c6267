"""Build one dense vector per series over the periods in which any series had cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.session import checkpoint_to_shared_root


def build_case_vectors(
    counts_df: DataFrame, period_col: str, min_periods: int = 1
) -> tuple[DataFrame, list]:
    """Build vectors for series with positive ``cases`` in at least ``min_periods`` weeks or months.

    Returns a DataFrame with each ``vector``, its sum (``cases``) and its L2 norm (``length``), and
    the list of periods in vector order. Periods without positive cases are filled with 0.
    """
    cases = F.col("cases")
    sparse_df = checkpoint_to_shared_root(
        counts_df.where(cases > 0)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(period_col, cases))).alias(
                "by_period"
            ),
            F.sum(cases).alias("cases"),
            F.sqrt(F.sum(F.pow(cases, 2))).alias("length"),
        )
        .where(F.size("by_period") >= min_periods)
    )
    periods_df = sparse_df.select(F.explode(F.map_keys("by_period"))).distinct()
    periods = sorted(row[0] for row in periods_df.collect())
    period_array = F.lit(periods).cast(
        f"array<{counts_df.schema[period_col].dataType.simpleString()}>"
    )
    vector = F.transform(
        period_array, lambda period: F.coalesce(F.col("by_period")[period], F.lit(0))
    )
    return (
        sparse_df.select(*SERIES_KEYS, vector.alias("vector"), "cases", "length"),
        periods,
    )
