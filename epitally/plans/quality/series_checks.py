"""Series-level checks on the raw tables: gaps, decreasing totals, freshness and reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.domain import CASES, COUNT_COLUMNS, SERIES_KEYS
from epitally.operators.cleaning import (
    get_non_null_totals,
    pivot_totals_by_dataset,
    pivot_current_totals,
    filter_valid_rows,
)
from epitally.operators.layout import Step, settle_in_layout
from epitally.operators.series import (
    series_window,
    ordered_series_window,
    union_with_label,
    to_deltas,
)
from epitally.session import checkpoint_to_shared_root, estimate_num_partitions
from epitally.sources.inputs import (
    Inputs,
    is_multi_split_input,
    read_raw,
    read_raw_tables,
)


def unmatched_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find days present in only one raw table, and the next matched day their counts roll into."""
    has_cases = F.col("has_cases")
    has_deaths = F.col("has_deaths")
    is_unmatched = has_cases != has_deaths
    # Descending date order makes this a running minimum, which takes one pass per series.
    descending_window = series_window().orderBy(F.desc("obs_date"))
    matched_date = F.when(F.col("present_in").isNull(), F.col("obs_date"))

    def find_unmatched(pivoted_df: DataFrame) -> DataFrame:
        return (
            pivoted_df.select(
                *SERIES_KEYS,
                "obs_date",
                F.when(
                    is_unmatched, F.when(has_cases, "cases").otherwise("deaths")
                ).alias("present_in"),
                F.when(is_unmatched, F.coalesce(*COUNT_COLUMNS)).alias("total"),
            )
            .withColumn("folds_into", F.min(matched_date).over(descending_window))
            .dropna(subset="present_in")
        )

    return _check_each_series(spark, inputs, find_unmatched)


def implausible_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find cumulative totals that decrease, and days where total deaths exceed total cases."""
    preceding_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_totals = {
        f"previous_{name}": F.last(name, ignorenulls=True).over(preceding_window)
        for name in COUNT_COLUMNS
    }
    rules = [
        (
            "cases_fell",
            "cases",
            "previous_cases",
            F.col("cases") < F.col("previous_cases"),
        ),
        (
            "deaths_fell",
            "deaths",
            "previous_deaths",
            F.col("deaths") < F.col("previous_deaths"),
        ),
        ("deaths_above_cases", "deaths", "cases", F.col("deaths") > F.col("cases")),
    ]
    findings = [
        F.when(
            is_violated,
            F.struct(
                F.lit(rule_name).alias("finding"),
                F.col(total_col).alias("total"),
                F.col(comparison_col).alias("compared_with"),
            ),
        )
        for rule_name, total_col, comparison_col, is_violated in rules
    ]

    def find_violations(pivoted_df: DataFrame) -> DataFrame:
        findings_df = pivoted_df.withColumns(previous_totals).select(
            *SERIES_KEYS, "obs_date", F.inline(F.array(findings))
        )
        return findings_df.dropna(subset="finding")

    return _check_each_series(spark, inputs, find_violations, known_only=True)


def reporting_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find missing date ranges in each cases series and the change in total across each gap."""
    window = ordered_series_window()
    return (
        get_non_null_totals(read_raw(spark, inputs, CASES))
        .withColumn("previous_date", F.lag("obs_date").over(window))
        .select(
            *SERIES_KEYS,
            F.date_add("previous_date", 1).alias("gap_start"),
            F.date_sub("obs_date", 1).alias("gap_end"),
            (F.datediff("obs_date", "previous_date") - 1).alias("missing_days"),
            (F.col("total") - F.lag("total").over(window)).alias("cases_across"),
        )
        .where(F.col("missing_days") > 0)
    )


def series_freshness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how far each series lags its dataset's latest date and when its total last changed."""
    raw_tables = read_raw_tables(spark, inputs)
    activity_by_dataset = {
        name: _summarise_activity(get_non_null_totals(df))
        for name, df in raw_tables.items()
    }
    activity_df = checkpoint_to_shared_root(union_with_label(activity_by_dataset))
    # Safe to broadcast: one row for each of the two datasets.
    latest_dates_df = activity_df.groupBy("dataset").agg(
        F.max("last_date").alias("newest")
    )
    return activity_df.join(F.broadcast(latest_dates_df), "dataset").select(
        "dataset",
        *SERIES_KEYS,
        "days_reported",
        "first_date",
        "last_date",
        F.datediff("newest", "last_date").alias("days_behind"),
        "last_change",
    )


def reconcile_daily_to_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare summed daily counts with the latest totals to measure counts lost to null totals."""

    def compute_lost_count(name: str) -> Column:
        total = F.col(f"{name}_total")
        latest_total = F.max_by(total, F.when(total.isNotNull(), F.col("obs_date")))
        return (F.coalesce(latest_total, F.lit(0)) - F.sum(name)).alias(f"{name}_lost")

    def reconcile(pivoted_df: DataFrame) -> DataFrame:
        matched_df = pivoted_df.where("has_cases AND has_deaths")
        deltas_df = to_deltas(
            matched_df.withColumns(
                {f"{name}_total": F.col(name) for name in COUNT_COLUMNS}
            )
        )
        sum_exprs = [F.sum(name).alias(f"{name}_summed") for name in COUNT_COLUMNS]
        return deltas_df.groupBy(*SERIES_KEYS).agg(
            *sum_exprs, *map(compute_lost_count, COUNT_COLUMNS)
        )

    return _check_each_series(spark, inputs, reconcile)


def reporting_delay_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the cumulative distribution of arrival delays per dataset and country.

    The remaining share is late-arriving data that a cursor advancing after that delay would miss.
    """
    group_keys = ("dataset", "country")
    delay = F.datediff(F.min("loaded_at").cast("date"), "obs_date")
    cumulative_count = F.sum("day_count").over(
        series_window(group_keys).orderBy("delay_days")
    )
    return (
        filter_valid_rows(union_with_label(read_raw_tables(spark, inputs)))
        .groupBy(*group_keys, "area", "obs_date")
        .agg(delay.alias("delay_days"))
        .groupBy(*group_keys, "delay_days")
        .agg(F.count("*").alias("day_count"))
        .withColumn(
            "share_arrived",
            cumulative_count / F.sum("day_count").over(series_window(group_keys)),
        )
    )


def _check_each_series(
    spark: SparkSession, inputs: Inputs, check: Step, known_only: bool = False
) -> DataFrame:
    """Apply a per-series ``check`` to the pivoted totals (see ``pivot_current_totals``).

    Large files are shuffled once, by series, at the cost of first checking for skew. That overhead
    is not worth it for small files, and DataFrame inputs may be bucketed and need no shuffle.
    """
    raw_tables = read_raw_tables(spark, inputs)
    if known_only:
        raw_tables = {
            name: df.where(F.col("total").isNotNull())
            for name, df in raw_tables.items()
        }
    if not any(
        is_multi_split_input(spark, inputs, f"{name}_raw") for name in raw_tables
    ):
        return check(pivot_current_totals(raw_tables))
    unioned_df = union_with_label(raw_tables)
    partition_keys = list(reversed(SERIES_KEYS))
    return settle_in_layout(
        unioned_df,
        lambda df: check(
            pivot_totals_by_dataset(df, list(raw_tables), [*partition_keys, "obs_date"])
        ),
        lambda df: df.repartition(estimate_num_partitions(unioned_df), *partition_keys),
    )


def _summarise_activity(totals_df: DataFrame) -> DataFrame:
    has_changed = ~F.col("total").eqNullSafe(
        F.lag("total").over(ordered_series_window())
    )
    return (
        totals_df.withColumn("moved_on", F.when(has_changed, F.col("obs_date")))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("days_reported"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.max("moved_on").alias("last_change"),
        )
    )
