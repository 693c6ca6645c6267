"""Compute results for all logged report page requests in one batch.

A request selects one series or, if its area is null, a whole country. Counts are pre-aggregated
at both levels, so each request joins to one or two aggregate rows instead of every day in its
period. Except in ``report_page``, requests with no matching data are omitted from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.domain import COUNT_COLUMNS, SERIES_KEYS
from epitally.functions.counts import alias_report_counts, sum_counts
from epitally.functions.dates import month_start, parse_year_month, year_month
from epitally.operators.cleaning import deduplicate_reports
from epitally.operators.joins import join_as_of, join_salted
from epitally.operators.series import ordered_series_window
from epitally.sources.inputs import Inputs, read_input

_SUM_COLUMNS = ("days_reported", *COUNT_COLUMNS)


def answer_latest_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each request's counts for the latest reported day before the request date."""
    lookups_df = _read_requests(spark, inputs).select(
        "request_id",
        *SERIES_KEYS,
        F.date_sub(F.col("requested_at").cast("date"), 1).alias("as_of"),
    )
    daily_df = _aggregate_by_selection(spark, inputs, F.col("obs_date"))
    return (
        join_as_of(lookups_df, daily_df, SERIES_KEYS, "as_of")
        .where(F.col("obs_date").isNotNull())
        .select(
            "request_id",
            F.col("obs_date").alias("last_date"),
            *alias_report_counts("daily"),
        )
    )


def answer_month_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the totals for each request's selected year and month name."""
    requests_df = _read_requests(spark, inputs).select(
        "request_id",
        *SERIES_KEYS,
        parse_year_month("report_year", "report_month").alias("yearmo"),
    )
    monthly_df = _aggregate_by_selection(spark, inputs, month_start("obs_date"))
    joined_df = join_salted(
        requests_df.dropna(subset="yearmo"),
        monthly_df.withColumn("yearmo", year_month("obs_date")),
        [*SERIES_KEYS, "yearmo"],
    )
    return joined_df.select("request_id", "yearmo", *alias_report_counts("monthly"))


def answer_range_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the totals for each request's date range.

    A range total is the running sum at its end minus the running sum on the day before its start.
    """
    running_sums_df = _compute_running_sums(spark, inputs).drop("on_day")
    bounds = F.create_map(
        F.lit(1), F.col("end_date"), F.lit(-1), F.date_sub("start_date", 1)
    )
    lookups_df = (
        _read_requests(spark, inputs)
        .where(F.col("start_date") <= F.col("end_date"))
        .select("request_id", *SERIES_KEYS, F.explode(bounds).alias("sign", "as_of"))
    )
    return (
        join_as_of(lookups_df, running_sums_df, SERIES_KEYS, "as_of")
        .groupBy("request_id")
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in _SUM_COLUMNS))
        .where(F.col("days_reported") > 0)
        .select("request_id", "days_reported", *alias_report_counts("custom"))
    )


def report_page(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per request with its latest-day, monthly and date-range counts.

    All three sections come from a single as-of join that looks up the running sums on five dates.
    A section is null if its period is invalid or has no rows.
    """
    yearmo = parse_year_month("report_year", "report_month")
    month_start_date = F.concat(yearmo, F.lit("-01")).try_cast("date")
    is_valid_range = F.col("start_date") <= F.col("end_date")
    as_of_dates = {
        "latest": F.date_sub(F.col("requested_at").cast("date"), 1),
        "before_monthly": F.date_sub(month_start_date, 1),
        "through_monthly": F.last_day(month_start_date),
        "before_custom": F.when(is_valid_range, F.date_sub("start_date", 1)),
        "through_custom": F.when(is_valid_range, F.col("end_date")),
    }
    exploded_dates = F.explode(
        F.map_from_arrays(F.lit(list(as_of_dates)), F.array(*as_of_dates.values()))
    )
    requests_df = read_input(spark, inputs, "report_requests")
    lookups_df = requests_df.select(
        "request_id", *SERIES_KEYS, exploded_dates.alias("purpose", "as_of")
    )

    def get_value(purpose: str, name: str) -> Column:
        return F.max(F.when(F.col("purpose") == purpose, F.col(name)))

    def sum_period(period: str, name: str) -> Column:
        opening_total = F.coalesce(get_value(f"before_{period}", name), F.lit(0))
        return get_value(f"through_{period}", name) - opening_total

    def build_section(period: str, first_col: Column, first_alias: str) -> list[Column]:
        columns = {
            f"number_of_covid_{name}_{period}": sum_period(period, name)
            for name in COUNT_COLUMNS
        }
        has_rows = sum_period(period, "days_reported") > 0
        return [
            F.when(has_rows, v).alias(k)
            for k, v in {first_alias: first_col, **columns}.items()
        ]

    last_date_in_month = get_value("through_monthly", "obs_date").cast("string")
    return (
        join_as_of(
            lookups_df, _compute_running_sums(spark, inputs), SERIES_KEYS, "as_of"
        )
        .groupBy("request_id")
        .agg(
            get_value("latest", "obs_date").alias("last_date"),
            *(
                get_value("latest", f"on_day.{n}").alias(f"number_of_covid_{n}_daily")
                for n in COUNT_COLUMNS
            ),
            *build_section("monthly", F.substring(last_date_in_month, 1, 7), "yearmo"),
            *build_section(
                "custom", sum_period("custom", "days_reported"), "days_reported"
            ),
        )
    )


def _compute_running_sums(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute running sums of counts and reported days for each selection and date.

    The ``on_day`` struct holds the counts for that date alone.
    """
    running_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _aggregate_by_selection(spark, inputs, F.col("obs_date"))
        .withColumns({"on_day": F.struct(*COUNT_COLUMNS), "days_reported": F.lit(1)})
        .withColumns({name: F.sum(name).over(running_window) for name in _SUM_COLUMNS})
    )


def _read_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_input(spark, inputs, "report_requests").where(
        F.col("country").isNotNull()
    )


def _aggregate_by_selection(
    spark: SparkSession, inputs: Inputs, period: Column
) -> DataFrame:
    """Sum counts per period by series and by country (null area); ``obs_date`` holds the period."""
    deduplicated_df = deduplicate_reports(read_input(spark, inputs, "daily_counts"))
    series_grouping = [*SERIES_KEYS, "obs_date"]
    country_grouping = ["country", "obs_date"]
    return (
        deduplicated_df.withColumn("obs_date", period)
        .groupingSets([series_grouping, country_grouping], *series_grouping)
        .agg(*sum_counts())
    )
