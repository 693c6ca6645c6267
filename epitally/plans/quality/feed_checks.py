"""Data quality checks for feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import NATIONAL_AREA, TRACKED_COUNTRIES
from epitally.functions.dates import is_iso_date
from epitally.operators.feed import (
    FEED_SERIES_KEYS,
    explode_series,
    extract_feed_items,
    validate_responses,
)
from epitally.operators.joins import broadcast_if_small
from epitally.sources.inputs import SCHEMAS, Inputs, read_input
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

_VERDICTS = TableSpec(
    "response_verdicts",
    "response_id bigint, verdict string, item_count bigint, bad_dates bigint, bad_totals bigint",
)
REJECTED_RESPONSES = TableSpec(
    "rejected_responses", f"{SCHEMAS['feed_responses']}, verdict string", rebalance=True
)


def response_verdicts(responses_df: DataFrame) -> DataFrame:
    """Return each response's verdict and its counts of items, invalid dates and invalid totals."""
    item_count = F.count("date_text")
    return (
        extract_feed_items(responses_df)
        .groupBy("response_id", "verdict")
        .agg(
            item_count.alias("item_count"),
            (item_count - F.count("obs_date")).alias("bad_dates"),
            (item_count - F.count("total")).alias("bad_totals"),
        )
    )


def validate_feed_responses(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Validate each feed response, quarantine the rejected ones and return the verdicts."""
    warehouse = Warehouse(spark, work_dir)
    responses_df = read_input(spark, inputs, "feed_responses")
    verdicts_df = warehouse.save(_VERDICTS, response_verdicts(responses_df))
    rejected_df = broadcast_if_small(verdicts_df.where(F.col("verdict") != "ok"))
    warehouse.save(REJECTED_RESPONSES, responses_df.join(rejected_df, "response_id"))
    return verdicts_df


def feed_missing_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the tracked or previously seen series that are missing from each run.

    Each series is aggregated to one row with the set of run dates it appeared in. There is at most
    one run per calendar day, so the sets stay small. Series are never exploded into daily rows.
    """
    responses_df = read_input(spark, inputs, "feed_responses")
    runs_df = broadcast_if_small(
        responses_df.groupBy("metric").agg(F.collect_set("run_date").alias("runs"))
    )
    received_df = (
        explode_series(validate_responses(responses_df))
        .where(F.exists(F.map_keys("dates"), is_iso_date))
        .select(*FEED_SERIES_KEYS, "run_date", F.lit(False).alias("tracked"))
    )
    tracked_df = runs_df.select(
        "metric",
        F.explode(F.lit(list(TRACKED_COUNTRIES))).alias("country"),
        F.lit(NATIONAL_AREA).alias("area"),
        F.lit(True).alias("tracked"),
    )
    last_seen_on = F.array_max(
        F.filter("seen", lambda seen_date: seen_date < F.col("run_date"))
    )
    return (
        received_df.unionByName(tracked_df, allowMissingColumns=True)
        .groupBy(*FEED_SERIES_KEYS)
        .agg(
            F.collect_set("run_date").alias("seen"),
            F.bool_or("tracked").alias("tracked"),
        )
        .join(runs_df, "metric")
        .withColumn("run_date", F.explode(F.array_except("runs", "seen")))
        .select(
            "run_date", *FEED_SERIES_KEYS, "tracked", last_seen_on.alias("last_seen_on")
        )
        .where(F.col("tracked") | F.col("last_seen_on").isNotNull())
    )
