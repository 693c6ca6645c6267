"""Parse and flatten feed responses in three steps, preserving each response's other columns.

``validate_responses`` returns one row per response, ``explode_series`` one per series and
``explode_items`` one per key in that series' ``dates``. A rejected response remains a single row
throughout, so one pass yields both valid and quarantined records. An *entry* is an item whose
key is a valid date.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.functions.dates import parse_iso_date
from epitally.functions.feed_json import has_items, parse_integer_total, parse_feed
from epitally.session import TASKS_PER_SPLIT, estimate_num_partitions

FEED_SERIES_KEYS = ("metric", *SERIES_KEYS)
ENTRY_KEYS = (*FEED_SERIES_KEYS, "obs_date")

# Spark creates one split per core even for a file with a single row group, so a scan needs this
# many splits per core to count as sufficiently parallel.
_WIDE_SCAN_FACTOR = 2


@dataclass(frozen=True)
class FeedRun:
    """The data from one day's fetch, in the format returned by ``explode_series``."""

    run_date: date
    series: DataFrame

    @classmethod
    def of(cls, run_date: date, responses_df: DataFrame) -> "FeedRun":
        """Build a single run from all the given responses."""
        return cls(run_date, explode_series(validate_responses(responses_df)))


def list_feed_runs(responses_df: DataFrame) -> list[FeedRun]:
    """List the runs in a responses table, oldest first. There is at most one per calendar day.

    Each run's filter is pushed down to the scan, so it reads and parses only its own responses.
    """
    run_dates = sorted(
        row.run_date for row in responses_df.select("run_date").distinct().collect()
    )
    series_df = explode_series(validate_responses(responses_df))
    return [
        FeedRun(run_date, series_df.where(F.col("run_date") == run_date))
        for run_date in run_dates
    ]


def validate_responses(responses_df: DataFrame, by_response: bool = False) -> DataFrame:
    """Parse each ``body`` into ``feed`` and record the validation status in ``verdict``.

    The status is the first match among ``http_error``, ``not_json``, ``no_items`` and ``ok``.
    Only rejected responses keep their body, for inspection.

    ``by_response`` partitions the documents by ``response_id``, so a per-response aggregation
    does not have to shuffle the much larger exploded data.
    """
    is_http_ok = F.col("http_code").eqNullSafe(200)
    # Wrap the parse in a generator so it runs once; an alias would be inlined into filters.
    parsed_feed = F.explode(F.array(F.when(is_http_ok, parse_feed(F.col("body")))))
    status = (
        F.when(~is_http_ok, "http_error")
        .when(F.col("feed").isNull(), "not_json")
        .when(has_items(F.col("feed")), "ok")
        .otherwise("no_items")
    )
    is_valid = F.col("verdict") == "ok"
    return (
        _repartition_responses(responses_df, by_response)
        .withColumn("feed", parsed_feed)
        .withColumn("verdict", status)
        .withColumns(
            {
                "feed": F.when(is_valid, F.col("feed")),
                "body": F.when(~is_valid, F.col("body")),
            }
        )
    )


def explode_series(validated_df: DataFrame) -> DataFrame:
    """Explode ``feed`` into one row per ``country`` and ``area``, with its ``dates`` map."""
    other_cols = [name for name in validated_df.columns if name != "feed"]
    return (
        validated_df.select(
            *other_cols, F.explode_outer("feed").alias("country", "areas")
        )
        .select(
            *other_cols, "country", F.explode_outer("areas").alias("area", "series")
        )
        .select(*other_cols, *SERIES_KEYS, "series.dates")
    )


def explode_items(series_df: DataFrame) -> DataFrame:
    """Explode ``dates`` into one row per item, with ``date_text``, ``obs_date`` and ``total``.

    ``obs_date`` is null for invalid ISO dates, and ``total`` is null for non-integer values.
    """
    other_cols = [name for name in series_df.columns if name != "dates"]
    return series_df.select(
        *other_cols, F.explode_outer("dates").alias("date_text", "value")
    ).select(
        *other_cols,
        "date_text",
        parse_iso_date("date_text").alias("obs_date"),
        parse_integer_total(F.col("value")).alias("total"),
    )


def explode_entries(series_df: DataFrame) -> DataFrame:
    """Apply ``explode_items`` and keep only items with a valid date."""
    # With invalid dates filtered out, a plain cast avoids validating the rest a second time.
    entries_df = explode_items(series_df).where(F.col("obs_date").isNotNull())
    return entries_df.withColumn("obs_date", F.col("date_text").try_cast("date"))


def extract_feed_items(responses_df: DataFrame) -> DataFrame:
    """Validate responses and flatten them into items, partitioned by response."""
    return explode_items(
        explode_series(validate_responses(responses_df, by_response=True))
    )


def extract_feed_entries(responses_df: DataFrame) -> DataFrame:
    """Extract all entries from valid responses, including duplicates."""
    return explode_entries(explode_series(validate_responses(responses_df)))


def extract_partitioned_entries(responses_df: DataFrame) -> DataFrame:
    """Extract entries and repartition by entry key, scaling the partition count with the input.

    Most entries are unique within a split. Partial aggregation before the shuffle would hold them
    all in one task's memory while barely reducing the data.
    """
    num_partitions = estimate_num_partitions(responses_df, TASKS_PER_SPLIT)
    return extract_feed_entries(responses_df).repartition(num_partitions, *ENTRY_KEYS)


def quarantine_reason() -> Column:
    """Return an item's quarantine reason: a failed ``verdict`` or ``bad_date``, otherwise null."""
    has_invalid_date = F.col("date_text").isNotNull() & F.col("obs_date").isNull()
    return F.when(F.col("verdict") != "ok", F.col("verdict")).when(
        has_invalid_date, "bad_date"
    )


def deduplicate_by_max_total(entries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate entries by ``keys``, keeping the largest ``total``."""
    return entries_df.groupBy(*keys).agg(F.max("total").alias("total"))


def _repartition_responses(responses_df: DataFrame, by_response: bool) -> DataFrame:
    """Distribute responses across all cores without reducing the scan's partition count.

    Stored documents compress so well that a whole run can fit in a single split, and parsing a
    document costs far more than shuffling it.
    """
    num_cores = responses_df.sparkSession.sparkContext.defaultParallelism
    num_splits = responses_df.rdd.getNumPartitions()
    if num_splits >= _WIDE_SCAN_FACTOR * num_cores and not by_response:
        return responses_df
    return responses_df.repartition(max(num_splits, num_cores), "response_id")
