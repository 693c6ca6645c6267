"""Handle the late-arriving and revised entries that cursor-based loads miss."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.domain import INITIAL_CURSOR
from epitally.operators.feed import (
    ENTRY_KEYS,
    FEED_SERIES_KEYS,
    FeedRun,
    explode_entries,
    explode_series,
    list_feed_runs,
    extract_partitioned_entries,
    deduplicate_by_max_total,
    validate_responses,
)
from epitally.operators.joins import broadcast_if_small
from epitally.operators.series import series_window, series_day_keys
from epitally.operators.slicing import filter_after_date, with_month
from epitally.session import (
    TASKS_PER_SPLIT,
    checkpoint_to_shared_root,
    estimate_num_partitions,
    persisted,
)
from epitally.sources.inputs import Inputs, read_input
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

_ENTRY_COLUMNS = "metric string, country string, area string, obs_date date"
_MERGED_TOTALS = TableSpec(
    "merged_totals",
    f"{_ENTRY_COLUMNS}, total bigint, inserted_on date, updated_on date",
).by_month()
_REVISION_HISTORY = TableSpec(
    "revision_history",
    f"{_ENTRY_COLUMNS}, version_no int, total bigint, valid_from date, valid_to date",
)


@dataclass(frozen=True)
class MergeCounts:
    """Number of rows that one run inserted and updated in the merged table."""

    inserted: int
    updated: int


class MergedTotals:
    """Latest known total per entry, with the run dates of its insert and last update."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.snapshot(_MERGED_TOTALS)

    def apply(self, run: FeedRun) -> MergeCounts:
        """Upsert one run's entries, ignoring those with a null total.

        Only changed month partitions are rewritten, and they are swapped in atomically, so an
        interrupted merge is safe to retry.

        A single aggregation deduplicates the run's entries, matches them to existing rows and
        produces the new partition contents.
        """
        incoming = explode_entries(run.series).select(
            *ENTRY_KEYS, F.col("total").alias("arrived")
        )
        value_columns = ("total", "inserted_on", "updated_on", "arrived")
        matched = (
            self.table.read()
            .unionByName(incoming, allowMissingColumns=True)
            .groupBy(*ENTRY_KEYS)
            .agg(*(F.max(name).alias(name) for name in value_columns))
            .where(F.coalesce("arrived", "total").isNotNull())
        )
        is_insert = F.col("total").isNull()
        is_update = F.col("arrived") != F.col("total")
        merged = matched.select(
            *ENTRY_KEYS,
            F.coalesce("arrived", "total").alias("total"),
            F.coalesce("inserted_on", F.lit(run.run_date)).alias("inserted_on"),
            F.when(is_update, run.run_date)
            .otherwise(F.col("updated_on"))
            .alias("updated_on"),
            is_insert.alias("inserted"),
            is_update.alias("updated"),
        )
        count_exprs = [F.count_if(name).alias(name) for name in ("inserted", "updated")]
        with persisted(merged) as cached_df:
            changes = with_month(cached_df.where("inserted OR updated"))
            counts = changes.groupBy("yearmo").agg(*count_exprs).collect()
            changed_months = [row.yearmo for row in counts]
            self.table.replace_months(
                with_month(cached_df), changed_months, run.run_date
            )
        return MergeCounts(
            sum(row.inserted for row in counts), sum(row.updated for row in counts)
        )


def upsert_feed_snapshots(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Upsert each run's full history, inserting late entries and updating revised ones.

    Runs older than the last one merged into ``work_dir`` are skipped, as they would overwrite
    newer data.
    """
    warehouse = Warehouse(spark, work_dir)
    merged = MergedTotals(warehouse)
    last_merged_date = merged.table.marker() or ""
    for run in list_feed_runs(read_input(spark, inputs, "feed_responses")):
        if run.run_date.isoformat() >= last_merged_date:
            warehouse.report(
                "merges", {"run_date": run.run_date, **asdict(merged.apply(run))}
            )
    return merged.table.read().drop("yearmo")


def build_revision_history(responses: DataFrame) -> DataFrame:
    """Return one row per version (SCD Type 2) of each entry whose total changed between runs."""
    totals = deduplicate_by_max_total(
        extract_partitioned_entries(responses), [*ENTRY_KEYS, "run_date"]
    ).dropna()
    entry_window = Window.partitionBy(*series_day_keys(FEED_SERIES_KEYS)).orderBy(
        "run_date"
    )
    return (
        totals.withColumn("previous", F.lag("total").over(entry_window))
        .where(~F.col("total").eqNullSafe(F.col("previous")))
        .select(
            *ENTRY_KEYS,
            F.row_number().over(entry_window).alias("version_no"),
            "total",
            F.col("run_date").alias("valid_from"),
            F.lead("run_date").over(entry_window).alias("valid_to"),
        )
        .where((F.col("version_no") > 1) | F.col("valid_to").isNotNull())
    )


def feed_revision_history(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Write the history of every revised total, with each version's validity range in run dates."""
    versions = build_revision_history(read_input(spark, inputs, "feed_responses"))
    return Warehouse(spark, work_dir).save(_REVISION_HISTORY, versions)


def cursor_missed_entries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return entries in the latest run that cursor-based loads leave missing or stale.

    Use this to decide whether a full refresh is needed. No runs are replayed: each run loads
    exactly the entries after its starting cursor, which is the maximum date in any earlier run.
    """
    responses = read_input(spark, inputs, "feed_responses")
    latest_run_date = responses.agg(F.max("run_date")).first()[0]
    series = explode_series(validate_responses(responses)).select(
        "run_date", *FEED_SERIES_KEYS, "dates"
    )
    entries = filter_after_date(
        explode_entries(checkpoint_to_shared_root(series)), INITIAL_CURSOR
    )
    cursors = broadcast_if_small(_get_starting_cursors(entries))
    is_stored = F.col("obs_date") > F.col("cursor")
    is_latest_run = F.col("run_date") == latest_run_date
    finding = F.when(~F.col("stored"), "missed").when(
        ~F.col("stored_total").eqNullSafe(F.col("newest_total")), "revised"
    )
    return (
        entries.join(cursors, ["metric", "run_date"])
        .where(is_stored | is_latest_run)
        .groupBy(*ENTRY_KEYS)
        .agg(
            F.bool_or(is_stored).alias("stored"),
            F.bool_or(is_latest_run).alias("newest"),
            F.max(F.when(is_stored, F.col("total"))).alias("stored_total"),
            F.max(F.when(is_latest_run, F.col("total"))).alias("newest_total"),
        )
        .where(F.col("newest") & finding.isNotNull())
        .select(*ENTRY_KEYS, finding.alias("finding"), "stored_total", "newest_total")
    )


def withdrawn_feed_entries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return previously delivered entries that the source has since deleted from their series.

    Neither cursor-based loads nor upserts propagate these deletes. A series that is missing
    entirely from a run does not count as deleted.
    """
    responses = read_input(spark, inputs, "feed_responses")
    latest_version = F.max(F.struct("run_date", "total"))
    series_last_run = F.max("last.run_date").over(series_window(FEED_SERIES_KEYS))
    return (
        extract_partitioned_entries(responses)
        .groupBy(*series_day_keys(FEED_SERIES_KEYS))
        .agg(latest_version.alias("last"))
        .repartition(
            estimate_num_partitions(responses, TASKS_PER_SPLIT), *FEED_SERIES_KEYS
        )
        .select(
            *ENTRY_KEYS,
            F.col("last.total").alias("last_total"),
            F.col("last.run_date").alias("last_seen_on"),
            series_last_run.alias("series_seen_on"),
        )
        .where(F.col("last_seen_on") < F.col("series_seen_on"))
    )


def _get_starting_cursors(entries: DataFrame) -> DataFrame:
    prior_runs_window = (
        Window.partitionBy("metric")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cursor = F.coalesce(F.max("reach").over(prior_runs_window), F.lit(INITIAL_CURSOR))
    max_dates = entries.groupBy("metric", "run_date").agg(
        F.max("obs_date").alias("reach")
    )
    return max_dates.select("metric", "run_date", cursor.alias("cursor"))
