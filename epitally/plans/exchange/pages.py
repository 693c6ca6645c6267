"""Fetch feed pages into a landing table, and flatten landed documents."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import MEASURES
from epitally.operators.feed import (
    ENTRY_KEYS,
    extract_feed_items,
    quarantine_reason,
    deduplicate_by_max_total,
)
from epitally.plans.loading.tables import FEED_QUARANTINE
from epitally.sources.fetch import REQUEST_KEY, PageSource, fetch_pages
from epitally.sources.inputs import SCHEMAS, Inputs, read_input
from epitally.sources.landing import land_responses, read_landed
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LANDED_PAGES = TableSpec(
    "landed_pages",
    f"{SCHEMAS['feed_responses']}, attempts int",
    partition_by=("run_date",),
)
LANDING_QUARANTINE = TableSpec(
    "landing_quarantine", FEED_QUARANTINE.columns, rebalance=True
)
_LANDED_ITEMS = TableSpec(
    "landed_items", f"{FEED_QUARANTINE.columns}, obs_date date, total bigint"
)


@dataclass(frozen=True)
class FetchCounts:
    """Counts of successful and failed requests in one fetch."""

    fetched: int
    failed: int


def build_page_requests(
    spark: SparkSession, run_date: date, continents: Sequence[str], num_pages: int = 1
) -> DataFrame:
    """Build a run's requests: one per continent, metric and page from 1 to ``num_pages``."""
    return spark.range(1, num_pages + 1).select(
        F.lit(run_date).alias("run_date"),
        F.explode(F.lit(list(continents))).alias("continent"),
        F.explode(F.lit([measure.metric for measure in MEASURES])).alias("metric"),
        F.col("id").alias("page_no"),
    )


class PageStore:
    """Stores raw pages before parsing so that downstream steps never need to refetch them."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(_LANDED_PAGES)

    def fetch(
        self, requests_df: DataFrame, source: PageSource, refetch: bool = False
    ) -> FetchCounts:
        """Fetch and land the pages that have not been landed yet. Failures are recorded too.

        Set ``refetch`` to include landed pages, e.g. when a successful response had a bad body.
        """
        # The core count still caps open connections; extra tasks only keep each task small.
        num_cores = requests_df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(num_cores, requests_df.rdd.getNumPartitions())
        if not refetch:
            landed_df = self._table.read().where(F.col("http_code") == 200)
            requests_df = requests_df.join(landed_df, list(REQUEST_KEY), "left_anti")
        responses_df = fetch_pages(requests_df, source, num_tasks)
        write_stats = self._table.append(
            responses_df, F.count_if(F.col("http_code") == 200).alias("ok")
        )
        counts = FetchCounts(
            fetched=write_stats["ok"], failed=write_stats["rows"] - write_stats["ok"]
        )
        if counts.failed:
            log.warning(
                "%d of %d requests ended in failure", counts.failed, write_stats["rows"]
            )
        return counts

    def responses(self, run_date: date) -> DataFrame:
        """Return the landed responses for ``run_date``, ready for ingestion."""
        return self._table.read().where(F.col("run_date") == run_date)

    def outcomes(self) -> DataFrame:
        """Return each request's latest outcome, preferring successes, with body size and hash."""
        outcome = F.struct(
            "attempts",
            "http_code",
            F.col("http_code").eqNullSafe(200).alias("fetched"),
            F.octet_length("body").cast("bigint").alias("body_bytes"),
            F.sha2("body", 256).alias("body_sha256"),
        )
        return (
            self._table.read()
            .withColumn("outcome", outcome)
            .groupBy(*REQUEST_KEY)
            .agg(
                F.max_by("outcome", F.struct("outcome.fetched", "fetched_at")).alias(
                    "outcome"
                )
            )
            .select(*REQUEST_KEY, "outcome.*")
        )


def flatten_documents(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Flatten to one row per response, series and date; quarantine invalid documents and dates."""
    # Materialise the items so that valid and quarantined rows share a single parsing pass.
    items_df = extract_feed_items(responses_df).withColumn(
        "reason", quarantine_reason()
    )
    audit_cols = ["date_text", "reason", "http_code", "body", "run_date"]
    flat_df = warehouse.save(
        _LANDED_ITEMS,
        deduplicate_by_max_total(items_df, ["response_id", *ENTRY_KEYS, *audit_cols]),
    )
    warehouse.save(LANDING_QUARANTINE, flat_df.where(F.col("reason").isNotNull()))
    return flat_df.where(F.col("obs_date").isNotNull()).select(
        "response_id", *ENTRY_KEYS, "total"
    )


def flatten_landed_files(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Land the feed responses as text files, then read them back and flatten by series and date."""
    warehouse = Warehouse(spark, work_dir)
    landing_dir = f"{warehouse.folder}/landing/{uuid.uuid4().hex}"
    land_responses(read_input(spark, inputs, "feed_responses"), landing_dir)
    return flatten_documents(warehouse, read_landed(spark, landing_dir))
