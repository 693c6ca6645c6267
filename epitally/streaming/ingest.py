"""Streaming ingestion of feed responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from epitally.operators.feed import list_feed_runs
from epitally.plans.loading.ingest import FeedIngest
from epitally.sources.warehouse import Warehouse
from epitally.streaming.base import DeliveryJob


class FeedIngestStream(DeliveryJob):
    """Appends each incoming run's rows dated after the cursor to the totals tables.

    Runs must arrive complete and in date order. Runs within a batch are processed sequentially, so
    batch size does not affect the result, and the cursors make batch replays idempotent.
    """

    tables = ("feed_responses",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.ingest = FeedIngest(warehouse)

    def combine(self, input_dfs: Mapping[str, DataFrame]) -> DataFrame:
        return input_dfs["feed_responses"]

    def transform(self, input_df: DataFrame) -> DataFrame:
        return input_df.select("response_id", "run_date", "metric", "http_code", "body")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        for run in list_feed_runs(batch_df):
            self.ingest.run(run)

    def read(self) -> DataFrame:
        return self.ingest.stacked().drop("run_date")
