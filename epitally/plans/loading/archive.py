"""Keep the raw tables small by archiving rows that the clean table no longer needs."""

import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import COUNT_COLUMNS, DAILY_CURSOR, SERIES_KEYS
from epitally.functions.dates import parse_iso_date
from epitally.operators.deltas import BASE_LOOKBACK, totals_as_of
from epitally.operators.joins import broadcast_if_small
from epitally.operators.series import union_with_label
from epitally.operators.slicing import filter_from_date
from epitally.session import checkpoint_to_shared_root, concurrently
from epitally.sources.cursors import cursor_from_properties
from epitally.sources.inputs import Inputs, read_input, read_raw_tables
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

_LIVE_TABLE = TableSpec(
    "live_raw",
    "obs_date string, country string, area string, total bigint, loaded_at timestamp_ntz, "
    "dataset string",
    partition_by=("dataset",),
)
_COLUMNS = ("dataset", "obs_date", *SERIES_KEYS, "total", "loaded_at")


class ArchivedRawTables:
    """Splits both raw tables into a live table and an archive, with each row in exactly one.

    The live table's marker lists the archive parts, so publishing it moves rows to the archive
    atomically. Uncommitted output from an interrupted run is never read.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._live = warehouse.snapshot(_LIVE_TABLE)

    def start_from(self, raw_tables: Mapping[str, DataFrame]) -> None:
        """Initialise the live table from the raw tables, unless it is already published."""
        if not self._live.is_published():
            self._live.replace(union_with_label(raw_tables), marker=[])

    def live(self) -> DataFrame:
        """Return the unarchived rows, labelled by ``dataset``."""
        return self._live.read().select(*_COLUMNS)

    def archived(self) -> DataFrame:
        """Return the archived rows."""
        paths = [self._part_path(name) for name in self._live.marker() or []]
        return (
            self._warehouse.spark.read.parquet(*paths)
            if paths
            else self.live().limit(0)
        )

    def archive(self, cursor: date) -> None:
        """Archive the rows dated before each series' baseline date.

        The baseline is the latest date on or before ``cursor`` that is present in both datasets,
        and is needed to compute the next daily delta. Rows with a null series key or an invalid
        date stay live, as do all rows of a series with no baseline.
        """
        live_df = self.live()
        tables = {
            name: live_df.where(F.col("dataset") == name) for name in COUNT_COLUMNS
        }
        joined_df = live_df.join(
            broadcast_if_small(_get_baseline_dates(tables, cursor)),
            list(SERIES_KEYS),
            "left",
        )
        is_archivable = (parse_iso_date("obs_date") < F.col("base")).eqNullSafe(True)
        archivable_df = joined_df.where(is_archivable).select(*_COLUMNS)
        part_id = uuid.uuid4().hex
        if archivable_df.isEmpty():
            return
        _, version = concurrently(
            self._warehouse.spark,
            [
                lambda: archivable_df.write.parquet(self._part_path(part_id)),
                lambda: self._live.stage(joined_df.where(~is_archivable)),
            ],
        )
        self._live.publish(version, [*self._live.marker(), part_id])

    def _part_path(self, name: str) -> str:
        return f"{self._warehouse.folder}/raw_archive/{name}"


def archive_handled_raw_rows(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Archive processed raw rows based on the clean table's cursor and return the live rows."""
    tables = ArchivedRawTables(Warehouse(spark, work_dir))
    tables.start_from(read_raw_tables(spark, inputs))
    properties_df = read_input(spark, inputs, "job_properties")
    tables.archive(cursor_from_properties(properties_df, DAILY_CURSOR))
    return tables.live()


def _get_baseline_dates(raw_tables: Mapping[str, DataFrame], cursor: date) -> DataFrame:
    """Return each series' latest date on or before ``cursor`` that is present in both datasets.

    Older rows are joined only for series with no match in the lookback window.
    """
    baseline_date = F.col("obs_date").alias("base")
    lookback_start = max(cursor, date.min + BASE_LOOKBACK) - BASE_LOOKBACK
    recent_tables = {
        name: filter_from_date(df, lookback_start) for name, df in raw_tables.items()
    }
    matched_df = checkpoint_to_shared_root(
        totals_as_of(recent_tables, cursor).select(*SERIES_KEYS, baseline_date)
    )
    matched_keys_df = broadcast_if_small(matched_df.select(*SERIES_KEYS))
    unmatched_tables = {
        name: df.join(matched_keys_df, list(SERIES_KEYS), "left_anti")
        for name, df in raw_tables.items()
    }
    return matched_df.unionByName(
        totals_as_of(unmatched_tables, cursor).select(*SERIES_KEYS, baseline_date)
    )
