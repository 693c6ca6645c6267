"""Streaming jobs that monitor the ingestion of raw cases."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.functions.dates import parse_iso_date
from epitally.operators.joins import upsert
from epitally.session import persisted
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse
from epitally.streaming.base import DeliveryJob, StreamJob

_LOAD_METRICS = TableSpec(
    "load_monitor",
    "load_date date, country string, row_count bigint, bad_rows bigint, late_rows bigint, "
    "max_delay_days int",
)
_SESSION_COLUMNS = (
    "country string, area string, first_load date, last_load date, row_count bigint"
)
_OPEN_SESSIONS = TableSpec("open_spells", _SESSION_COLUMNS)
_INACTIVE_SERIES = TableSpec(
    "silent_series", f"{_SESSION_COLUMNS}, batch_id bigint", partition_by=("batch_id",)
)


class LoadMonitorStream(StreamJob):
    """Tracks volume, invalid rows and lateness of raw cases per load date and country."""

    tables = ("cases_raw",)
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._figures = warehouse.snapshot(_LOAD_METRICS)

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("delay", _load_delay_days())
            .groupBy(_load_date().alias("load_date"), "country")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.col("delay").isNull()).alias("bad_rows"),
                F.count_if(F.col("delay") > 1).alias("late_rows"),
                F.max("delay").alias("max_delay_days"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._figures.replace(upsert(self.read(), batch_df, ["load_date", "country"]))

    def read(self) -> DataFrame:
        return self._figures.read()


class SilentSeriesStream(DeliveryJob):
    """Records each load session after which a series had no valid row for over ``days`` days.

    Deliveries must arrive in ``loaded_at`` order. Loads from other series advance event time, so
    inactivity is detected before a series resumes, and the state holds only open sessions.
    """

    tables = ("cases_raw",)

    def __init__(self, warehouse: Warehouse, days: int = 14):
        super().__init__(warehouse)
        self._days = days
        self._ended = warehouse.table(_INACTIVE_SERIES)
        self.state = warehouse.snapshot(_OPEN_SESSIONS)

    def combine(self, inputs: Mapping[str, DataFrame]) -> DataFrame:
        return inputs["cases_raw"]

    def transform(self, df: DataFrame) -> DataFrame:
        # Loads in one period are at most the session gap apart, so they belong to one session.
        period = F.floor(F.unix_date("load_date") / (self._days + 1))
        return (
            df.where(_load_delay_days().isNotNull())
            .withColumn("load_date", _load_date())
            .groupBy(*SERIES_KEYS, period.alias("period"))
            .agg(
                F.min("load_date").alias("first_load"),
                F.max("load_date").alias("last_load"),
                F.count("*").alias("row_count"),
            )
            .drop("period")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.state.marker() == batch_id:
            return
        with persisted(
            _merge_sessions(batch_df.unionByName(self.state.read()), self._days)
        ) as sessions:
            (max_load_date,) = sessions.agg(F.max("last_load")).first()
            is_closed = (
                F.datediff(F.lit(max_load_date).cast("date"), "last_load") > self._days
            )
            closed_df = sessions.where(is_closed).withColumn(
                "batch_id", F.lit(batch_id)
            )
            existing_df = self._ended.read().where(F.col("batch_id") == batch_id)
            self._ended.append_missing(
                closed_df, existing_df, [*SERIES_KEYS, "first_load"]
            )
            self.state.replace(sessions.where(~is_closed), batch_id)

    def read(self) -> DataFrame:
        return self._ended.read().drop("batch_id")


def _merge_sessions(sessions: DataFrame, days: int) -> DataFrame:
    """Merge sessions of the same series that are at most ``days`` days apart."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("first_load", "last_load")
    previous_end = F.max("last_load").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("is_new", F.datediff("first_load", previous_end) > days)
        .withColumn("number", F.count_if("is_new").over(window))
        .groupBy(*SERIES_KEYS, "number")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("number")
    )


def _load_date() -> Column:
    return F.col("loaded_at").cast("date")


def _load_delay_days() -> Column:
    """Return the days from observation date to load date, or null for an invalid row."""
    has_required_fields = (
        F.col("country").isNotNull()
        & F.col("area").isNotNull()
        & F.col("number_of_cases").isNotNull()
    )
    return F.when(
        has_required_fields, F.datediff(_load_date(), parse_iso_date("obs_date"))
    )
