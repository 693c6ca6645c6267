"""Streaming jobs that derive daily deltas and latest totals from raw cases and deaths."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.domain import COUNT_COLUMNS, MEASURES, SERIES_KEYS
from epitally.operators.cleaning import filter_valid_rows
from epitally.operators.joins import few_joiner
from epitally.operators.layout import settle_in_layout
from epitally.operators.series import (
    series_window,
    series_day_keys,
    union_with_label,
    to_deltas,
)
from epitally.plans.loading.tables import to_daily_schema, daily_columns_ddl
from epitally.session import concurrently, persisted
from epitally.sources.inputs import read_raw_tables
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse
from epitally.streaming.base import DeliveryJob

# Field order makes min() pick the earliest load, then the largest total, nulls last.
_FIRST_REPORT_TYPE = (
    "struct<loaded_at: timestamp_ntz, unknown: boolean, negated: bigint>"
)
# Field order makes max() pick the latest date, then the latest load, then the largest total.
_LATEST_REPORT_TYPE = "struct<obs_date: date, loaded_at: timestamp_ntz, total: bigint>"

_ROW_KEY = (*SERIES_KEYS, "obs_date")
_DAILY = TableSpec(
    "daily", daily_columns_ddl(extra_columns=["batch_id bigint"]), ("batch_id",)
)
_OPEN_DAYS = TableSpec(
    "open_days",
    f"country string, area string, obs_date date, cases {_FIRST_REPORT_TYPE}, deaths {_FIRST_REPORT_TYPE}, "
    "emitted boolean",
)
_LATEST_TOTALS = TableSpec(
    "latest_totals",
    f"country string, area string, cases {_LATEST_REPORT_TYPE}, deaths {_LATEST_REPORT_TYPE}",
)


class _RawTotalsJob(DeliveryJob):
    tables = ("cases_raw", "deaths_raw")

    def combine(self, inputs: Mapping[str, DataFrame]) -> DataFrame:
        return union_with_label(read_raw_tables(self.warehouse.spark, inputs))


class DailyDeltaStream(_RawTotalsJob):
    """Emits a series' daily deltas as soon as both cases and deaths have arrived for a day.

    Rows must arrive in ``loaded_at`` order. The first total for a day is used and emitted rows are
    immutable, so a day that completes after a later day is covered by that later day's delta.

    The state holds each series' last emitted day and the incomplete days after it. It is stored as
    a table rather than as per-key Python state, so a skewed series is pre-aggregated to one row per
    day before the shuffle, regardless of its row count.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._daily = warehouse.table(_DAILY)
        self.state = warehouse.snapshot(_OPEN_DAYS)

    def transform(self, df: DataFrame) -> DataFrame:
        total = F.col("total")
        report = F.struct(
            "loaded_at", total.isNull().alias("unknown"), (-total).alias("negated")
        )
        return df.select(
            *SERIES_KEYS,
            "obs_date",
            *_pivot_by_dataset(report),
            F.lit(False).alias("emitted"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.state.marker() == batch_id:
            return
        ready_at = F.col("ready_at")
        overtaken_at = F.col("overtaken_at")
        # Keep dates as strings until aggregation, so sizing the series reads only the series keys.
        open_days = self.state.read().withColumn(
            "obs_date", F.col("obs_date").cast("string")
        )
        paired_df = settle_in_layout(
            batch_df.unionByName(open_days),
            _pair_days,
            lambda df: df.repartition(*SERIES_KEYS),
            # The state already has one row per day, so only the batch can introduce skew.
            counts=batch_df.withColumn("count", F.lit(1)),
        )
        with persisted(paired_df) as days_df:
            # Materialize the cache first, or both writes pair the same days on different executors.
            days_df.count()
            in_order_df = days_df.where(ready_at <= F.coalesce(overtaken_at, ready_at))
            totals = in_order_df.withColumns(
                {name: -F.col(name).negated for name in COUNT_COLUMNS}
            )
            deltas = to_daily_schema(to_deltas(totals).where(~F.col("emitted")))
            output_df = deltas.withColumn("batch_id", F.lit(batch_id))
            state_df = _to_state_rows(days_df.where(overtaken_at.isNull()))
            existing_df = self._daily.read().where(F.col("batch_id") == batch_id)
            _, state_version = concurrently(
                self.warehouse.spark,
                [
                    lambda: self._daily.append_missing(
                        output_df, existing_df, _ROW_KEY
                    ),
                    lambda: self.state.stage(state_df),
                ],
            )
        self.state.publish(state_version, batch_id)

    def read(self) -> DataFrame:
        return self._daily.read().drop("batch_id")


class LatestTotalsStream(_RawTotalsJob):
    """Maintains one row per series with its latest cases and deaths, regardless of arrival order.

    Merging by maximum makes replaying a batch idempotent. Spark computes that maximum with a
    sort-based aggregation, so the batch is first filtered to each series' latest days.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._latest = warehouse.snapshot(_LATEST_TOTALS)

    def transform(self, df: DataFrame) -> DataFrame:
        valid_df = filter_valid_rows(df).where(F.col("total").isNotNull())
        return valid_df.select(
            *SERIES_KEYS, *_pivot_by_dataset(F.struct("obs_date", "loaded_at", "total"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn(
            "obs_date", F.coalesce(*(F.col(name).obs_date for name in COUNT_COLUMNS))
        )
        with persisted(_get_latest_days(batch_df)) as latest_days:
            flagged_df = few_joiner(latest_days, _ROW_KEY, cached=True)(dated_df)
            latest_df = flagged_df.where("is_last").select(batch_df.columns)
            per_series = latest_df.unionByName(self._latest.read()).groupBy(
                *reversed(SERIES_KEYS)
            )
            self._latest.replace(
                per_series.agg(*(F.max(name).alias(name) for name in COUNT_COLUMNS))
            )

    def read(self) -> DataFrame:
        columns = []
        for measure in MEASURES:
            columns.append(F.col(measure.name).obs_date.alias(f"{measure.name}_date"))
            columns.append(F.col(measure.name).total.alias(measure.total_column))
        return self._latest.read().select(*SERIES_KEYS, *columns)


def _pivot_by_dataset(report: Column) -> list[Column]:
    """Pivot ``report`` into the ``cases`` or ``deaths`` column based on its source dataset."""
    return [
        F.when(F.col("dataset") == name, report).alias(name) for name in COUNT_COLUMNS
    ]


def _get_latest_days(reports: DataFrame) -> DataFrame:
    """Return each series' latest date with cases and, if different, its latest date with deaths."""
    latest_dates = F.array(*(F.max(F.col(name).obs_date) for name in COUNT_COLUMNS))
    return (
        reports.groupBy(*SERIES_KEYS)
        .agg(F.array_distinct(F.array_compact(latest_dates)).alias("days"))
        .select(
            *SERIES_KEYS,
            F.explode("days").alias("obs_date"),
            F.lit(True).alias("is_last"),
        )
    )


def _pair_days(reports: DataFrame) -> DataFrame:
    """Combine cases and deaths into one row per series and day.

    ``ready_at`` is when the day became complete, and ``overtaken_at`` is when a later day first did.
    """
    is_complete = F.col("cases").isNotNull() & F.col("deaths").isNotNull()
    later_days = (
        series_window()
        .orderBy(F.desc("obs_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        reports.groupBy(*series_day_keys())
        .agg(
            *(F.min(name).alias(name) for name in COUNT_COLUMNS),
            F.bool_or("emitted").alias("emitted"),
        )
        .withColumn(
            "ready_at",
            F.when(is_complete, F.greatest("cases.loaded_at", "deaths.loaded_at")),
        )
        .withColumn("overtaken_at", F.min("ready_at").over(later_days))
    )


def _to_state_rows(open_days: DataFrame) -> DataFrame:
    """Flag the emitted day and backdate it so that even an out-of-order row cannot replace it."""
    is_emitted = F.col("ready_at").isNotNull()
    sentinel_ts = F.lit("1900-01-02").cast("timestamp_ntz")
    report_columns = {
        name: F.when(
            is_emitted, F.col(name).withField("loaded_at", sentinel_ts)
        ).otherwise(F.col(name))
        for name in COUNT_COLUMNS
    }
    return open_days.withColumns({"emitted": is_emitted, **report_columns})
