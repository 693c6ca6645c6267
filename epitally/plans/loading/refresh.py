"""Initial and incremental loads of the clean table from externally appended raw tables.

The raw tables contain duplicates, revisions and late-arriving rows, so each refresh recomputes its
baseline totals from them instead of reusing those of the previous run.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import DAILY_CURSOR, MEASURES, SERIES_KEYS
from epitally.operators.cleaning import filter_invalid_rows
from epitally.operators.deltas import (
    all_deltas,
    deltas_after,
    first_missing_day,
    totals_as_of,
)
from epitally.operators.series import union_with_label
from epitally.operators.slicing import filter_after_date
from epitally.plans.loading.tables import (
    RAW_QUARANTINE,
    to_daily_schema,
    get_daily_table,
)
from epitally.session import concurrently
from epitally.sources.cursors import CursorTable, LoadResult, cursor_from_properties
from epitally.sources.inputs import (
    Inputs,
    normalise_raw_totals,
    read_input,
    read_raw_tables,
)
from epitally.sources.warehouse import Warehouse


def get_new_daily_rows(
    daily_table: CursorTable, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the clean table's rows for dates after its cursor.

    If an interrupted run left a partial write, resume from the first date with a missing row.
    """
    cursor = daily_table.cursor()
    keys = daily_table.keys
    uncommitted = filter_after_date(daily_table.read(), cursor)
    if not uncommitted.isEmpty():
        resume_date = first_missing_day(raw_tables, uncommitted, cursor, keys)
        if resume_date is None:
            return to_daily_schema(all_deltas(raw_tables, keys), keys).limit(0)
        cursor = resume_date - timedelta(days=1)
    return to_daily_schema(deltas_after(raw_tables, cursor, keys), keys)


def refresh_daily(
    daily_table: CursorTable, raw_tables: Mapping[str, DataFrame]
) -> LoadResult:
    """Append rows dated after the cursor, then commit the cursor. Idempotent."""
    return daily_table.commit(
        daily_table.write(get_new_daily_rows(daily_table, raw_tables))
    )


def build_daily_first_load(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Run the clean table's initial load and quarantine raw rows without a series key or date."""
    warehouse = Warehouse(spark, work_dir)
    daily_table = get_daily_table(warehouse)
    quarantine = warehouse.snapshot(RAW_QUARANTINE)
    raw_tables = read_raw_tables(spark, inputs)
    concurrently(
        spark,
        [
            lambda: refresh_daily(daily_table, raw_tables),
            lambda: quarantine.replace(
                filter_invalid_rows(union_with_label(raw_tables))
            ),
        ],
    )
    return daily_table.read().drop("yearmo")


def refresh_daily_incremental(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Incrementally load the clean table from the cursor saved in the job properties."""
    daily_table = get_daily_table(Warehouse(spark, work_dir))
    return _refresh_and_read_daily(
        spark, inputs, daily_table, read_raw_tables(spark, inputs)
    )


def refresh_national_tables(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Refresh a country-level clean table from raw tables with only date, total and country."""
    raw_tables = {}
    for measure in MEASURES:
        source_df = read_input(spark, inputs, f"{measure.name}_raw")
        national_totals = source_df.select("obs_date", measure.total_column, "country")
        raw_tables[measure.name] = normalise_raw_totals(national_totals, measure)
    return _refresh_and_read_daily(
        spark,
        inputs,
        get_daily_table(Warehouse(spark, work_dir), ["country"]),
        raw_tables,
    )


def totals_at_cursor(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each series' totals as of the clean table's cursor, the baseline for the next load."""
    cursor = cursor_from_properties(
        read_input(spark, inputs, "job_properties"), DAILY_CURSOR
    )
    return totals_as_of(read_raw_tables(spark, inputs), cursor).select(
        "obs_date",
        *SERIES_KEYS,
        *(F.col(measure.name).alias(measure.total_column) for measure in MEASURES),
        (F.col("obs_date") == cursor).alias("on_cursor"),
    )


def _refresh_and_read_daily(
    spark: SparkSession,
    inputs: Inputs,
    daily_table: CursorTable,
    raw_tables: Mapping[str, DataFrame],
) -> DataFrame:
    properties = read_input(spark, inputs, "job_properties")
    daily_table.start_from(cursor_from_properties(properties, DAILY_CURSOR))
    refresh_daily(daily_table, raw_tables)
    return daily_table.read().drop("yearmo")
