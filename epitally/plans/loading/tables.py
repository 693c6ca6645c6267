"""Target table definitions: cases, deaths, the clean table and the two quarantine tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from epitally.domain import DAILY_CURSOR, SERIES_KEYS, Measure
from epitally.functions.counts import alias_report_counts
from epitally.sources.cursors import CursorTable
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

FEED_QUARANTINE = TableSpec(
    "feed_quarantine",
    "response_id bigint, metric string, reason string, http_code int, body string, "
    "country string, area string, date_text string, run_date date",
    partition_by=("run_date",),
    rebalance=True,
)
RAW_QUARANTINE = TableSpec(
    "raw_quarantine",
    "dataset string, obs_date string, country string, area string, total bigint, "
    "loaded_at timestamp_ntz, reason string",
    rebalance=True,
)


def key_columns_ddl(keys: Sequence[str]) -> str:
    """Return the series key columns as a DDL string."""
    return ", ".join(f"{name} string" for name in keys)


def get_totals_table(
    warehouse: Warehouse, measure: Measure, keys: Sequence[str]
) -> CursorTable:
    """Return a measure's totals table, where ``run_date`` records which run appended each row."""
    schema = f"obs_date date, {measure.total_column} bigint, {key_columns_ddl(keys)}, run_date date"
    return CursorTable(
        warehouse, TableSpec(measure.name, schema), keys, measure.cursor_name
    )


def daily_columns_ddl(
    keys: Sequence[str] = SERIES_KEYS, extra_columns: Sequence[str] = ()
) -> str:
    """Return the clean table's schema as a DDL string."""
    columns = [
        "obs_date date",
        key_columns_ddl(keys),
        "number_of_covid_cases_daily bigint",
        "number_of_covid_deaths_daily bigint",
        *extra_columns,
    ]
    return ", ".join(columns)


def get_daily_table(
    warehouse: Warehouse,
    keys: Sequence[str] = SERIES_KEYS,
    extra_columns: Sequence[str] = (),
) -> CursorTable:
    """Return the clean table with its cursor."""
    spec = TableSpec("daily", daily_columns_ddl(keys, extra_columns))
    return CursorTable(warehouse, spec, keys, DAILY_CURSOR)


def to_daily_schema(deltas: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Project daily ``cases`` and ``deaths`` to the clean table's schema."""
    return deltas.select("obs_date", *keys, *alias_report_counts("daily"))
