"""Helpers for building small inputs and comparing results."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from epitally.sources.inputs import SCHEMAS

RAW_COLUMNS = "obs_date string, total bigint, country string, area string, loaded_at timestamp_ntz"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_response_ids = count(1_000_000)


def day(offset: int, start: date = date(2021, 3, 1)) -> date:
    """Return the date ``offset`` days after ``start``, which defaults to a Monday."""
    return start + timedelta(days=int(offset))


def load_time(load_date: date) -> datetime:
    """Return the default load timestamp (09:00) for ``load_date``."""
    return datetime.combine(load_date, time(9))


def make_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    """Build an Arrow table from positional rows and a DDL schema string."""
    fields = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` and return its path; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_feed_body(series: Mapping[tuple[str, str], Mapping[str, object]]) -> str:
    """Build a JSON feed body from totals by date for each country and area."""
    document: dict[str, dict] = {}
    for (country, area), totals in series.items():
        document.setdefault(country, {})[area] = {"dates": totals}
    return json.dumps(document)


def make_response(
    run_date: date,
    metric: str,
    body: str | None,
    http_code: int | None = 200,
    continent: str = "Europe",
) -> tuple:
    """Build a ``feed_responses`` row."""
    return (
        next(_response_ids),
        run_date,
        load_time(run_date),
        continent,
        metric,
        1,
        http_code,
        body,
    )


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` is non-empty and has the query's schema and rows, in any row order."""
    actual, expected = result.toArrow(), run_duckdb(sql, data_dir)
    assert (
        expected.num_rows
    ), "The sample tables give this comparison nothing to compare."
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in expected.schema.names
        if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(float_columns).to_pylist()
        == expected.drop_columns(float_columns).to_pylist()
    )
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
