"""Catalog jobs: run ad-hoc SQL and create, list and drop tables."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.dates import ISO_DATE_PATTERN
from epitally.operators.series import union_with_label
from epitally.session import checkpoint_to_shared_root, concurrently
from epitally.sources.inputs import SCHEMAS, Inputs, read_input
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

COUNTRY_PROFILE_QUERY = """
SELECT country, count(*) AS row_count, count(DISTINCT area) AS area_count,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT country, area, iso_date(obs_date) AS day FROM IDENTIFIER(:table))
GROUP BY country
"""

# Maps each source count table to its target catalog table.
STORE_TABLE_NAMES = {
    "cases_raw": "cases_store",
    "deaths_raw": "deaths_store",
    "daily_counts": "daily_store",
}


def register_inputs(
    spark: SparkSession, inputs: Inputs, table_names: tuple[str, ...]
) -> None:
    """Register input tables as temporary views and create the ``iso_date(text)`` SQL function."""
    for name in table_names:
        read_input(spark, inputs, name).createOrReplaceTempView(name)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION iso_date(text STRING) RETURNS DATE
            RETURN CASE WHEN text RLIKE r'{ISO_DATE_PATTERN}' THEN try_cast(text AS DATE) END"""
    )


def run_sql(spark: SparkSession, statement: str, **parameters: Any) -> DataFrame:
    """Run a parameterised SQL statement. ``:name`` parameters are bound, never interpolated."""
    return spark.sql(statement, parameters)


def adhoc_sql_table_counts(
    spark: SparkSession,
    inputs: Inputs,
    statement: str = COUNTRY_PROFILE_QUERY,
    tables: tuple[str, ...] = tuple(STORE_TABLE_NAMES),
) -> DataFrame:
    """Run a statement with each table bound to ``:table``. Defaults to a per-country profile."""
    register_inputs(spark, inputs, tables)
    return union_with_label(
        {name: run_sql(spark, statement, table=name) for name in tables}, "table_name"
    )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return a snapshot of the current row count of every table in the warehouse."""
    tables = {name: f"{warehouse.schema}.{name}" for name in warehouse.table_names()}
    row_count = F.count("*").alias("row_count")
    counts = {
        name: warehouse.spark.table(table).agg(row_count)
        for name, table in tables.items()
    }
    return checkpoint_to_shared_root(union_with_label(counts, "table_name"))


def table_lifecycle(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Create the three tables in a new schema, load them, rerun their creation and drop one.

    Returns the row count of each table after each stage.
    """
    warehouse = Warehouse(spark)
    specs = {
        source: TableSpec(target, SCHEMAS[source])
        for source, target in STORE_TABLE_NAMES.items()
    }
    counts_by_stage = {}

    tables = {source: warehouse.table(spec) for source, spec in specs.items()}
    counts_by_stage["created"] = count_table_rows(warehouse)

    def load_table(source: str) -> None:
        tables[source].append(read_input(spark, inputs, source))

    concurrently(spark, [partial(load_table, source) for source in tables])
    counts_by_stage["loaded"] = count_table_rows(warehouse)

    for spec in specs.values():
        warehouse.table(spec)
    counts_by_stage["recreated"] = count_table_rows(warehouse)

    tables["cases_raw"].drop()
    counts_by_stage["dropped"] = count_table_rows(warehouse)
    return union_with_label(counts_by_stage, "stage")
