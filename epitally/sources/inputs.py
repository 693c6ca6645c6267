"""Schemas and readers for the batch jobs' input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import MEASURES, NATIONAL_AREA, SERIES_KEYS, Measure
from epitally.sources.folders import Folder
from epitally.sources.splits import fits_one_split, read_files

# Either a folder with one ``<name>.parquet`` file or folder per table, or DataFrames keyed by name.
Inputs = str | Mapping[str, DataFrame]

_RESPONSES_SCHEMA = (
    "response_id bigint, run_date date, fetched_at timestamp_ntz, continent string, "
    "metric string, page_no bigint, http_code int, body string"
)
SCHEMAS = {
    "feed_responses": _RESPONSES_SCHEMA,
    "regional_responses": _RESPONSES_SCHEMA,
    "cases_raw": (
        "obs_date string, number_of_cases int, country string, area string, "
        "loaded_at timestamp_ntz"
    ),
    "deaths_raw": (
        "obs_date string, number_of_deaths int, country string, area string, "
        "loaded_at timestamp_ntz"
    ),
    "daily_counts": (
        "obs_date string, country string, area string, "
        "number_of_covid_cases_daily int, number_of_covid_deaths_daily int"
    ),
    "report_requests": (
        "request_id bigint, requested_at timestamp_ntz, country string, area string, "
        "report_year string, report_month string, start_date date, end_date date"
    ),
    "areas": "area_id bigint, country string, area string, population bigint",
    "countries": "country string, continent string",
    "job_properties": "property_name string, property_value string",
}


def read_input(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input table as stored, applying the declared schema when reading from files."""
    if isinstance(inputs, Mapping):
        return inputs[name]
    return read_files(spark, SCHEMAS[name], f"{inputs}/{name}.parquet")


def is_multi_split_input(spark: SparkSession, inputs: Inputs, name: str) -> bool:
    """Return whether an input table is file-based and larger than one split."""
    return not isinstance(inputs, Mapping) and not fits_one_split(
        spark, f"{inputs}/{name}.parquet"
    )


def read_all_inputs(spark: SparkSession, inputs: Inputs) -> dict[str, DataFrame]:
    """Read all available input tables, keyed by name."""
    if isinstance(inputs, Mapping):
        return dict(inputs)
    table_names = [
        name for name in SCHEMAS if Folder(spark, inputs).contains(f"{name}.parquet")
    ]
    return {name: read_input(spark, inputs, name) for name in table_names}


def normalise_raw_totals(raw_df: DataFrame, measure: Measure) -> DataFrame:
    """Normalise a measure's raw table to a common schema, renaming its count to ``total``.

    A missing ``area`` column defaults to the national area. A missing ``loaded_at`` column defaults
    to a constant timestamp, so deduplication keeps the largest total for each day.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    defaults = {"area": F.lit(NATIONAL_AREA), "loaded_at": epoch}
    raw_df = raw_df.withColumns(
        {k: v for k, v in defaults.items() if k not in raw_df.columns}
    )
    total = F.col(measure.total_column).cast("bigint").alias("total")
    return raw_df.select("obs_date", *SERIES_KEYS, total, "loaded_at")


def read_raw(spark: SparkSession, inputs: Inputs, measure: Measure) -> DataFrame:
    """Read and normalise the raw totals for one measure."""
    return normalise_raw_totals(
        read_input(spark, inputs, f"{measure.name}_raw"), measure
    )


def read_raw_tables(spark: SparkSession, inputs: Inputs) -> dict[str, DataFrame]:
    """Read the raw totals for both measures, keyed by ``cases`` and ``deaths``."""
    return {measure.name: read_raw(spark, inputs, measure) for measure in MEASURES}
