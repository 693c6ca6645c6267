"""Approximate aggregations using sketches that Spark builds per partition and then merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.dates import month_start, year_month
from epitally.operators.cleaning import filter_valid_rows
from epitally.sources.inputs import Inputs, read_input
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 registers give distinct counts a standard error of 0.8%, using at most 16 kB per sketch.
HLL_LG_CONFIG_K = 14

AREA_SKETCHES = TableSpec(
    "area_sketches", "country string, yearmo string, sketch binary"
)

_CASES_COLUMN = "number_of_covid_cases_daily"


def approx_daily_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate quantiles of area-level daily case counts for each country and month."""
    estimates = F.percentile_approx(
        _CASES_COLUMN, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_valid_rows(read_input(spark, inputs, "daily_counts"))
        .where(F.col(_CASES_COLUMN).isNotNull())
        .groupBy(month_start("obs_date").alias("month"), "country")
        .agg(
            F.count("*").alias("value_count"),
            estimates.cast("array<bigint>").alias("estimates"),
        )
        .select(
            "country",
            year_month("month").alias("yearmo"),
            "value_count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def build_monthly_area_sketches(daily_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the areas with new cases for each country and month."""
    # Hash the area names because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("area"), HLL_LG_CONFIG_K)
    return (
        filter_valid_rows(daily_df.where(F.col(_CASES_COLUMN) > 0))
        .groupBy(month_start("obs_date").alias("month"), "country")
        .agg(sketch.alias("sketch"))
        .select("country", year_month("month").alias("yearmo"), "sketch")
    )


def estimate_affected_areas(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct areas per month, year and overall (``all``)."""
    periods = F.array("yearmo", F.substring("yearmo", 1, 4), F.lit("all"))
    return (
        sketches_df.withColumn("period_label", F.explode(periods))
        .groupBy("country", "period_label")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("affected_areas"))
    )


def approx_affected_areas(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Estimate how many areas had new cases in each month and year, from stored sketches."""
    sketches_df = build_monthly_area_sketches(read_input(spark, inputs, "daily_counts"))
    return estimate_affected_areas(
        Warehouse(spark, work_dir).save(AREA_SKETCHES, sketches_df)
    )
