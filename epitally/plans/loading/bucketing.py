"""Clean the count tables once and bucket them by series for reuse across analyses.

Most of an analysis' cost is in the shuffles that clean its input and co-locate each series.
On tables that are bucketed by series, Spark plans the same jobs without those shuffles.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.domain import MEASURES, SERIES_KEYS, Measure
from epitally.operators.cleaning import aggregate_daily_counts
from epitally.operators.layout import settle_in_layout
from epitally.plans.loading.tables import to_daily_schema
from epitally.session import concurrently, estimate_num_partitions
from epitally.sources.inputs import Inputs, normalise_raw_totals, read_all_inputs
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

RAW_TABLES = {f"{measure.name}_raw": measure for measure in MEASURES}


def bucket_by_series(
    warehouse: Warehouse,
    inputs: Inputs,
    table_names: Sequence[str] = (*RAW_TABLES, "daily_counts"),
) -> dict[str, DataFrame]:
    """Return the inputs with the named count tables replaced by cleaned copies bucketed by series.

    Jobs that use current totals or daily counts give the same results on the copies. Invalid and
    superseded rows are dropped, so row-level audits and audits of earlier loads need the originals.
    Skewed series are cleaned first, which bounds their row count and therefore the bucket size.
    """
    spark = warehouse.spark
    tables = read_all_inputs(spark, inputs)
    # Use one bucket count for all tables; joins would shuffle again if the counts differed.
    buckets = max(
        (estimate_num_partitions(tables[name]) for name in table_names), default=1
    )
    write_tasks = [
        partial(_store, warehouse, name, tables[name], buckets) for name in table_names
    ]
    return tables | dict(
        zip(table_names, concurrently(spark, write_tasks), strict=True)
    )


def _store(warehouse: Warehouse, name: str, rows: DataFrame, buckets: int) -> DataFrame:
    if measure := RAW_TABLES.get(name):
        cleaned_df = settle_in_layout(
            normalise_raw_totals(rows, measure),
            partial(_select_latest_raw_rows, measure=measure),
            lambda usable: usable.repartition(buckets, *reversed(SERIES_KEYS)),
        )
    else:
        cleaned_df = to_daily_schema(aggregate_daily_counts(rows))
    schema_ddl = ", ".join(f"{column} {dtype}" for column, dtype in cleaned_df.dtypes)
    table = warehouse.table(
        TableSpec(f"{name}_by_series", schema_ddl, series_buckets=buckets)
    )
    table.clear()
    table.append(cleaned_df)
    return table.read()


def _select_latest_raw_rows(usable: DataFrame, measure: Measure) -> DataFrame:
    """Return the latest raw row per series and date.

    If its total is null, also return the latest row with a non-null total.
    """
    row = F.struct("loaded_at", F.col("total").alias(measure.total_column))
    latest_rows = F.array(F.max(row), F.max(F.when(F.col("total").isNotNull(), row)))
    return (
        usable.groupBy(*reversed(SERIES_KEYS), "obs_date")
        .agg(F.array_distinct(F.array_compact(latest_rows)).alias("winners"))
        .select("obs_date", *SERIES_KEYS, F.inline("winners"))
    )
