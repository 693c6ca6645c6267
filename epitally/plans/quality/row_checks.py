"""Row-level data quality checks on raw keys, totals and series names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.domain import SERIES_KEYS
from epitally.operators.cleaning import invalid_key_reason, filter_valid_rows
from epitally.operators.deltas import all_deltas
from epitally.operators.joins import few_joiner
from epitally.operators.layout import (
    count_series_and_days,
    in_date_ranges,
    settle_in_layout,
)
from epitally.operators.series import union_with_label
from epitally.operators.slicing import with_month
from epitally.plans.loading.tables import RAW_QUARANTINE, to_daily_schema
from epitally.session import concurrently
from epitally.sources.inputs import Inputs, read_input, read_raw_tables
from epitally.sources.staging import staged
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse

ACCEPTED_TOTALS = TableSpec(
    "accepted_totals",
    "dataset string, country string, area string, obs_date date, total bigint",
).by_month(rebalance=False)
_NAME_MAPPING = TableSpec(
    "name_mapping",
    "country string, area string, row_count bigint, match_kind string, area_id bigint",
)


def accept_or_quarantine_raw_rows(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Write valid rows to ``accepted_totals`` and all others to ``raw_quarantine``.

    Rows for the same series and day are deduplicated if their totals match; otherwise they are
    all rejected as a ``conflict``. Returns rejected row counts by dataset and reason.
    """
    total = F.col("total")
    invalid_total_reason = F.when(total.isNull(), "null_total").when(
        total < 0, "negative_total"
    )
    accepted = warehouse.snapshot(ACCEPTED_TOTALS)
    quarantine = warehouse.snapshot(RAW_QUARANTINE)
    deduped_tables = {
        name: _deduplicate_by_date_range(rows.where(total >= 0))
        for name, rows in raw_tables.items()
    }
    with staged(
        union_with_label(deduped_tables), warehouse.folder, partition_by=["agreed"]
    ) as daily_totals:
        conflicts = daily_totals.where(~F.col("agreed")).select(
            "dataset",
            *SERIES_KEYS,
            F.col("obs_date").cast("string"),
            F.lit("conflict").alias("reason"),
        )
        join_conflicts = few_joiner(conflicts, ["dataset", *SERIES_KEYS, "obs_date"])
        raw_rows = union_with_label(raw_tables).withColumn(
            "obs_date", F.col("obs_date").cast("string")
        )
        rejected_rows = (
            join_conflicts(raw_rows)
            .withColumn(
                "reason",
                F.coalesce(invalid_key_reason(), invalid_total_reason, "reason"),
            )
            .dropna(subset="reason")
        )
        valid_rows = with_month(daily_totals.where("agreed"))
        writes = [
            lambda: accepted.replace(valid_rows),
            lambda: quarantine.replace(rejected_rows),
        ]
        concurrently(warehouse.spark, writes)
    return (
        quarantine.read()
        .groupBy("dataset", "reason")
        .agg(F.count("*").alias("row_count"))
    )


def quarantine_raw_rows(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Strictly validate the raw tables and return quarantined rows with their rejection reasons."""
    warehouse = Warehouse(spark, work_dir)
    counts = accept_or_quarantine_raw_rows(warehouse, read_raw_tables(spark, inputs))
    metrics = {
        f"{dataset}_{reason}": row_count
        for dataset, reason, row_count in sorted(counts.collect())
    }
    warehouse.report("rejected_rows", metrics)
    return warehouse.snapshot(RAW_QUARANTINE).read()


def match_names(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Match each series in ``rows`` to ``areas``, by exact name or else trimmed and lowercased."""
    normalised_keys = {f"folded_{name}": _normalise_name(name) for name in SERIES_KEYS}
    series_counts = (
        rows.dropna(subset=SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("row_count"))
    )
    exact_lookup = areas.groupBy(*SERIES_KEYS).agg(F.max("area_id").alias("exact_id"))
    normalised_lookup = (
        areas.withColumns(normalised_keys)
        .groupBy(*normalised_keys)
        .agg(F.max("area_id").alias("folded_id"))
    )
    match_kind = (
        F.when(F.col("exact_id").isNotNull(), "exact")
        .when(F.col("folded_id").isNotNull(), "folded")
        .otherwise("unknown")
    )
    return (
        series_counts.join(exact_lookup, list(SERIES_KEYS), "left")
        .withColumns(normalised_keys)
        .join(normalised_lookup, list(normalised_keys), "left")
        .select(
            *SERIES_KEYS,
            "row_count",
            match_kind.alias("match_kind"),
            F.coalesce("exact_id", "folded_id").alias("area_id"),
        )
    )


def conform_series_names(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Write the mapping from raw series names to area ids, flagging misspelt and unknown names."""
    rows = union_with_label(read_raw_tables(spark, inputs))
    mapping = match_names(rows, read_input(spark, inputs, "areas"))
    return Warehouse(spark, work_dir).save(_NAME_MAPPING, mapping)


def find_spelling_corrections(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each misspelt series in ``rows`` with its canonical names in the ``proper`` struct."""
    canonical_names = areas.select("area_id", F.struct(*SERIES_KEYS).alias("proper"))
    misspelt = match_names(rows, areas).where(F.col("match_kind") == "folded")
    return misspelt.join(canonical_names, "area_id").select(*SERIES_KEYS, "proper")


def daily_with_conformed_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute daily figures after correcting misspelt names against the ``areas`` reference table.

    Otherwise a misspelt row starts a separate series, and its whole total is double-counted as new.
    """
    raw_tables = read_raw_tables(spark, inputs)
    areas = read_input(spark, inputs, "areas")
    join_corrections = few_joiner(
        find_spelling_corrections(union_with_label(raw_tables), areas), SERIES_KEYS
    )
    corrected_keys = {name: F.coalesce(f"proper.{name}", name) for name in SERIES_KEYS}
    conformed = {
        name: join_corrections(rows).withColumns(corrected_keys)
        for name, rows in raw_tables.items()
    }
    return to_daily_schema(all_deltas(conformed, one_shuffle=True))


def _deduplicate_by_date_range(sound: DataFrame) -> DataFrame:
    """Run ``_deduplicate_valid_rows`` on date ranges of half a split to keep hash tables small."""
    series_counts, day_counts = count_series_and_days(sound)
    return settle_in_layout(
        sound,
        _deduplicate_valid_rows,
        lambda rows: in_date_ranges(rows, day_counts, per_split=2),
        counts=series_counts,
    )


def _deduplicate_valid_rows(sound: DataFrame) -> DataFrame:
    """Return the maximum total per series and day, with ``agreed`` true if all totals match."""
    min_total = F.min("total")
    max_total = F.max("total")
    partition_cols = ["date_range"] if "date_range" in sound.columns else []
    by_day = sound.groupBy(*partition_cols, *SERIES_KEYS, "obs_date")
    return by_day.agg(
        max_total.alias("total"), (min_total == max_total).alias("agreed")
    ).drop(*partition_cols)


def _normalise_name(name: str) -> Column:
    return F.lower(F.trim(name))
