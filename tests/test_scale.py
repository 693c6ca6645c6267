"""Tests for query plan properties and fault tolerance that matter on large or skewed data."""

import re
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from epitally.jobs import JOBS
from epitally.operators import feed, joins
from epitally.operators.feed import extract_feed_entries, list_feed_runs
from epitally.operators.joins import broadcast_if_small
from epitally.plans.loading.bucketing import bucket_by_series
from epitally.plans.loading.expected_sql import LATEST_RUN_DAILY_SQL
from epitally.plans.loading.ingest import TRACKED
from epitally.plans.loading.tables import to_daily_schema, get_daily_table
from epitally.plans.quality.expected_sql import REJECTED_ROWS_SQL
from epitally.plans.quality.feed_checks import response_verdicts
from epitally.plans.reports.expected_sql import LATEST_DAY_SQL
from epitally.session import checkpoint_to_shared_root
from epitally.sources.inputs import read_input
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, collect_sorted

SERIES_JOBS = [
    "monthly_report_from_totals",
    "report_monthly_totals",
    "unmatched_days",
    "implausible_totals",
    "reporting_gaps",
    "reconcile_daily_to_totals",
    "fill_calendar_totals",
    "country_cumulative_totals",
    "running_totals_from_daily",
    "weekly_growth",
    "spike_days",
    "growth_rate_fit",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_date_filters_are_pushed_down_for_string_dates(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["report_range_totals"](spark, awkward_dir), "formatted")
    assert (
        "GreaterThanOrEqual(obs_date,2020-01-01), LessThanOrEqual(obs_date,2022-01-01)"
        in plan
    )
    plan = plan_of(JOBS["totals_at_cursor"](spark, awkward_dir), "formatted")
    assert plan.count("LessThanOrEqual(obs_date,") == 2


@pytest.mark.parametrize("name", SERIES_JOBS)
def test_rows_are_aggregated_by_day_before_first_shuffle(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    scan_stages = [stage for stage in plan.split("Exchange ") if "FileScan" in stage]
    assert scan_stages
    for stage in scan_stages:
        partitioning, top_operator = stage.splitlines()[:2]
        assert "obs_date" in partitioning and "Aggregate" in top_operator
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


@pytest.fixture(scope="module")
def bucketed(spark, awkward_dir):
    return bucket_by_series(Warehouse(spark), awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "implausible_totals",
        "unmatched_days",
        "reconcile_daily_to_totals",
        "doubling_time",
        "weekly_growth",
    ],
)
def test_bucketed_inputs_return_same_rows_without_shuffle(
    spark, awkward_dir, bucketed, plan_of, name
):
    result_df = JOBS[name](spark, bucketed)
    assert "Exchange" not in plan_of(result_df)
    assert collect_sorted(result_df) == collect_sorted(JOBS[name](spark, awkward_dir))


def test_top_areas_applies_window_group_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(JOBS["top_areas_by_month"](spark, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_json_is_parsed_once_without_python_udfs(spark, awkward_dir, plan_of):
    responses_df = read_input(spark, awkward_dir, "feed_responses")
    plan = plan_of(extract_feed_entries(responses_df))
    assert (
        sum("from_json" in line for line in plan.splitlines()) == 1
        and "Python" not in plan
    )
    assert plan_of(response_verdicts(responses_df)).count("Exchange ") == 1


def test_run_date_and_continent_filters_are_pushed_down(spark, awkward_dir, plan_of):
    run = list_feed_runs(read_input(spark, awkward_dir, "feed_responses"))[0]
    plan = plan_of(run.series.where(TRACKED.covers()), "formatted")
    assert (
        f"EqualTo(run_date,{run.run_date})" in plan
        and "EqualTo(continent,Europe)" in plan
    )


def test_broadcast_hint_is_applied_only_within_size_limit(spark, plan_of):
    df = spark.range(100)
    assert "strategy=broadcast" in plan_of(broadcast_if_small(df), "extended")
    assert "strategy=merge" in plan_of(
        broadcast_if_small(df, limit_bytes=99), "extended"
    )


def test_load_row_count_is_exact_after_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    counts_df = spark.range(1000).select(
        F.lit(date(2021, 1, 1)).alias("obs_date"),
        F.lit("A").alias("country"),
        F.col("id").cast("string").alias("area"),
        F.col("id").alias("cases"),
        F.col("id").alias("deaths"),
    )
    daily_table = get_daily_table(Warehouse(spark, str(tmp_path)))
    load_result = daily_table.write(
        to_daily_schema(counts_df.mapInArrow(fail_first_attempt, counts_df.schema))
    )
    assert load_result.rows_appended == daily_table.read().count() == 1000


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("full_refresh_after_reset", LATEST_RUN_DAILY_SQL),
        ("quarantine_raw_rows", REJECTED_ROWS_SQL),
    ],
    ids=["checkpointed", "cached"],
)
def test_jobs_recover_from_lost_shuffle_and_cache_blocks(
    spark, awkward_dir, monkeypatch, name, sql
):
    jsc = spark.sparkContext._jsc
    original_lay_out = TableSpec.lay_out
    spark_env = jsc.sc().env()

    def drop_blocks_before_write(spec, df):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_lay_out(spec, df)

    monkeypatch.setattr(TableSpec, "lay_out", drop_blocks_before_write)
    assert_matches_sql(JOBS[name](spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize("name", ["flatten_landed_files", "cursor_missed_entries"])
def test_feed_is_parsed_once_when_entries_are_reused(
    spark, awkward_dir, plan_of, monkeypatch, name
):
    original_parse, calls = feed.parse_feed, []
    monkeypatch.setattr(
        feed, "parse_feed", lambda body: calls.append(body) or original_parse(body)
    )
    assert (
        "from_json" not in plan_of(JOBS[name](spark, awkward_dir)) and len(calls) == 1
    )


def test_parsing_preserves_parallelism_of_highly_partitioned_input(
    spark, awkward_dir, plan_of
):
    responses_df = read_input(spark, awkward_dir, "feed_responses")
    repartitioned_df = checkpoint_to_shared_root(responses_df.repartition(40))
    assert "Exchange" not in plan_of(extract_feed_entries(repartitioned_df))
    assert feed.extract_feed_items(repartitioned_df).rdd.getNumPartitions() == 40


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    """Return a session with broadcast joins disabled and a 1 KB AQE skew threshold."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    return session


def test_latest_day_uses_aggregation_when_too_large_to_broadcast(
    nothing_is_broadcast, awkward_dir, plan_of
):
    result_df = JOBS["report_latest_day"](nothing_is_broadcast, awkward_dir)
    plan = plan_of(result_df)
    assert (
        "Join" not in plan
        and "Aggregate" in plan.split("Exchange ")[-1].splitlines()[1]
    )
    assert_matches_sql(result_df, LATEST_DAY_SQL, awkward_dir)
