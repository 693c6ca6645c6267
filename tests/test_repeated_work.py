"""Tests that jobs avoid redundant input scans and recomputation."""

import pytest
from pyspark.sql import functions as F
from epitally.plans.loading.refresh import get_new_daily_rows, refresh_daily
from epitally.plans.loading.tables import get_daily_table
from epitally.plans.quality import row_checks
from epitally.sources.cursors import LoadResult
from epitally.sources.inputs import read_raw_tables
from epitally.sources.staging import staged
from epitally.sources.warehouse import Warehouse
from epitally.streaming import totals
from tests.support import day, make_df, load_time, collect_sorted
from tests.test_bounded_work import make_raw_tables
from tests.test_streaming import StreamHarness


def report(area, obs_day, total, load_day=60):
    date_str = str(day(obs_day)) if isinstance(obs_day, int) else obs_day
    return date_str, total, "A", area, load_time(day(load_day))


# The malformed dates and missing names are synthetic test data.
EDGE_CASE_ROWS = [
    *(report("steady", n, n) for n in (0, 29, 31, 31, 40)),
    *(report("silent", n, n) for n in (2, 16, 35)),
    report("silent", f"{day(20)} ", 20),
    report("new", 33, None),
    report("steady", "2021-04-31", 7),
    report("steady", "2021-4-20", 7),
    report("steady", "", 7),
    report("steady", None, 7),
    report(None, 32, 7),
]
EXPECTED_DAILY_CASES = [
    (day(31), "steady", 2),
    (day(33), "new", 0),
    (day(35), "silent", 19),
]
EXPECTED_DAILY_CASES += [(day(40), "steady", 9)]


def count_reads(df, rows_read):
    """Wrap ``df`` so that every scan adds its row count to the ``rows_read`` accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def make_instrumented_tables(spark, cases, deaths):
    """Return the raw tables and a function that reports how many times they were scanned."""
    rows_read = spark.sparkContext.accumulator(0)
    rows_by_table = {"cases_raw": cases, "deaths_raw": deaths}
    inputs = {
        name: count_reads(make_df(spark, rows, name), rows_read)
        for name, rows in rows_by_table.items()
    }
    return read_raw_tables(spark, inputs), lambda: rows_read.value / (
        len(cases) + len(deaths)
    )


@pytest.fixture
def stopped(spark, tmp_path):
    """Return a daily table with ``EXPECTED_DAILY_CASES`` written but its cursor not yet advanced."""
    daily_table = get_daily_table(Warehouse(spark, str(tmp_path)))
    daily_table.start_from(day(30))
    daily_table.write(
        get_new_daily_rows(
            daily_table, read_raw_tables(spark, make_raw_tables(spark, EDGE_CASE_ROWS))
        )
    )
    return get_daily_table(Warehouse(spark, str(tmp_path)))


def read_daily_cases(daily_table):
    return collect_sorted(
        daily_table.read(), "obs_date", "area", "number_of_covid_cases_daily"
    )


def test_restart_after_complete_write_scans_raw_tables_once(spark, stopped):
    cases, deaths = ([*EDGE_CASE_ROWS, report("steady", n, n)] for n in (36, 37))
    raw_tables, get_scan_count = make_instrumented_tables(
        spark, [*cases, report("steady", "2021-04-20", 50)], deaths
    )
    assert refresh_daily(stopped, raw_tables) == LoadResult(
        "daily", 4, day(30), day(40)
    )
    assert (stopped.cursor(), read_daily_cases(stopped), get_scan_count()) == (
        day(40),
        EXPECTED_DAILY_CASES,
        1,
    )


def test_restart_appends_rows_that_arrived_after_crash(spark, stopped):
    late_rows = [
        report("steady", 34, 36),
        report("silent", 45, 50),
        report("steady", 40, 99, 61),
    ]
    raw_tables = read_raw_tables(
        spark, make_raw_tables(spark, EDGE_CASE_ROWS + late_rows)
    )
    assert refresh_daily(stopped, raw_tables) == LoadResult(
        "daily", 6, day(30), day(45)
    )
    appended_rows = [(day(34), "steady", 5), (day(45), "silent", 15)]
    assert read_daily_cases(stopped) == sorted(EXPECTED_DAILY_CASES + appended_rows)


def test_paired_batch_is_materialised_once_before_concurrent_writes(
    spark, tmp_path, monkeypatch
):
    rows_paired = spark.sparkContext.accumulator(0)
    counts_before_write = []
    pair_days = totals._pair_days
    concurrently = totals.concurrently

    def concurrently_spy(session, writes):
        counts_before_write.append(rows_paired.value)
        return concurrently(session, writes)

    monkeypatch.setattr(
        totals, "_pair_days", lambda df: count_reads(pair_days(df), rows_paired)
    )
    monkeypatch.setattr(totals, "concurrently", concurrently_spy)
    harness = StreamHarness(spark, tmp_path, totals.DailyDeltaStream)
    assert (
        len(
            harness.deliver(
                cases_raw=EDGE_CASE_ROWS, deaths_raw=EDGE_CASE_ROWS
            ).catch_up()
        )
        == 8
    )
    assert counts_before_write == [rows_paired.value] == [8]


def test_validation_scans_raw_tables_three_times_and_prunes_to_conflict_partition(
    spark, monkeypatch
):
    plans, few_joiner = [], row_checks.few_joiner

    def joiner_spy(conflicts_df, join_keys):
        plans.append(conflicts_df._jdf.queryExecution().executedPlan().toString())
        return few_joiner(conflicts_df, join_keys)

    monkeypatch.setattr(row_checks, "few_joiner", joiner_spy)
    raw_tables, get_scan_count = make_instrumented_tables(
        spark, EDGE_CASE_ROWS, EDGE_CASE_ROWS
    )
    row_checks.accept_or_quarantine_raw_rows(Warehouse(spark), raw_tables)
    assert get_scan_count() == 3
    assert (
        "NOT agreed" in plans[0].partition("PartitionFilters: [")[2].partition("]")[0]
    )
    plan = (
        row_checks._deduplicate_by_date_range(raw_tables["cases"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "hashpartitioning" not in plan.toString()


def test_empty_tables_produce_no_quarantined_rows(spark):
    assert (
        collect_sorted(
            row_checks.quarantine_raw_rows(spark, make_raw_tables(spark, []))
        )
        == []
    )


def test_partitioned_staging_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    df = spark.range(4).withColumn("even", F.col("id") % 2 == 0)
    with staged(df, str(tmp_path), ["even"]) as staged_df:
        assert collect_sorted(staged_df.where("even"), "id") == [(0,), (2,)]
        assert spark.conf.getAll == original_conf
