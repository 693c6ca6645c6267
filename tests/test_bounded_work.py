"""Tests that task sizes stay bounded as tables grow and that plans avoid unnecessary shuffles."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epitally.jobs import JOBS
from epitally.operators import joins
from epitally.operators.feed import extract_feed_entries, extract_feed_items
from epitally.plans.loading import archive, revisions
from epitally.plans.models import waves
from epitally.sources import fetch, splits
from epitally.sources.inputs import SCHEMAS, read_input, read_raw_tables
from epitally.sources.landing import land_responses, read_landed
from epitally.sources.tables import TableSpec
from epitally.sources.warehouse import Warehouse
from epitally.streaming.monitors import SilentSeriesStream
from epitally.streaming.reports import IncidenceAlertStream, MonthlyTotalsStream
from epitally.streaming.totals import DailyDeltaStream, LatestTotalsStream
from tests.support import (
    make_arrow_table,
    day,
    make_feed_body,
    make_df,
    load_time,
    make_response,
    collect_sorted,
)
from tests.test_streaming import StreamHarness, make_raw_rows


@pytest.fixture
def narrow(spark, monkeypatch):
    """Set 1 KiB splits and return a session that would otherwise read any test table in one task."""
    monkeypatch.setattr(splits, "SPLIT_BYTES", {"parquet": 1024, "json": 1024})
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def pages(count):
    bodies = (make_feed_body({("A", f"x{n}"): {str(day(0)): n}}) for n in range(count))
    return [make_response(day(1), "confirmed", body) for body in bodies]


def test_partition_count_scales_with_landed_data_size(narrow, tmp_path):
    original_conf = narrow.conf.getAll
    landing_dir = str(tmp_path / "landed")
    land_responses(make_df(narrow, pages(50), "feed_responses"), landing_dir)
    items = extract_feed_items(read_landed(narrow, landing_dir))
    assert items.rdd.getNumPartitions() >= 10
    assert collect_sorted(items, "total") == [(n,) for n in range(50)]
    assert (
        narrow.conf.getAll == original_conf
        and not narrow.sql("SHOW VIEWS IN global_temp").count()
    )


def test_alerts_use_no_state_store_and_preserve_adjacent_windows(spark, tmp_path):
    areas = make_df(spark, [(1, "A", "x", 1000)], "areas")
    harness = StreamHarness(spark, tmp_path, partial(IncidenceAlertStream, areas=areas))
    rows = [(str(day(n)), "A", "x", 3, 0) for n in (0, 7, 14, 21)]
    harness.deliver(daily_counts=rows).catch_up()
    harness.deliver(daily_counts=[rows[2], (str(day(15)), "A", "x", 1, 0)])
    assert [row[2:4] for row in harness.catch_up()] == [
        (day(0), 6),
        (day(7), 7),
        (day(14), 7),
    ]
    assert not (tmp_path / "work/progress/state").exists()


def count_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("- Exchange ")


@pytest.fixture
def shuffles_before(monkeypatch):
    """Record the shuffle count of each table's most recent write plan, keyed by table name."""
    counts, original_lay_out = {}, TableSpec.lay_out

    def spy_lay_out(spec, df):
        output_df = original_lay_out(spec, df)
        counts[spec.name] = count_shuffles(output_df)
        return output_df

    monkeypatch.setattr(TableSpec, "lay_out", spy_lay_out)
    return counts


def make_raw_tables(spark, rows):
    return {name: make_df(spark, rows, name) for name in ("cases_raw", "deaths_raw")}


def test_accepted_rows_are_written_without_extra_shuffle(spark, shuffles_before):
    inputs = make_raw_tables(
        spark, make_raw_rows((0, 1, 1), (0, 2, 1), (1, 3, 2), (1, 3, 3))
    )
    rejected = JOBS["quarantine_raw_rows"](spark, inputs)
    assert (
        collect_sorted(rejected, "total", "reason")
        == [(1, "conflict")] * 2 + [(2, "conflict")] * 2
    )
    assert shuffles_before["accepted_totals"] == 0


@pytest.mark.parametrize("words", [1, 1024])
def test_filtered_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    lookup_df = spark.range(0, 300, 10).withColumn("found", F.lit(True))
    df = make_df(spark, [(None,), *((n,) for n in range(300))], "id bigint")
    expected = [(None, None), *((n, n % 10 == 0 or None) for n in range(300))]
    assert collect_sorted(joins.few_joiner(lookup_df, ["id"])(df)) == expected


def test_archiving_pairs_old_rows_only_for_series_without_recent_baseline(
    spark, monkeypatch
):
    inactive_rows = [(str(day(n)), n, "A", "y", load_time(day(9))) for n in (1, 2)]
    tables = archive.ArchivedRawTables(Warehouse(spark))
    rows = [*make_raw_rows((0, 0, 1), (50, 50, 51)), *inactive_rows]
    tables.start_from(read_raw_tables(spark, make_raw_tables(spark, rows)))
    paired_totals = []
    original_totals_as_of = archive.totals_as_of

    def spy_totals_as_of(raw_tables, cursor):
        paired_totals.extend(collect_sorted(raw_tables["cases"], "total"))
        return original_totals_as_of(raw_tables, cursor)

    monkeypatch.setattr(archive, "totals_as_of", spy_totals_as_of)
    tables.archive(day(51))
    assert sorted(paired_totals) == [(1,), (2,), (50,)]
    assert collect_sorted(tables.live(), "total") == [(2,), (2,), (50,), (50,)]


def test_scorecard_shuffles_each_raw_table_once(spark, shuffles_before):
    scorecard = JOBS["series_scorecard"](
        spark, make_raw_tables(spark, make_raw_rows((0, 5, 1), (3, 4, 4)))
    )
    assert collect_sorted(scorecard) == [("A", "x", 2, 2, 0, 1, 0)]
    assert shuffles_before == {"cases_raw_by_series": 1, "deaths_raw_by_series": 1}


LONG_SERIES = make_raw_rows(*((n, n, n + 1) for n in range(400)))


def run_and_count_read_tasks(spark, folder, job_class):
    """Run the job on ``LONG_SERIES`` and return its input partition count and output rows."""
    partition_counts = []

    class InstrumentedStream(job_class):
        def transform(self, batch_df):
            partition_counts.append(batch_df.rdd.getNumPartitions())
            return super().transform(batch_df)

    harness = StreamHarness(spark, folder, InstrumentedStream).deliver(
        cases_raw=LONG_SERIES, deaths_raw=LONG_SERIES
    )
    rows = harness.catch_up()
    return partition_counts[0], rows


def test_daily_deltas_split_large_delivery_into_small_tasks(narrow, tmp_path):
    num_tasks, rows = run_and_count_read_tasks(narrow, tmp_path, DailyDeltaStream)
    assert num_tasks > 8 and rows == [
        (day(n), "A", "x", min(n, 1), min(n, 1)) for n in range(400)
    ]


def test_totals_of_matched_days_are_dropped_before_window(spark):
    inputs = make_raw_tables(spark, make_raw_rows((1, 5, 2)))
    inputs["cases_raw"] = make_df(
        spark, make_raw_rows((0, None, 1), (1, 5, 2), (2, 6, 3)), "cases_raw"
    )
    result = JOBS["unmatched_days"](spark, inputs)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "has_cases" not in plan.split("Exchange ")[0]
    assert collect_sorted(result, "total", "folds_into") == [(None, day(1)), (6, None)]


def write_tables(folder, **tables):
    for name, rows in tables.items():
        table = make_arrow_table(rows, SCHEMAS[name])
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=20)
    return str(folder)


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_detects_decreasing_total_across_raw_table_splits(narrow, tmp_path):
    data_dir = write_tables(
        tmp_path,
        cases_raw=make_raw_rows((400, 7, 401)) + LONG_SERIES,
        deaths_raw=LONG_SERIES,
    )
    assert max_partition_rows(read_raw_tables(narrow, data_dir)["cases"]) <= 60
    result = JOBS["implausible_totals"](narrow, data_dir)
    assert collect_sorted(result) == [("A", "x", day(400), "cases_fell", 7, 399)]


def test_daily_with_conformed_names_uses_one_shuffle(spark):
    inputs = make_raw_tables(
        spark,
        [*make_raw_rows((0, 1, 1)), (str(day(1)), 4, "a", "X ", load_time(day(2)))],
    )
    inputs["areas"] = make_df(spark, [(1, "A", "x", 5)], "areas")
    result = JOBS["daily_with_conformed_names"](spark, inputs)
    assert count_shuffles(result) == 1
    assert collect_sorted(result) == [
        (day(0), "A", "x", 1, 1),
        (day(1), "A", "x", 3, 3),
    ]


def test_exploded_feed_entries_per_partition_are_bounded(narrow, tmp_path):
    data_dir = write_tables(tmp_path, feed_responses=pages(400))
    entries = extract_feed_entries(read_input(narrow, data_dir, "feed_responses"))
    assert entries.count() == 400 and max_partition_rows(entries) <= 60


def test_monthly_totals_use_no_state_store_and_preserve_other_months(narrow, tmp_path):
    harness = StreamHarness(narrow, tmp_path, MonthlyTotalsStream)
    rows = [(str(day(n)), "A", "x", 1, 0) for n in range(92)]
    harness.deliver(daily_counts=rows[1:]).catch_up()
    harness.deliver(daily_counts=[rows[0], rows[-1]])
    assert [row[2] for row in harness.catch_up()] == [31, 30, 31]
    assert not (tmp_path / "work/progress/state").exists()


def test_wave_fit_evaluates_jacobian_lazily(monkeypatch):
    original_residuals, calls = waves._residuals, []

    def spy_residuals(*args):
        values, compute_jacobian = original_residuals(*args)
        calls.append("values")
        return values, lambda: calls.append("slopes") or compute_jacobian()

    monkeypatch.setattr(waves, "_residuals", spy_residuals)
    days = np.arange(0, 281, 7)
    totals = np.rint(days + 9000 / (1 + np.exp(-0.06 * (days - 140))))
    status, *_, peak, _, _, _, size, _ = waves.select_waves(
        days[:-1], days[1:], np.diff(totals)
    )
    assert (status, list(peak)) == (["fitted"], [140]) and size[0] == pytest.approx(
        9000, rel=0.01
    )
    assert calls.count("slopes") < calls.count("values")


def test_fetcher_does_not_copy_entire_request_batch():
    batch = pa.RecordBatch.from_pydict(
        {"page_no": range(1000), "body": ["x" * 10_000] * 1000}
    )
    tracemalloc.start()
    try:
        page_numbers = [page["page_no"] for page in fetch._iter_page_requests([batch])]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert page_numbers == list(range(1000)) and peak_bytes < batch.nbytes / 5


def test_latest_totals_split_large_delivery_into_small_tasks(narrow, tmp_path):
    num_tasks, rows = run_and_count_read_tasks(narrow, tmp_path, LatestTotalsStream)
    assert num_tasks > 8 and rows == [("A", "x", day(399), 399, day(399), 399)]


def test_detects_withdrawn_entry_across_feed_splits(narrow, tmp_path):
    later_response = make_response(
        day(2), "confirmed", make_feed_body({("A", "x3"): {str(day(1)): 9}})
    )
    data_dir = write_tables(tmp_path, feed_responses=[*pages(400), later_response])
    result = JOBS["withdrawn_feed_entries"](narrow, data_dir)
    assert count_shuffles(result) == 2
    assert collect_sorted(result) == [
        ("confirmed", "A", "x3", day(0), 3, day(1), day(2))
    ]


def test_activity_session_spans_partitions_of_large_delivery(narrow, tmp_path):
    num_tasks, rows = run_and_count_read_tasks(narrow, tmp_path, SilentSeriesStream)
    assert num_tasks > 4 and rows == []


def test_large_snapshot_is_read_in_small_tasks(narrow):
    table = Warehouse(narrow).save(
        TableSpec("figures", "id bigint"), narrow.range(0, 4000, 1, 8)
    )
    assert table.count() == 4000 and max_partition_rows(table) <= 1000


def test_merge_joins_each_run_with_stored_rows_only_once(spark, monkeypatch):
    monkeypatch.delattr("epitally.sources.snapshots.upsert")
    runs = {41: {str(day(0)): 1, str(day(1)): 2}, 42: {str(day(1)): 3}}
    responses = [
        make_response(day(n), "deaths", make_feed_body({("A", "x"): runs[n]}))
        for n in runs
    ]
    inputs = {"feed_responses": make_df(spark, responses, "feed_responses")}
    merged = JOBS["upsert_feed_snapshots"](spark, inputs)
    assert collect_sorted(merged, "total", "updated_on") == [(1, None), (3, day(42))]


def get_scan_stage(df):
    stages = df._jdf.queryExecution().executedPlan().toString().split("- Exchange ")
    return next(stage for stage in stages if "FileScan" in stage)


def test_revision_aggregation_partitions_scale_with_feed_size(narrow, tmp_path):
    bodies = [
        make_feed_body({("A", "x3"): {str(day(0)): total}}) for total in (8, 9, None)
    ]
    later_responses = [make_response(day(2), "confirmed", body) for body in bodies]
    data_dir = write_tables(tmp_path, feed_responses=[*pages(400), *later_responses])
    responses = read_input(narrow, data_dir, "feed_responses")
    versions = revisions.build_revision_history(responses)
    assert count_shuffles(versions) == 1 and "Aggregate" not in get_scan_stage(versions)
    assert versions.rdd.getNumPartitions() > responses.rdd.getNumPartitions()
    assert collect_sorted(versions, "version_no", "total", "valid_to") == [
        (1, 3, day(2)),
        (2, 9, None),
    ]


def test_daily_rows_are_deduplicated_after_shuffle(spark, tmp_path):
    scan_stages = []

    class InstrumentedStream(MonthlyTotalsStream):
        def _rows_in(self, *periods):
            df = super()._rows_in(*periods)
            scan_stages.append(get_scan_stage(df))
            return df

    rows = [(str(day(0)), "A", "x", cases, 1) for cases in (2, 2, 0, None)]
    harness = StreamHarness(spark, tmp_path, InstrumentedStream).deliver(
        daily_counts=rows
    )
    assert harness.catch_up() == [("2021-03", "A", 2, 3, day(0))]
    assert "Aggregate" not in scan_stages[0]


def test_withdrawn_entries_scan_stage_has_no_sort(narrow, tmp_path):
    data_dir = write_tables(tmp_path, feed_responses=pages(400))
    stage = get_scan_stage(JOBS["withdrawn_feed_entries"](narrow, data_dir))
    assert "Generate" in stage and "Sort" not in stage


def test_nearby_loads_are_preaggregated_but_not_across_inactivity_gaps(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, SilentSeriesStream)
    assert (
        harness.new_job().transform(make_df(spark, LONG_SERIES, "cases_raw")).count()
        <= 28
    )
    loads = [(f"x{n:02}", n + offset) for n in range(15) for offset in (0, 14, 29)] + [
        ("y", 99)
    ]
    harness.deliver(
        cases_raw=[(str(day(0)), 1, "A", area, load_time(day(n))) for area, n in loads]
    )
    assert harness.catch_up() == [
        ("A", f"x{n:02}", day(n + first), day(n + last), count)
        for n in range(15)
        for first, last, count in [(0, 14, 2), (29, 29, 1)]
    ]


@pytest.mark.parametrize("limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_latest_totals_filter_to_latest_dates_before_merge(
    spark, tmp_path, monkeypatch, limit
):
    df_class = type(spark.range(0))
    candidate_counts = []
    original_union = df_class.unionByName

    def spy_union(df, stored_df, **kwargs):
        if stored_df.columns == ["country", "area", "cases", "deaths"]:
            candidate_counts.append(df.count())
        return original_union(df, stored_df, **kwargs)

    monkeypatch.setattr(df_class, "unionByName", spy_union)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    cases = LONG_SERIES + make_raw_rows(
        (399, 5, 401), (399, 6, 401), (400, None, 401), (3, 999, 402)
    )
    harness = StreamHarness(spark, tmp_path, LatestTotalsStream)
    harness.deliver(cases_raw=cases, deaths_raw=LONG_SERIES[:100])
    assert harness.catch_up() == [("A", "x", day(399), 6, day(99), 99)]
    assert candidate_counts == [5]
