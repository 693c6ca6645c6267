"""Idempotency and recovery tests for refreshes, per-series cursors, upserts and maintenance."""

import logging

import pytest

from epitally.domain import DAILY_CURSOR, INITIAL_CURSOR
from epitally.operators.feed import FeedRun
from epitally.operators.series import union_with_label
from epitally.plans.loading.archive import ArchivedRawTables
from epitally.plans.loading.refresh import (
    build_daily_first_load,
    get_new_daily_rows,
    refresh_daily,
    refresh_daily_incremental,
)
from epitally.plans.loading.revisions import MergeCounts, MergedTotals
from epitally.plans.loading.series_cursors import SeriesCursorIngest
from epitally.plans.loading.tables import RAW_QUARANTINE, get_daily_table
from epitally.plans.quality.row_checks import (
    ACCEPTED_TOTALS,
    accept_or_quarantine_raw_rows,
)
from epitally.sources.cursors import LoadResult, cursor_from_properties
from epitally.sources.inputs import read_raw_tables
from epitally.sources.journal import Journal
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.warehouse import Warehouse
from tests.support import (
    day,
    make_feed_body,
    make_df,
    load_time,
    make_response,
    collect_sorted,
    write_inputs,
)

RAW_ROWS = [
    (str(day(0)), 1, "A", "x", load_time(day(1))),
    (str(day(0)), 1, "A", "x", load_time(day(1))),
    (str(day(40)), 5, "A", "x", load_time(day(41))),
    (str(day(42)), 9, "A", "x", load_time(day(43))),
    (str(day(41)), 6, "A", "x", load_time(day(50))),
    (str(day(41)), 7, "A", "x", load_time(day(50))),
    ("1/3/21", 1, "A", "x", load_time(day(1))),
]


@pytest.fixture
def data_dir(tmp_path):
    properties = [(DAILY_CURSOR, str(day(30)))]
    return write_inputs(
        tmp_path / "in",
        cases_raw=RAW_ROWS,
        deaths_raw=RAW_ROWS,
        job_properties=properties,
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "work"))


def make_feed_run(spark, day_offset, totals_by_area):
    series = {
        ("A", area): {str(day(n)): total for n, total in totals.items()}
        for area, totals in totals_by_area.items()
    }
    rows = [make_response(day(day_offset), "confirmed", make_feed_body(series))]
    return FeedRun.of(day(day_offset), make_df(spark, rows, "feed_responses"))


def test_first_load_saves_cursor_and_quarantines_invalid_rows(
    spark, data_dir, warehouse
):
    assert build_daily_first_load(spark, data_dir, warehouse.folder).count() == 4
    assert get_daily_table(warehouse).cursor() == day(42)
    assert collect_sorted(
        warehouse.snapshot(RAW_QUARANTINE).read(), "dataset", "obs_date", "reason"
    ) == [
        ("cases", "1/3/21", "bad_date"),
        ("deaths", "1/3/21", "bad_date"),
    ]


def test_incremental_refresh_is_idempotent(spark, data_dir, warehouse, caplog):
    with caplog.at_level(logging.INFO, "epitally"):
        for _ in range(2):
            daily_df = refresh_daily_incremental(spark, data_dir, warehouse.folder)
    daily_cases = collect_sorted(daily_df, "obs_date", "number_of_covid_cases_daily")
    assert daily_cases == [(day(40), 4), (day(41), 2), (day(42), 2)]
    assert caplog.messages == [
        f"daily: 3 rows, cursor {day(30)} to {day(42)}",
        f"daily: 0 rows, cursor {day(42)} to {day(42)}",
    ]


def test_refresh_completes_partially_written_batch(spark, data_dir, warehouse):
    daily_table = get_daily_table(warehouse)
    raw_tables = read_raw_tables(spark, data_dir)
    daily_table.write(
        get_new_daily_rows(daily_table, raw_tables).where(f"obs_date = '{day(42)}'")
    )
    assert refresh_daily(get_daily_table(warehouse), raw_tables) == LoadResult(
        "daily", 4, INITIAL_CURSOR, day(42)
    )
    assert collect_sorted(daily_table.read(), "obs_date") == [
        (day(n),) for n in (0, 40, 41, 42)
    ]


# The first value is a synthetic SQL injection attempt.
@pytest.mark.parametrize("value", ["2021-01-01' OR '1'='1", "2021-02-30", None])
def test_invalid_cursor_is_logged_and_ignored(spark, caplog, value):
    properties_df = make_df(
        spark, [(DAILY_CURSOR, value), ("other", "2021-05-05")], "job_properties"
    )
    assert cursor_from_properties(properties_df, DAILY_CURSOR) == INITIAL_CURSOR
    assert DAILY_CURSOR in caplog.text


def test_series_cursors_let_lagging_series_catch_up_after_crash(spark, warehouse):
    ingest = SeriesCursorIngest(warehouse)
    assert (
        ingest.run(make_feed_run(spark, 10, {"fast": {1: 1, 5: 5}, "slow": {1: 1}}))
        == 3
    )
    ingest.write_rows(make_feed_run(spark, 11, {"slow": {1: 1, 2: 2}}))

    ingest = SeriesCursorIngest(warehouse)
    last_run = make_feed_run(
        spark, 12, {"fast": {3: 3, 5: 99}, "slow": {2: 2, 3: None}}
    )
    assert [ingest.run(last_run), ingest.run(last_run)] == [1, 0]
    assert collect_sorted(
        ingest.totals.read(), "area", "obs_date", "total", "run_date"
    ) == [
        ("fast", day(1), 1, day(10)),
        ("fast", day(5), 5, day(10)),
        ("slow", day(1), 1, day(10)),
        ("slow", day(2), 2, day(11)),
        ("slow", day(3), None, day(12)),
    ]
    assert collect_sorted(ingest.cursors.read(), "area", "cursor") == [
        ("fast", day(5)),
        ("slow", day(3)),
    ]


def test_upsert_returns_merge_counts_and_recovers_from_crash(
    spark, warehouse, monkeypatch
):
    merged = MergedTotals(warehouse)
    assert merged.apply(
        make_feed_run(spark, 10, {"x": {1: 1, 2: 2, 3: 3}})
    ) == MergeCounts(3, 0)
    second_run = make_feed_run(spark, 11, {"x": {2: 5, 3: None, 4: 6}})
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Journal, "append")
        merged.apply(second_run)

    merged = MergedTotals(warehouse)
    assert [merged.apply(second_run), merged.apply(second_run)] == [
        MergeCounts(1, 1),
        MergeCounts(0, 0),
    ]
    assert collect_sorted(
        merged.table.read(), "obs_date", "total", "inserted_on", "updated_on"
    ) == [
        (day(1), 1, day(10), None),
        (day(2), 5, day(10), day(11)),
        (day(3), 3, day(10), None),
        (day(4), 6, day(11), None),
    ]


def test_strict_validation_deduplicates_rows_and_rejects_conflicts(
    spark, data_dir, warehouse
):
    counts_df = accept_or_quarantine_raw_rows(
        warehouse, {"cases": read_raw_tables(spark, data_dir)["cases"]}
    )
    assert collect_sorted(counts_df) == [
        ("cases", "bad_date", 1),
        ("cases", "conflict", 2),
    ]
    accepted = collect_sorted(
        warehouse.snapshot(ACCEPTED_TOTALS).read(), "obs_date", "total"
    )
    assert accepted == [(day(0), 1), (day(40), 5), (day(42), 9)]


def make_linear_series(area, day_offsets):
    """Build raw rows whose total increases by one per day, each loaded the next morning."""
    return [(str(day(n)), n + 1, "A", area, load_time(day(n + 1))) for n in day_offsets]


def test_upsert_does_not_rewrite_unchanged_month_partitions(spark, warehouse):
    merged, files = MergedTotals(warehouse), []
    for run, april_total in enumerate((5, 6, 6)):
        body = make_feed_body({("A", "x"): {str(day(0)): 1, str(day(40)): april_total}})
        responses_df = make_df(
            spark, [make_response(day(50 + run), "deaths", body)], "feed_responses"
        )
        merged.apply(FeedRun.of(day(50 + run), responses_df))
        active_files_df = merged.table.read().selectExpr("yearmo", "input_file_name()")
        files.append(dict(active_files_df.collect()))
    assert (
        files[0]["2021-03"] == files[1]["2021-03"] and files[0] != files[1] == files[2]
    )
    assert merged.table.marker() == str(day(52))


def test_archive_retains_baseline_rows_without_loss_or_duplication_after_crash(
    spark, tmp_path, warehouse, monkeypatch
):
    invalid_row = ("2021-3-1", 1, "A", "x", load_time(day(1)))
    cases = [
        *make_linear_series("x", [0, 0, 1, 2, 3, 4]),
        *make_linear_series("unpaired", [0, 1]),
        invalid_row,
    ]
    inputs = write_inputs(
        tmp_path / "in", cases_raw=cases, deaths_raw=make_linear_series("x", [0, 1, 4])
    )
    raw_tables = read_raw_tables(spark, inputs)
    tables = ArchivedRawTables(warehouse)
    tables.start_from(raw_tables)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(SnapshotTable, "publish")
        tables.archive(day(3))
    assert tables.archived().isEmpty()
    for cursor, expected_count in ((3, 3), (3, 3), (4, 7)):
        tables.start_from(raw_tables)
        tables.archive(day(cursor))
        assert tables.archived().count() == expected_count
        assert collect_sorted(tables.live().union(tables.archived())) == collect_sorted(
            union_with_label(raw_tables)
        )


def test_three_column_raw_tables_refresh_as_national_series(spark):
    rows = [(str(day(0)), 2, "A"), (str(day(0)), 3, "A"), (str(day(1)), 7, "A")]
    inputs = {"job_properties": make_df(spark, [], "job_properties")}
    for dataset in ("cases", "deaths"):
        schema = f"obs_date string, number_of_{dataset} int, country string"
        inputs[f"{dataset}_raw"] = make_df(spark, rows, schema)
    refreshed = collect_sorted(refresh_daily_incremental(spark, inputs))
    assert refreshed == [(day(0), "A", "All", 3, 3), (day(1), "A", "All", 4, 4)]
