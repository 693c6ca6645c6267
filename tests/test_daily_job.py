"""Tests for the scheduled job: cursors, rejected runs, crash recovery and full refreshes."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from epitally.domain import CASES, DEATHS, INITIAL_CURSOR
from epitally.operators.feed import FeedRun
from epitally.plans.loading.daily_job import DailyJob
from epitally.plans.loading.ingest import ALL_SERIES, FeedScope, IncompleteFeedError
from epitally.plans.reports.periods import report_range_totals
from epitally.sources.journal import Journal
from epitally.sources.warehouse import Warehouse
from tests.support import make_df, make_response, collect_sorted
from tests.worked_example import (
    DAILY_ROWS,
    RUN_1,
    RUN_2,
    RUN_3,
    SCOPE,
    get_totals_before,
    make_run_responses,
)

JAN_31 = date(2020, 1, 31)
FEB_2 = date(2020, 2, 2)


@pytest.fixture
def new_job(spark, tmp_path):
    return lambda: DailyJob(Warehouse(spark, str(tmp_path)), SCOPE)


@pytest.fixture
def feed(spark):
    def make_feed_run(run_date, feeds=None, extra_responses=()):
        responses = [*make_run_responses(run_date, feeds), *extra_responses]
        return FeedRun.of(run_date, make_df(spark, responses, "feed_responses"))

    return make_feed_run


def cursors(job):
    return [table.cursor() for table in (*job.ingest.tables.values(), job.daily)]


def list_files(directory: Path):
    return sorted(path for path in directory.rglob("*") if path.is_file())


def test_runs_are_incremental_and_idempotent(new_job, feed, tmp_path):
    job = new_job()
    job.run(feed(RUN_1))
    assert cursors(job) == [JAN_31] * 3
    job.run(feed(RUN_2))
    job.run(feed(RUN_3))
    assert collect_sorted(job.clean_table()) == DAILY_ROWS

    files_before = list_files(tmp_path)
    job.run(feed(RUN_3))
    job.run(feed(RUN_1))
    assert list_files(tmp_path) == files_before

    expected_loads = [
        (RUN_1, 6, INITIAL_CURSOR, JAN_31),
        (RUN_2, 4, JAN_31, FEB_2),
        (RUN_3, 0, FEB_2, FEB_2),
    ]
    assert collect_sorted(job.audit_log()) == [
        (run, dataset, *load)
        for run, *load in expected_loads
        for dataset in ("cases", "daily", "deaths")
    ]


def test_late_data_and_revisions_require_full_refresh(new_job, feed):
    job = new_job()
    initial_feeds = get_totals_before(RUN_1)
    for series in initial_feeds.values():
        del series["Italy", "All"]["2020-01-31"]
    initial_feeds["confirmed"]["Greece", "All"].update(
        {"2020-01-23": 4, "2020-01-25": 5}
    )
    initial_feeds["deaths"]["Greece", "All"]["2020-01-25"] = 0
    job.run(feed(RUN_1, initial_feeds))
    job.run(feed(RUN_2))
    loaded = collect_sorted(job.clean_table())
    assert (date(2020, 2, 1), "Italy", 33, 3) in loaded
    assert (date(2020, 1, 23), "Greece", 3, 0) in loaded

    for _ in range(2):
        job.full_refresh(feed(RUN_3))
        assert collect_sorted(job.clean_table()) == DAILY_ROWS
    assert job.ingest.tables[CASES].read().count() == 10
    assert cursors(job) == [FEB_2] * 3


def test_missing_country_fails_run_but_preserves_earlier_appends(new_job, feed):
    job = new_job()
    incomplete_feeds = get_totals_before(RUN_1)
    incomplete_feeds["deaths"]["Italy", "North"] = incomplete_feeds["deaths"].pop(
        ("Italy", "All")
    )
    with pytest.raises(
        IncompleteFeedError, match="deaths feed of 2020-02-01 lacks Italy"
    ):
        job.run(feed(RUN_1, incomplete_feeds))
    assert cursors(job) == [JAN_31, INITIAL_CURSOR, INITIAL_CURSOR]
    assert job.ingest.tables[DEATHS].read().isEmpty()

    job.run(feed(RUN_2))
    with pytest.raises(IncompleteFeedError):
        job.full_refresh(feed(RUN_3, incomplete_feeds))
    assert collect_sorted(job.clean_table()) == DAILY_ROWS


def test_incomplete_cases_feed_blocks_deaths_load(new_job, feed):
    job, feeds = new_job(), get_totals_before(RUN_1)
    del feeds["confirmed"]
    with pytest.raises(IncompleteFeedError, match="lacks Greece, Italy"):
        job.run(feed(RUN_1, feeds))
    assert cursors(job) == [INITIAL_CURSOR] * 3


def test_run_without_responses_is_rejected(spark, new_job):
    with pytest.raises(IncompleteFeedError):
        new_job().run(FeedRun.of(RUN_1, make_df(spark, [], "feed_responses")))


def test_invalid_records_are_quarantined_once(new_job, feed):
    job, feeds = new_job(), get_totals_before(RUN_2)
    feeds["confirmed"]["Greece", "All"].update({"2020-02-30": 99, "2020-01-01": 1})
    # Synthetic responses: one HTTP error and one truncated body.
    bad_responses = [
        make_response(RUN_2, "deaths", "busy", 503),
        make_response(RUN_2, "deaths", '{"Italy": {'),
    ]
    for _ in range(2):
        job.run(feed(RUN_2, feeds, bad_responses))
    assert collect_sorted(
        job.ingest.quarantine.read(), "reason", "body", "date_text"
    ) == [
        ("bad_date", None, "2020-02-30"),
        ("http_error", "busy", None),
        ("not_json", '{"Italy": {', None),
    ]
    assert collect_sorted(job.clean_table()) == DAILY_ROWS


@pytest.mark.parametrize("saves_before_stop", range(4))
def test_crash_before_any_journal_write_causes_no_data_loss_or_duplicates(
    new_job, feed, monkeypatch, saves_before_stop
):
    original_append = Journal.append
    remaining_saves = iter(range(saves_before_stop))

    def append_or_fail(journal, entry):
        if next(remaining_saves, None) is None:
            raise InterruptedError
        original_append(journal, entry)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "append", append_or_fail)
        new_job().run(feed(RUN_1))

    job = new_job()
    job.run(feed(RUN_2))
    assert collect_sorted(job.clean_table()) == DAILY_ROWS
    assert job.ingest.stacked().count() == 20
    assert cursors(job) == [FEB_2] * 3
    assert (
        sum(
            row_count
            for (row_count,) in collect_sorted(job.audit_log(), "rows_appended")
        )
        == 30
    )


def test_job_resumes_from_copied_warehouse_directory(
    spark, new_job, feed, tmp_path, tmp_path_factory
):
    new_job().run(feed(RUN_1))
    restored_dir = tmp_path_factory.mktemp("restored") / "job"
    shutil.copytree(tmp_path, restored_dir)
    job = DailyJob(Warehouse(spark, str(restored_dir)), SCOPE)
    assert [load.rows_appended for load in job.run(feed(RUN_2))] == [4, 4, 4]
    assert collect_sorted(job.clean_table()) == DAILY_ROWS


def test_existing_warehouse_rejects_incompatible_scope(spark, new_job, tmp_path):
    new_job()
    with pytest.raises(ValueError, match="area string"):
        DailyJob(Warehouse(spark, str(tmp_path)), ALL_SERIES)


def test_reports_run_directly_on_clean_table(spark, new_job, feed):
    job = new_job()
    job.run(feed(RUN_2))
    totals_df = report_range_totals(
        spark, job.as_inputs(), date(2020, 1, 23), date(2020, 2, 1)
    )
    assert collect_sorted(totals_df) == [("Greece", 8, 1), ("Italy", 33, 4)]


def test_incomplete_run_does_not_update_clean_table_even_on_replay(spark, new_job):
    lagging_feeds = get_totals_before(RUN_2)
    incomplete_feeds = get_totals_before(RUN_3)
    lagging_feeds["confirmed"] = get_totals_before(RUN_1)["confirmed"]
    del incomplete_feeds["deaths"]
    responses = make_run_responses(RUN_2, lagging_feeds) + make_run_responses(
        RUN_3, incomplete_feeds
    )
    for _ in range(2):
        new_job().catch_up(make_df(spark, responses, "feed_responses"))
        assert cursors(new_job()) == [FEB_2, FEB_2, JAN_31]
        assert collect_sorted(new_job().clean_table()) == DAILY_ROWS[:6]


@pytest.mark.parametrize("saves_before_the_stop", [0, 3])
def test_added_country_is_backfilled_and_removed_country_retains_history(
    spark, feed, tmp_path, monkeypatch, saves_before_the_stop
):
    def make_job(*countries, backfill=True):
        return DailyJob(
            Warehouse(spark, str(tmp_path)), FeedScope("Europe", countries, backfill)
        )

    make_job("Greece", backfill=False).run(feed(RUN_1))
    original_append = Journal.append
    remaining_saves = [None] * saves_before_the_stop
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Journal,
            "append",
            lambda *args: remaining_saves.pop() or original_append(*args),
        )
        make_job("Italy").run(feed(RUN_2))
    assert make_job("Italy").run(feed(RUN_2))[-1].rows_appended == (
        0 if saves_before_the_stop else 5
    )
    assert cursors(make_job("Italy")) == [FEB_2] * 3
    expected = [row for row in DAILY_ROWS if row[1] == "Italy" or row[0] <= JAN_31]
    assert collect_sorted(make_job("Italy").clean_table()) == expected

    files_before = list_files(tmp_path)
    make_job("Italy").run(feed(RUN_2))
    assert list_files(tmp_path) == files_before
