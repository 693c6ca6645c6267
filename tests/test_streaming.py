"""Tests that streaming output is independent of micro-batch boundaries and idempotent on replay."""

import os
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epitally.sources.inputs import SCHEMAS
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.warehouse import Warehouse
from epitally.streaming.base import MANIFEST
from epitally.streaming.ingest import FeedIngestStream
from epitally.streaming.monitors import LoadMonitorStream, SilentSeriesStream
from epitally.streaming.reports import IncidenceAlertStream, MonthlyTotalsStream
from epitally.streaming.totals import DailyDeltaStream, LatestTotalsStream
from tests.support import make_arrow_table, day, make_df, load_time, collect_sorted
from tests.worked_example import (
    RUN_1,
    RUN_2,
    RUN_3,
    TOTALS,
    get_totals_before,
    make_run_responses,
)


class StreamHarness:
    """Manage a stream's input and work directories, using a new job instance for each run."""

    def __init__(self, spark, folder, job_factory):
        self._inbox = folder / "in box"
        self._deliveries = count()
        self.new_job = lambda: job_factory(Warehouse(spark, str(folder / "work")))

    def deliver(self, written_at=None, **tables):
        delivery_id = next(self._deliveries)
        return self.write(delivery_id, written_at, **tables).announce(delivery_id)

    def announce(self, delivery_id):
        manifest = self._inbox / str(delivery_id) / MANIFEST
        manifest.write_text("\n".join(os.listdir(manifest.parent)))
        return self

    def write(self, delivery_id, written_at=None, **tables):
        delivery_dir = self._inbox / str(delivery_id)
        for table_name, rows in tables.items():
            path = delivery_dir / table_name / "rows.parquet"
            path.parent.mkdir(parents=True)
            pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), path)
            if written_at:
                os.utime(path, (written_at.timestamp(),) * 2)
        return self

    def catch_up(self, batch_size=None):
        job = self.new_job()
        job.catch_up(str(self._inbox), batch_size)
        return collect_sorted(job.read())

    def crash_and_catch_up(self):
        """Crash between writing a batch and committing it, then restart so Spark replays it."""
        job = self.new_job()
        original_store = job.store

        def store_and_crash(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise InterruptedError("planned crash")

        job.store = store_and_crash
        with pytest.raises(StreamingQueryException, match="planned crash"):
            job.catch_up(str(self._inbox))
        return self.catch_up()


def make_raw_rows(*observations):
    """Build raw rows for one series from (observation day, total, load day) tuples."""
    return [
        (str(day(obs_day)), total, "A", "x", load_time(day(load_day)))
        for obs_day, total, load_day in observations
    ]


def test_runs_in_same_batch_are_loaded_sequentially(spark, tmp_path):
    revised_totals = get_totals_before(RUN_2)
    revised_totals["confirmed"]["Greece", "All"]["2020-01-23"] = 99
    harness = StreamHarness(spark, tmp_path, FeedIngestStream)
    harness.deliver(
        feed_responses=make_run_responses(RUN_2, revised_totals)
        + make_run_responses(RUN_1)
    )
    loaded_rows = harness.crash_and_catch_up()
    expected = [
        total
        for feed in TOTALS.values()
        for totals in feed.values()
        for total in totals
    ]
    assert [row[-1] for row in loaded_rows] == expected
    assert (
        harness.deliver(feed_responses=make_run_responses(RUN_3)).catch_up()
        == loaded_rows
    )


def test_deltas_require_both_totals_and_are_append_only(spark, tmp_path):
    deliveries = [
        {
            "cases_raw": make_raw_rows((0, 8, 1), (0, 10, 1), (1, 12, 2), (3, 20, 4)),
            "deaths_raw": make_raw_rows((0, 1, 1)),
        },
        {
            "cases_raw": make_raw_rows((0, 99, 5), (3, 99, 5), (4, None, 5)),
            "deaths_raw": make_raw_rows((3, 3, 200)),
        },
        {
            "cases_raw": make_raw_rows((5, 30, 201)),
            "deaths_raw": make_raw_rows((1, 2, 201), (4, 4, 201), (5, 7, 201)),
        },
    ]
    deltas_by_day = {0: (10, 1), 3: (10, 2), 4: (0, 1), 5: (0, 3)}
    expected = [(day(n), "A", "x", *deltas) for n, deltas in deltas_by_day.items()]

    incremental_harness = StreamHarness(spark, tmp_path / "stepwise", DailyDeltaStream)
    assert incremental_harness.deliver(**deliveries[0]).catch_up() == expected[:1]
    assert (
        incremental_harness.deliver(**deliveries[1]).crash_and_catch_up()
        == expected[:2]
    )
    assert incremental_harness.deliver(**deliveries[2]).catch_up() == expected
    assert collect_sorted(incremental_harness.new_job().state.read(), "obs_date") == [
        (day(5),)
    ]

    backlog_harness = StreamHarness(spark, tmp_path / "at_once", DailyDeltaStream)
    for delivery in deliveries:
        backlog_harness.deliver(**delivery)
    assert backlog_harness.catch_up() == expected


def test_partial_delivery_is_ignored_until_manifest_is_written(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, DailyDeltaStream).deliver(
        cases_raw=make_raw_rows((0, 10, 2)), deaths_raw=make_raw_rows((1, 2, 2))
    )
    assert harness.write(1, cases_raw=make_raw_rows((1, 20, 3))).catch_up() == []
    assert harness.write(1, deaths_raw=make_raw_rows((0, 1, 3))).announce(
        1
    ).catch_up() == [
        (day(0), "A", "x", 10, 1),
        (day(1), "A", "x", 10, 1),
    ]


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path):
    delta_harness = StreamHarness(spark, tmp_path / "deltas", DailyDeltaStream)
    monitor_harness = StreamHarness(spark, tmp_path / "monitor", LoadMonitorStream)
    for n in range(3):
        delta_harness.deliver(
            cases_raw=make_raw_rows((n, 5 * n + 5, n + 1)),
            deaths_raw=make_raw_rows((n, n + 1, n + 1)),
        )
        monitor_harness.deliver(cases_raw=make_raw_rows((4, n, 5)))
    assert delta_harness.catch_up(batch_size=2) == [
        (day(n), "A", "x", 5, 1) for n in range(3)
    ]
    assert monitor_harness.catch_up(batch_size=2) == [(day(5), "A", 3, 0, 0, 1)]
    assert len(list(tmp_path.glob("*/work/progress/commits/[0-9]"))) == 4


def test_deltas_are_not_duplicated_after_failed_snapshot_publish(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, DailyDeltaStream)
    harness.deliver(
        cases_raw=make_raw_rows((0, 8, 1)), deaths_raw=make_raw_rows((0, 1, 1))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="publish"
    ):
        patch.delattr(SnapshotTable, "publish")
        harness.catch_up()
    assert harness.catch_up() == [(day(0), "A", "x", 8, 1)]


def test_redelivery_does_not_emit_duplicates(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, DailyDeltaStream)
    initial_rows = make_raw_rows((0, 1, 1), (1, 3, 2))
    emitted_rows = harness.deliver(
        cases_raw=initial_rows, deaths_raw=initial_rows
    ).catch_up()
    redelivered_rows = [*initial_rows, *make_raw_rows((1, 50, 1), (2, 7, 3))]
    assert harness.deliver(
        cases_raw=redelivered_rows, deaths_raw=redelivered_rows
    ).catch_up() == [
        *emitted_rows,
        (day(2), "A", "x", 4, 4),
    ]


def test_late_row_for_earlier_date_does_not_overwrite_latest_totals(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LatestTotalsStream)
    assert harness.deliver(cases_raw=make_raw_rows((5, 50, 6))).catch_up() == [
        ("A", "x", day(5), 50, None, None)
    ]
    harness.deliver(
        cases_raw=make_raw_rows((4, 70, 9), (6, None, 9)),
        deaths_raw=make_raw_rows((2, 3, 8), (2, 1, 9)),
    )
    assert harness.crash_and_catch_up() == [("A", "x", day(5), 50, day(2), 1)]


def test_monthly_totals_deduplicate_across_batches(spark, tmp_path):
    row = (str(day(9)), "A", "x", 5, None)
    late_row = (str(day(-400)), "A", "y", 2, 1)
    harness = StreamHarness(spark, tmp_path, MonthlyTotalsStream)
    assert harness.deliver(daily_counts=[row, row]).catch_up() == [
        ("2021-03", "A", 5, 0, day(9))
    ]
    harness.deliver(
        daily_counts=[row, (*row[:4], 0), late_row], written_at=load_time(day(0))
    )
    assert harness.crash_and_catch_up() == [
        ("2020-01", "A", 2, 1, day(-400)),
        ("2021-03", "A", 10, 0, day(9)),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_correction_retracts_alert(spark, tmp_path):
    areas_df = make_df(spark, [(1, "A", "x", 10), (2, "A", "x", 1000)], "areas")
    harness = StreamHarness(
        spark, tmp_path, partial(IncidenceAlertStream, areas=areas_df)
    )
    harness.deliver(
        daily_counts=[(str(day(6)), "A", area, 5, 0) for area in ("x", "unlisted")]
    )
    assert harness.catch_up() == [
        ("A", "x", day(-7), 5, 500.0),
        ("A", "x", day(0), 5, 500.0),
    ]
    harness.deliver(daily_counts=[(str(day(7)), "A", "x", -1, 0)])
    assert harness.crash_and_catch_up() == [("A", "x", day(-7), 5, 500.0)]


def test_alerts_rewrite_only_affected_month_partitions(spark, tmp_path):
    areas_df = make_df(spark, [(1, "A", "x", 1000)], "areas")
    harness = StreamHarness(
        spark, tmp_path, partial(IncidenceAlertStream, areas=areas_df)
    )
    harness.deliver(
        daily_counts=[(str(day(n)), "A", "x", 5, 0) for n in (14, 77)]
    ).catch_up()
    march_files = {
        path for path in harness.new_job().read().inputFiles() if "2021-03" in path
    }
    harness.deliver(daily_counts=[(str(day(78)), "A", "x", -1, 0)])
    assert harness.catch_up() == [
        ("A", "x", day(7), 5, 500.0),
        ("A", "x", day(14), 5, 500.0),
    ]
    assert march_files and march_files == {
        path for path in harness.new_job().read().inputFiles() if "2021-03" in path
    }


def test_monitor_aggregates_by_load_date_across_batches(spark, tmp_path):
    null_country_row = (str(day(0)), 1, None, "x", load_time(day(5)))
    harness = StreamHarness(spark, tmp_path, LoadMonitorStream)
    harness.deliver(
        cases_raw=[*make_raw_rows((4, 1, 5), (0, None, 5)), null_country_row]
    ).catch_up()
    harness.deliver(cases_raw=[*make_raw_rows((2, 1, 5)), null_country_row])
    assert harness.crash_and_catch_up() == [
        (day(5), None, 2, 2, 0, None),
        (day(5), "A", 3, 1, 1, 3),
    ]


def test_inactive_series_is_reported_after_more_than_two_weeks(spark, tmp_path):
    def make_other_series_rows(*load_days):
        return [(str(day(0)), 1, "A", "y", load_time(day(n))) for n in load_days]

    harness = StreamHarness(spark, tmp_path, SilentSeriesStream)
    harness.deliver(
        cases_raw=make_raw_rows((0, 1, 10), (1, 1, 24)) + make_other_series_rows(24, 38)
    )
    assert harness.catch_up() == []
    harness.deliver(cases_raw=make_other_series_rows(39))
    assert harness.crash_and_catch_up() == [("A", "x", day(10), day(24), 2)]


def test_inactivity_detection_is_unchanged_with_one_delivery_per_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, SilentSeriesStream)
    for load_days in ([1, 1], [15], [], [30, 31], [60]):
        harness.deliver(
            cases_raw=make_raw_rows(*((0, 1, load_day) for load_day in load_days))
        )
    assert harness.catch_up(batch_size=1) == [
        ("A", "x", day(1), day(15), 3),
        ("A", "x", day(30), day(31), 2),
    ]
    state = harness.new_job().state
    assert state.marker() == 4 and collect_sorted(state.read()) == [
        ("A", "x", day(60), day(60), 1)
    ]
