"""End-to-end CLI tests, from fetching a mirrored feed to printing the report."""

import pyarrow.parquet as pq
import pytest

from epitally.cli import main
from epitally.domain import TRACKED_COUNTRIES
from epitally.jobs import JOBS
from epitally.sources.inputs import SCHEMAS
from tests.support import (
    make_arrow_table,
    day,
    make_feed_body,
    load_time,
    collect_sorted,
)

pytestmark = pytest.mark.usefixtures("shared_session")


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("epitally.cli.build_session", lambda: spark)


def test_daily_report_and_sql_commands(tmp_path, capsys):
    work_dir_args = ["--work-dir", str(tmp_path / "work")]
    daily_args = [
        "daily",
        *work_dir_args,
        "--attempts",
        "1",
        "--url",
        tmp_path.as_uri() + "/{metric}.json",
    ]

    def write_feed(metric, totals):
        feed = {(country, "All"): totals for country in TRACKED_COUNTRIES}
        (tmp_path / f"{metric}.json").write_text(make_feed_body(feed))

    write_feed("confirmed", {"2020-02-29": 100, "2020-03-01": 4421})
    with pytest.raises(SystemExit, match="1 pages could not be fetched"):
        main(daily_args)
    write_feed("deaths", {})
    with pytest.raises(SystemExit, match="deaths feed .* lacks Greece"):
        main(daily_args)
    write_feed("deaths", {"2020-02-29": 1, "2020-03-01": 3})
    main([*daily_args, "--refetch"])

    main(["report", *work_dir_args, "Norway", "2020", "mar"])
    assert "|Norway |2020-03|4321 " in capsys.readouterr().out
    main(["sql", *work_dir_args, "SELECT count(*) AS loaded FROM daily"])
    assert "|    14|" in capsys.readouterr().out


def test_import_command_loads_csv_batch(tmp_path, capsys):
    (tmp_path / "batch.csv").write_text('2020-03-01,4321,Italy,"Rome, City of"\n')
    main(["import", str(tmp_path / "batch.csv"), "--work-dir", str(tmp_path / "work")])
    assert "Rome, City of" in capsys.readouterr().out


def test_jobs_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    job_listing = capsys.readouterr().out
    assert all(f"  {name}: " in job_listing for name in JOBS)
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "report_range_totals",
            "--data-dir",
            awkward_dir,
            "--output",
            output_dir,
        ]
    )
    expected = JOBS["report_range_totals"](spark, awkward_dir)
    assert collect_sorted(spark.read.parquet(output_dir)) == collect_sorted(expected)


def test_stream_command_processes_pending_deliveries(tmp_path, capsys):
    table_dir = tmp_path / "first" / "cases_raw"
    table_dir.mkdir(parents=True)
    rows = [(str(day(0)), 4321, "A", "x", load_time(day(1)))]
    pq.write_table(
        make_arrow_table(rows, SCHEMAS["cases_raw"]), table_dir / "rows.parquet"
    )
    (table_dir.parent / "MANIFEST").write_text("cases_raw\n")
    main(
        [
            "stream",
            "latest-totals",
            "--inbox",
            str(tmp_path),
            "--work-dir",
            str(tmp_path / "w"),
        ]
    )
    assert "4321" in capsys.readouterr().out
