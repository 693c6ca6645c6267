"""Tests for the report page, using the worked example keyed by country only."""

from datetime import date

import pytest
from epitally.plans.reports.dashboard import (
    DAY_LISTING,
    build_dashboard,
    dashboard_figures,
    build_report_page,
)
from epitally.sources.warehouse import Warehouse
from tests.support import make_df, collect_sorted, write_inputs
from tests.worked_example import DAILY_ROWS

KEYS = ["country"]
START = date(2020, 1, 23)
END = date(2020, 2, 1)
LAST = date(2020, 2, 2)


@pytest.fixture
def stored(spark):
    schema = (
        "obs_date date, country string, number_of_covid_cases_daily bigint, "
        "number_of_covid_deaths_daily bigint"
    )
    return make_df(spark, reversed(DAILY_ROWS), schema)


def test_report_page_builds_all_sections(stored):
    page = build_report_page(stored, "Greece", 2020, "jan", START, END, KEYS)
    assert collect_sorted(page.latest_day) == [("Greece", LAST, 6, 1)]
    assert collect_sorted(page.month) == [("Greece", "2020-01", 10, 1)]
    assert collect_sorted(page.range_totals) == [("Greece", 8, 1)]
    assert [tuple(row)[1:] for row in page.listing.collect()] == [
        (0, START, 2, 0),
        (1, date(2020, 1, 31), 7, 1),
        (2, END, -1, 0),
    ]


def test_sections_are_empty_when_filters_match_no_rows(stored):
    page = build_report_page(stored, "Italy", 2020, "Mar", END, START, KEYS)
    assert (
        page.month.isEmpty() and page.range_totals.isEmpty() and page.listing.isEmpty()
    )


def test_range_totals_are_null_when_country_has_no_rows_in_range(stored):
    dashboard = build_dashboard(
        stored, ["Italy"], date(2021, 1, 1), date(2021, 2, 1), keys=KEYS
    )
    assert collect_sorted(dashboard.figures) == [
        ("Italy", "2020-01", LAST, 25, 4, 20, 3, None, None),
        ("Italy", "2020-02", LAST, 25, 4, 40, 5, None, None),
    ]


def test_dashboard_job_writes_day_listing(spark, tmp_path):
    rows = [(str(day), country, "All", *counts) for day, country, *counts in DAILY_ROWS]
    data_dir = write_inputs(tmp_path / "in", daily_counts=rows)
    dashboard_figures(spark, data_dir, str(tmp_path), ["Italy"], END, LAST)
    listing_df = Warehouse(spark, str(tmp_path)).snapshot(DAY_LISTING).read()
    assert collect_sorted(listing_df) == [
        ("Italy", 0, END, 15, 1),
        ("Italy", 1, LAST, 25, 4),
    ]
