"""Hand-computed synthetic two-country feed with a date gap, a zero delta and a correction."""

from datetime import date

from epitally.plans.loading.ingest import FeedScope
from tests.support import make_feed_body, make_response

SCOPE = FeedScope("Europe", ("Greece", "Italy"))
DAYS = ["2020-01-22", "2020-01-23", "2020-01-31", "2020-02-01", "2020-02-02"]
TOTALS = {
    "confirmed": {"Greece": [1, 3, 10, 9, 15], "Italy": [2, 2, 20, 35, 60]},
    "deaths": {"Greece": [0, 0, 1, 1, 2], "Italy": [0, 1, 3, 4, 8]},
}
DAILY_COUNTS = {
    "Greece": [(1, 0), (2, 0), (7, 1), (-1, 0), (6, 1)],
    "Italy": [(2, 0), (0, 1), (18, 2), (15, 1), (25, 4)],
}
DAILY_ROWS = sorted(
    (date.fromisoformat(date_str), country, *counts)
    for country, daily_counts in DAILY_COUNTS.items()
    for date_str, counts in zip(DAYS, daily_counts, strict=True)
)
RUN_1 = date(2020, 2, 1)
RUN_2 = date(2020, 2, 3)
RUN_3 = date(2020, 2, 4)


def get_totals_before(
    run_date: date,
) -> dict[str, dict[tuple[str, str], dict[str, int]]]:
    """Return cumulative totals for dates before the run date, keyed by metric and series."""
    return {
        metric: {
            (country, "All"): {
                date_str: total
                for date_str, total in zip(DAYS, totals, strict=True)
                if date_str < str(run_date)
            }
            for country, totals in totals_by_country.items()
        }
        for metric, totals_by_country in TOTALS.items()
    }


def make_run_responses(run_date: date, totals_by_metric=None) -> list[tuple]:
    """Build the feed responses for one run, defaulting to the unmodified historical totals."""
    totals_by_metric = totals_by_metric or get_totals_before(run_date)
    return [
        make_response(run_date, metric, make_feed_body(series))
        for metric, series in totals_by_metric.items()
    ]
