"""Terminology and constants shared by all jobs.

A *series* is one area of one country. A *total* is a series' cumulative count on one day
(``obs_date``). A *daily count* is the change in the total since the series' previous report.
A *cursor* is a table's high-water mark: the last date loaded.
"""

from dataclasses import dataclass
from datetime import date

SERIES_KEYS = ("country", "area")

# The countries whose national series the scheduled job loads and the dashboard shows, the
# continent whose feed contains them, and the feed's area name for a national series.
TRACKED_COUNTRIES = (
    "Greece",
    "Italy",
    "Norway",
    "Romania",
    "Austria",
    "Portugal",
    "Poland",
)
TRACKED_CONTINENT = "Europe"
NATIONAL_AREA = "All"

# The cursor value before the first load, and the name of the clean table's cursor.
INITIAL_CURSOR = date(2020, 1, 1)
DAILY_CURSOR = "last_date_cases_deaths"

# The dashboard's selectable years and default date range.
REPORT_YEARS = (2020, 2021, 2022)
DEFAULT_START = date(2020, 1, 1)
DEFAULT_END = date(2022, 1, 1)


@dataclass(frozen=True)
class Measure:
    """A count measure with its feed metric, raw table column and cursor name."""

    name: str
    metric: str
    total_column: str
    cursor_name: str


CASES = Measure("cases", "confirmed", "number_of_cases", "last_date_covid_cases")
DEATHS = Measure("deaths", "deaths", "number_of_deaths", "last_date_covid_deaths")
MEASURES = (CASES, DEATHS)

# Internal column names for DataFrames that contain both measures.
COUNT_COLUMNS = (CASES.name, DEATHS.name)
