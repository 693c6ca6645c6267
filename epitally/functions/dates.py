"""Strict date parsing and calendar periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts unpadded fields, whitespace and timestamps, so check the format first.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Valid month names in a report request.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def parse_iso_date(text: Column | str) -> Column:
    """Parse column ``text`` as a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def is_iso_date(text: Column | str) -> Column:
    """Check whether ``parse_iso_date`` accepts column ``text``. Never returns null."""
    return parse_iso_date(text).isNotNull()


def year_month(date_col: str) -> Column:
    """Format a date column as ``yyyy-MM``."""
    return F.substring(F.col(date_col).cast("string"), 1, 7)


def month_start(date_col: str) -> Column:
    """Return the first day of the month, a cheaper grouping key than ``year_month``."""
    return F.trunc(date_col, "month")


def week_start(date_col: str) -> Column:
    """Return the Monday of the date's ISO week."""
    return F.trunc(date_col, "week")


def parse_year_month(year_col: str, month_col: str) -> Column:
    """Build ``yyyy-MM`` from a four-digit year and a case-insensitive ``Jan`` to ``Dec``.

    Returns null if either value is invalid.
    """
    month_names = F.lit([name.lower() for name in MONTH_NAMES])
    month_no = F.array_position(month_names, F.lower(month_col))
    is_valid = F.col(year_col).rlike(r"^[0-9]{4}\z") & (month_no > 0)
    return F.when(
        is_valid, F.concat_ws("-", year_col, F.lpad(month_no.cast("string"), 2, "0"))
    )
