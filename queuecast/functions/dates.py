"""Date parsing and calendar features, all independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year format used by upstream feeds, with optional zero padding. Year 0000 is invalid.
DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
CALENDAR_PARTS = {
    "quarter": F.quarter,
    "month": F.month,
    "year": F.year,
    "weekofyear": F.weekofyear,
}
SATURDAY = 6


def parse_date(text: Column) -> Column:
    """Parse a day-month-year string like `3-4-2020` or `03-04-2020`. Other formats and invalid dates return null.

    The parts are rearranged into ISO order and cast, because `to_date` with a pattern converts via a
    time-zone-aware timestamp.
    """
    day = F.substring_index(text, "-", 1)
    month = F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    year = F.substring_index(text, "-", -1)
    return F.when(
        text.rlike(DAY_MONTH_YEAR_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def date_literal(day: datetime.date) -> Column:
    """Return a literal date column, valid for every year from 1 to 9999."""
    return F.lit(day.isoformat()).cast("date")


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def week_start(date: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return F.date_sub(date, F.weekday(date))


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Extract the quarter, month, calendar year and ISO week. For example, 2021-01-01 has year 2021 and week 53."""
    return {name: extract(date) for name, extract in CALENDAR_PARTS.items()}


def weekend_flag(weekday: Column) -> Column:
    """Return 1 if the ISO weekday is Saturday or later, otherwise 0 (including for null)."""
    return F.when(weekday >= SATURDAY, 1).otherwise(0)
