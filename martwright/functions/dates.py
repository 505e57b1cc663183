"""Date and ``timestamp_ntz`` functions. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    make_dt_interval,
    month,
    trunc,
    weekday,
    when,
    year,
)

from martwright.functions.cleaning import as_column

# Spark's casts also accept partial and padded strings, so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def parse_date(text: Column) -> Column:
    """Read exactly ``yyyy-MM-dd``; other text and impossible days give null."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``; return null for other formats and invalid times."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def calendar_date(col: Column | str) -> Column:
    """Cast to a date, dropping the time of day."""
    return as_column(col).cast("date")


def month_start(col: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(calendar_date(col), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``; negative if ``end`` is an earlier month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def iso_weekday(col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(calendar_date(col)) + 1


def hour_of_day(col: Column | str) -> Column:
    """Return the hour from 0 to 23; date values return 0."""
    return hour(as_column(col).cast("timestamp_ntz")).cast("long")


def hour_start(col: Column | str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift times in a DST gap."""
    midnight = calendar_date(col).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(col))
