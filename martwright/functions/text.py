"""Number formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_number, lit, replace, when

from martwright.functions.cleaning import as_column


def format_count(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. ``1234567`` as ``1,234,567``."""
    return format_number(count, 0)


def format_percent(percent: Column | str) -> Column:
    """Format a percentage to one decimal place (half-even), e.g. ``1234.25`` as ``1234.2%``."""
    percent = as_column(percent)
    # format_number pads very large numbers with zeros; casting to long preserves every digit.
    large_integer = when(F.abs(percent) >= 2**53, percent.try_cast("long"))
    formatted = coalesce(
        concat(large_integer.cast("string"), lit(".0")),
        replace(format_number(percent, 1), lit(",")),
    )
    return concat(formatted, lit("%"))
