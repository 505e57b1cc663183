"""Deterministic sums, means and percent changes that do not depend on partitioning.

Floating-point sums depend on row order, which Spark does not guarantee. Amounts are therefore
quantized to six decimal places, summed exactly, and rounded once, half away from zero. Nulls, NaN
and infinities are ignored, and a group with no finite values returns null.

Spark's decimal type allocates an object per row. Each value is instead split into three integers
(multiples of 2**30, remaining units and millionths), which are several times faster to sum, and
only the totals are converted to decimals. A total beyond about 1e27 raises an error. Arguments
are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

MONEY_SCALE = 2
DISTANCE_SCALE = 3

# Denominator used for percent change when the baseline is zero or negative.
MIN_DENOMINATOR = 1e-9

# A power of two, so splitting a double by it is lossless.
_SPLIT_BASE = 2**30


def to_decimal(expr: str) -> Column:
    """Convert a double to a decimal with six decimal places."""
    return F.expr(_decimal_from_parts_sql(*_integer_parts_sql(expr)))


def exact_sum(expr: str) -> Column:
    """Aggregate to a decimal sum that can be re-aggregated without rounding error."""
    return F.expr(_total(expr))


def value_count(expr: str) -> Column:
    """Count the finite values in a group, i.e. those included in ``exact_sum``."""
    return F.expr(_count_finite_sql(expr))


def round_to_double(total: str, scale: int = MONEY_SCALE) -> Column:
    """Round a decimal total to ``scale`` decimal places and cast it to double."""
    return F.expr(f"double(round({total}, {scale}))")


def rounded_quotient(total: str, count: str, scale: int = MONEY_SCALE) -> Column:
    """Divide a decimal total by a count and return a double rounded to ``scale`` decimal places.

    Decimal division rounds implicitly, and rounding twice can change the last digit. Truncating to
    one extra decimal place instead preserves the digit that determines the rounding.
    """
    factor = 10 ** (scale + 1)
    scaled = f"({total}) * {factor}"
    return F.expr(
        f"double(round(({scaled} - {scaled} % ({count})) / ({count}), -1) / {factor})"
    )


def rounded_sum(expr: str, scale: int = MONEY_SCALE) -> Column:
    """Aggregate to a sum rounded to ``scale`` decimal places."""
    return round_to_double(_total(expr), scale)


def rounded_mean(expr: str, scale: int = MONEY_SCALE) -> Column:
    """Aggregate to a mean rounded to ``scale`` decimal places."""
    return rounded_quotient(_total(expr), _count_finite_sql(expr), scale)


def unrounded_mean(expr: str) -> Column:
    """Aggregate to a mean at full double precision."""
    return ratio(_total(expr), _count_finite_sql(expr))


def sum_or_zero(count: str) -> Column:
    """Sum the counts in a group, returning 0 instead of null when there are none."""
    return F.expr(f"coalesce(sum({count}), 0)")


def ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def percent_change(baseline: str, current: str) -> Column:
    """Return the percent change from ``baseline``. A non-positive baseline yields a huge value."""
    return F.expr(
        f"(({current}) - ({baseline})) / greatest({baseline}, {MIN_DENOMINATOR}) * 100"
    )


def first_to_last_change(expr: str, period: str) -> Column:
    """Aggregate to the percent change from the earliest period to the latest.

    Expects one row per period. Returns 0 if there are fewer than two periods.
    """
    change = percent_change(f"min_by({expr}, {period})", f"max_by({expr}, {period})")
    return when(F.count("*") < 2, 0.0).otherwise(change)


def _high_part_sql(expr: str) -> str:
    return f"bigint(if(abs({expr}) < double('infinity'), {expr}, null) * {1 / _SPLIT_BASE}D)"


def _integer_parts_sql(expr: str) -> tuple[str, str, str]:
    remainder = f"(({expr}) - {_high_part_sql(expr)} * {_SPLIT_BASE}D)"
    low = f"bigint({remainder})"
    return (
        _high_part_sql(expr),
        low,
        f"bigint({remainder} * 1e6 - {low} * 1e6 + signum({expr}) / 2)",
    )


def _decimal_from_parts_sql(high: str, low: str, millionths: str) -> str:
    return f"cast({high} * {_SPLIT_BASE}BD + {low} + {millionths} * 0.000001 as decimal(34, 6))"


def _total(expr: str) -> str:
    return _decimal_from_parts_sql(
        *(f"sum({part})" for part in _integer_parts_sql(expr))
    )


def _count_finite_sql(expr: str) -> str:
    return f"count({_high_part_sql(expr)})"
