"""Column-level cleaning functions. Nulls are preserved unless documented otherwise."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when


def as_column(col: Column | str) -> Column:
    """Return a Column from a Column or column name, as Spark's built-in functions accept."""
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """Replace NaN with null, since Spark's ``coalesce`` and ``count`` treat NaN as non-null."""
    return nanvl(col, lit(None))


def finite_or_null(col: Column | str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(col) < float("inf"), as_column(col))


def clamp_min(col: Column | str, min_value: int | float) -> Column:
    """Clamp values to at least ``min_value``. Unlike ``greatest``, this preserves nulls."""
    col = as_column(col)
    return when(col < min_value, min_value).otherwise(col)


def null_below(col: Column | str, min_value: int | float) -> Column:
    """Replace values below ``min_value`` with null."""
    col = as_column(col)
    return when(col >= min_value, col)


def map_codes_to_labels(
    col: Column | str, labels: Mapping[int, str], default: str
) -> Column:
    """Map codes to labels, using ``default`` for unknown and null codes."""
    col = as_column(col)
    cases = [when(col == code, label) for code, label in labels.items()]
    return coalesce(*cases, lit(default))
