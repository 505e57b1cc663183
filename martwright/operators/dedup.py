"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return the library's standard tie-breaking sort order: ascending, nulls last."""
    return [asc_nulls_last(name) for name in columns]


def keep_first_per_key(
    df: DataFrame, key: str | list[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row for each key, sorted by ``order_by``.

    Spark optimizes the ``row_number() = 1`` filter into a window group limit before and after the
    shuffle, so even a heavily skewed key shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )
