"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, shiftright, struct, when

from martwright.operators.dedup import ascending_nulls_last
from martwright.operators.joins import join_dimension
from martwright.operators.numbering import running_total


def exact_medians(
    histogram: DataFrame, keys: list[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` from a histogram of value counts, ignoring null values.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This
    instead locates each group's midpoint in a distributed running count ordered by key and value.
    """
    non_null_df = histogram.filter(isnotnull(value_col)).select(
        struct(*keys).alias("key"), value_col, count_col
    )
    cumulative_df = running_total(
        non_null_df, ascending_nulls_last(["key", value_col]), count_col
    )
    end = col("running_total")
    start = end - col(count_col) + 1
    midpoints = cumulative_df.groupBy("key").agg(
        (F.min(start) + F.max(end)).alias("twice_middle")
    )

    def get_value_at(position: Column) -> Column:
        return F.max(when(position.between(start, end), col(value_col)))

    lower = get_value_at(shiftright("twice_middle", 1))
    upper = get_value_at(shiftright(col("twice_middle") + 1, 1))
    grouped = join_dimension(cumulative_df, midpoints, "key").groupBy("key")
    return grouped.agg((lower / 2 + upper / 2).alias("median")).select(
        "key.*", "median"
    )
