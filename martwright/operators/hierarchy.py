"""Hierarchical rollups from leaf nodes to their ancestors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, grouping_id, try_divide, when

from martwright.functions.measures import to_decimal, exact_sum


def compute_hierarchy_totals(
    leaves: DataFrame, path_cols: Sequence[str], size_col: str, mean_col: str
) -> DataFrame:
    """Return one row per node of the hierarchy defined by ``path_cols``, without a grand total.

    ``size_col`` is summed over each node's leaves. ``mean_col`` is their size-weighted mean, or
    null if the sizes sum to zero. ``depth`` distinguishes an inner node from a leaf with a null
    label.
    """
    levels = [list(path_cols[:depth]) for depth in range(1, len(path_cols) + 1)]
    rolled_up_levels = bit_count(grouping_id())
    total = exact_sum(size_col).cast("double")
    weighted_mean = try_divide(
        F.sum(to_decimal(size_col) * to_decimal(mean_col)).cast("double"), total
    )
    nodes = leaves.groupingSets(levels, *path_cols).agg(
        (len(path_cols) - rolled_up_levels).alias("depth"),
        total.alias(size_col),
        when(rolled_up_levels == 0, F.max(mean_col))
        .otherwise(weighted_mean)
        .alias(mean_col),
    )
    return nodes.select("depth", *path_cols, size_col, mean_col)
