"""Helpers for materializing intermediate tables and joining on skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_cleanup(
    df: DataFrame, label: str, outlive_block: bool = False
) -> DataFrame:
    """Materialize ``df`` in shared storage and delete its upstream shuffle files.

    The files are no longer needed, but Spark would keep them until a later garbage collection.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label, outlive_block)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, letting Spark split hot keys across tasks.

    Adaptive query execution (AQE) cannot split a skewed join when one side aggregates on the join
    key. Materializing that side enables the split and tells AQE if it is small enough to broadcast.
    """
    return df.join(materialize_and_cleanup(agg_df, "summary"), join_key, how)
