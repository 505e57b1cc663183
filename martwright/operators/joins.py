"""Skew-aware joins between a large fact table and a dimension of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from martwright.session import get_broadcast_threshold, get_shuffle_partitions
from martwright.storage.scratch import materialize

# Fraction of rows sampled to detect skewed keys.
KEY_SAMPLE_FRACTION = 0.01

# Salt buckets are sized so that this many fit in an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= get_broadcast_threshold(df.sparkSession)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str | list[str],
    how: str = "left",
    key_profile: DataFrame | None = None,
) -> DataFrame:
    """Run a left or inner equi-join; duplicate keys in ``dimension`` fan out the matching facts.

    A dimension within the broadcast threshold is broadcast to avoid shuffling the facts. Otherwise
    both sides are shuffled, and each skewed key, including null, is salted across as many tasks as
    it needs.

    Skewed keys are detected on a sample of ``key_profile``, which defaults to the facts. If the
    facts are expensive to compute, pass a plain scan with a similar key distribution, such as their
    raw rows. The profile affects only load balancing, never the result.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    keys = [join_key] if isinstance(join_key, str) else join_key
    if can_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)

    skewed_keys = _find_skewed_keys(facts if key_profile is None else key_profile, keys)
    # Salting by source partition id also spreads identical rows and is stable across task retries.
    salted_df = _with_salt_bucket_counts(facts, skewed_keys, keys).withColumn(
        "_salt", pmod(spark_partition_id(), "_pieces")
    )
    replicated_df = _with_salt_bucket_counts(dimension, skewed_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), col("_pieces") - 1))
    )
    joined_df = salted_df.drop("_pieces").join(
        replicated_df.drop("_pieces"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")


def _find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that need more than one salt bucket, with their bucket counts.

    Their row shares sum to at most 1, so there are fewer skewed keys than buckets in the shuffle,
    regardless of table size. The result is materialized so both join sides see the same keys.
    """
    total_buckets = (
        get_shuffle_partitions(df.sparkSession) * _SALT_BUCKETS_PER_PARTITION
    )
    sample = df.select(keys).sample(KEY_SAMPLE_FRACTION, seed=0)
    counts = materialize(
        sample.groupBy(keys).agg(count("*").alias("_rows")), "key-counts"
    )
    row_share = col("_rows") / counts.agg(F.sum("_rows")).scalar()
    num_buckets = ceil(row_share * total_buckets).cast("int")
    bucket_counts = counts.select(
        struct(*keys).alias("_hot_key"), num_buckets.alias("_pieces")
    )
    return materialize(bucket_counts.filter(col("_pieces") > 1), "hot-keys")


def _with_salt_bucket_counts(
    df: DataFrame, skewed_keys: DataFrame, keys: list[str]
) -> DataFrame:
    joined_df = df.join(
        broadcast(skewed_keys), struct(*keys) == col("_hot_key"), "left"
    )
    return joined_df.drop("_hot_key").fillna({"_pieces": 1})
