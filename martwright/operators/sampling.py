"""Uniform samples of an exact size that do not depend on row order or partitioning.

Each row gets a sampling hash, a seeded hash of its row key, and a sample of size n is the n rows
with the smallest hashes (bottom-k sampling). The n-th hash is found from histograms, so the data
is never sorted and the sample never passes through a single task, regardless of size. Sampling
runs on row hashes, and only the selected rows are fetched.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from martwright.operators.joins import join_dimension
from martwright.operators.numbering import (
    NumberedRows,
    renumber_without_gaps,
    generate_id_range,
)
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize

ROW_KEY = "_row_key"
DEFAULT_SEED = 42

_ROW_HASH_COLUMNS = ["_hash_high", "_hash_low"]

_MAX_SAMPLING_HASH = 2**63 - 1
_HISTOGRAM_BITS = 12

# Up to this many copies of a row are numbered by the task that counted them.
_SMALL_COPY_COUNT = 64
# Larger groups of copies are split into chunks of this size and repartitioned across the cluster.
_COPIES_PER_CHUNK = 50_000


def sample_at_most(df: DataFrame, max_rows: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``max_rows`` rows without replacement, or all rows if there are fewer."""
    return nested_samples(df, [max_rows], seed)[max_rows]


def nested_samples(
    df: DataFrame, sizes: Sequence[int], seed: int = DEFAULT_SEED
) -> dict[int, DataFrame]:
    """Return a sample per size from the same sampling hashes; each contains the smaller ones."""
    total = df.count()
    samples = dict.fromkeys(sizes, df)
    sizes_to_sample = [size for size in sizes if size < total]
    if sizes_to_sample:
        is_candidate = _sampling_hash(seed) <= _sampling_hash_upper_bound(
            max(sizes_to_sample), total
        )
        candidate_keys = materialize(row_keys(df).filter(is_candidate), "shortlist")
        for size in sizes_to_sample:
            sample_filter = build_sample_filter(candidate_keys, size, total, seed)
            matched_df, _ = split_rows_by_keys(df, candidate_keys.filter(sample_filter))
            samples[size] = matched_df.filter(sample_filter).drop(ROW_KEY)
    return samples


def sample_numbered(
    table: NumberedRows, max_rows: int, seed: int = DEFAULT_SEED
) -> NumberedRows:
    """Sample at most ``max_rows`` rows from a table numbered from 1, and renumber them from 1.

    Sampling needs only the row numbers, so the table is scanned once and only the sample is
    shuffled.
    """
    if table.total <= max_rows:
        return table
    keyed_df, keys = add_row_keys_by_number(table)
    sample = keyed_df.filter(
        build_sample_filter(keys, max_rows, table.total, seed)
    ).drop(ROW_KEY)
    return renumber_without_gaps(sample, table.id_column, table.total)


def add_row_keys_by_number(table: NumberedRows) -> tuple[DataFrame, DataFrame]:
    """Add ``ROW_KEY`` to rows numbered from 1; also return the keys, generated without a scan."""
    ids = generate_id_range(table.rows.sparkSession, table.total)
    keyed_df = table.rows.withColumn(ROW_KEY, xxhash64(table.id_column))
    return keyed_df, ids.select(xxhash64("id").alias(ROW_KEY))


def row_keys(df: DataFrame) -> DataFrame:
    """Compute the same ``ROW_KEY`` values as ``add_row_keys``, shuffling only 128-bit hashes."""
    hashes = df.withColumns(_row_hash(df.columns)).select(_ROW_HASH_COLUMNS)
    return _number_copies(hashes).select(
        *_ROW_HASH_COLUMNS, xxhash64(*_ROW_HASH_COLUMNS, "_copy").alias(ROW_KEY)
    )


def add_row_keys(df: DataFrame) -> DataFrame:
    """Add ``ROW_KEY``, a hash of the row's values and copy number, to a table without a key."""
    key = xxhash64(*_row_hash(df.columns).values(), "_copy")
    return _number_copies(df).select(*df.columns, key.alias(ROW_KEY))


def split_rows_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows, given a subset of its ``row_keys``.

    Rows match by content hash, so the matched side has all their copies, with ``ROW_KEY`` added.
    """
    lookup_df = keys.select(*_ROW_HASH_COLUMNS, lit(True).alias("_wanted")).distinct()
    hashed_df = df.withColumns(_row_hash(df.columns))
    joined_df = join_dimension(
        hashed_df, materialize(lookup_df, "wanted-rows"), _ROW_HASH_COLUMNS
    )
    unmatched_df = joined_df.filter(isnull("_wanted")).select(df.columns)
    return add_row_keys(joined_df.filter("_wanted").select(df.columns)), unmatched_df


def _row_hash(columns: Sequence[str]) -> dict[str, Column]:
    # xxhash64 skips nulls, so null flags are needed to distinguish (1, null) from (null, 1).
    hash_inputs = [*columns, *map(isnull, columns)]
    return {
        hash_col: xxhash64(lit(hash_col), *hash_inputs)
        for hash_col in _ROW_HASH_COLUMNS
    }


def _number_copies(df: DataFrame) -> DataFrame:
    """Number identical rows from 1 in ``_copy``. Copies are pre-aggregated before the shuffle."""
    columns = df.columns
    copy_count = col("_copies")
    counts = df.groupBy(columns).agg(F.count("*").alias("_copies"))

    small_groups = counts.filter(copy_count <= _SMALL_COPY_COUNT).withColumn(
        "_first", lit(1).cast("long")
    )
    large_groups = (
        counts.filter(copy_count > _SMALL_COPY_COUNT)
        .withColumn(
            "_first", explode(sequence(lit(1), copy_count, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *columns, "_first")
    )
    copy_ids = sequence(
        "_first", least(copy_count, col("_first") + (_COPIES_PER_CHUNK - 1))
    )
    return small_groups.unionByName(large_groups).withColumn("_copy", explode(copy_ids))


def build_sample_filter(df: DataFrame, size: int, total: int, seed: int) -> Column:
    """Build a filter that selects exactly ``size`` of ``total`` rows with distinct ``ROW_KEY``s."""
    if size == 0 or size >= total:
        return lit(size > 0)
    hash_expr = _sampling_hash(seed)
    return hash_expr <= _find_nth_smallest_hash(
        df, hash_expr, size, _sampling_hash_upper_bound(size, total)
    )


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), ROW_KEY), 1)


def _sampling_hash_upper_bound(size: int, total: int) -> int:
    """Estimate an upper bound on the ``size``-th smallest hash, with an eight-sigma margin."""
    if size < 0:
        raise ValueError(f"a sample cannot have {size} rows")
    padded_size = math.ceil(size + 8 * math.sqrt(size) + 40)
    return min(_MAX_SAMPLING_HASH, _MAX_SAMPLING_HASH * padded_size // total)


def _find_nth_smallest_hash(
    df: DataFrame, hash_expr: Column, rank: int, high: int
) -> int:
    """Find the hash at ``rank`` by refining a histogram until it is the maximum of its bin."""
    low = 0
    while low < high:
        shift = max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
        bins = (
            df.select(hash_expr.alias("ticket"))
            .filter(col("ticket").between(low, high))
            .groupBy(shiftright(col("ticket") - low, shift))
            .agg(F.count("*"), F.min("ticket"), F.max("ticket"))
        )
        for _, count, low, high in sorted(bins.collect()):
            if rank == count:
                return high
            if rank < count:
                break
            rank -= count
        else:
            break
    raise RuntimeError(
        "no ticket cuts off a sample of this size; the row keys must be distinct"
    )
