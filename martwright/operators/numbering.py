"""Gap-free row numbers and running totals without a single-partition window.

Rows are grouped into blocks, either by source file or by sorted range partition. A row's number
is its position within its block plus the row count of all earlier blocks, so only one summary row
per block is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from martwright.session import get_broadcast_threshold, get_shuffle_partitions
from martwright.storage.scratch import materialize

BLOCK = "_block"
POSITION = "_position"

_MAX_IDS_PER_TASK = 10_000_000


class NumberedRows(NamedTuple):
    """A DataFrame whose first column holds ``total`` consecutive row numbers."""

    rows: DataFrame
    total: int

    @property
    def id_column(self) -> str:
        return self.rows.columns[0]


def generate_id_range(spark: SparkSession, total: int) -> DataFrame:
    """Generate an ``id`` column from 1 to ``total``, scaling the partition count with its size."""
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total / _MAX_IDS_PER_TASK)
    )
    return spark.range(1, total + 1, numPartitions=num_tasks)


def number_by_position(df: DataFrame, id_col: str, start: int = 1) -> NumberedRows:
    """Assign row numbers from each row's ``BLOCK`` and consecutive ``POSITION`` within it.

    The rows are not shuffled. ``id_col`` replaces those two columns.
    """
    offset_df, totals = _with_block_offsets(df, {"_rows": count("*")})
    data_cols = [column for column in df.columns if column not in (BLOCK, POSITION)]
    return NumberedRows(
        offset_df.select(_global_row_number(start).alias(id_col), *data_cols),
        totals["_rows"],
    )


def number_rows(df: DataFrame, order_by: Sequence[Column], id_col: str) -> DataFrame:
    """Add a 1-based row number in the given order as the first column."""
    return number_by_position(_sort_into_blocks(df, order_by), id_col).rows


def renumber_without_gaps(df: DataFrame, id_col: str, max_id: int) -> NumberedRows:
    """Renumber distinct ids between 1 and ``max_id`` consecutively from 1, preserving order.

    The known id range gives even blocks, so unlike ``number_rows`` this scans the input only once.
    """
    span = math.ceil(max_id / get_shuffle_partitions(df.sparkSession))
    blocks = _repartition_by_block(
        df.withColumn(BLOCK, expr(f"int(({id_col} - 1) div {span})"))
    )
    position = row_number().over(Window.partitionBy(BLOCK).orderBy(id_col))
    positioned_df = materialize(
        blocks.withColumn(POSITION, position).drop(id_col), "renumbered"
    )
    return number_by_position(positioned_df, id_col)


def running_total(
    df: DataFrame, order_by: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add ``row_number``, ``running_total`` and ``grand_total`` over the given order.

    ``amount_col`` must hold non-null integers or decimals. The total includes the current row.
    """
    offset_df, totals = _with_block_offsets(
        _sort_into_blocks(df, order_by),
        {"_rows": count("*"), "_amount": F.sum(amount_col)},
    )
    running_window = (
        Window.partitionBy(BLOCK)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _repartition_by_block(offset_df).select(
        *df.columns,
        _global_row_number(1).alias("row_number"),
        (col("_amount_before") + F.sum(amount_col).over(running_window)).alias(
            "running_total"
        ),
        lit(totals["_amount"]).alias("grand_total"),
    )


def _sort_into_blocks(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort into even range partitions and materialize them, as boundaries vary between runs."""
    # Including the source partition id lets a large group of tied rows span multiple blocks.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )
    position_cols = {
        BLOCK: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols), "sorted")


def _repartition_by_block(df: DataFrame) -> DataFrame:
    """Repartition by block id for per-block windows; hashing would distribute blocks unevenly."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), BLOCK)


def _with_block_offsets(
    df: DataFrame, sum_exprs: dict[str, Column]
) -> tuple[DataFrame, dict[str, int | Decimal]]:
    """Add each sum over earlier blocks as ``<name>_before``, and also return the grand totals."""
    measures = [measure.alias(name) for name, measure in sum_exprs.items()]
    block_stats = df.groupBy(BLOCK).agg(
        F.min(POSITION).alias("_block_start"), *measures
    )
    summaries = block_stats.toArrow().sort_by(BLOCK)
    totals = {}
    for name in sum_exprs:
        *prefix_sums, totals[name] = accumulate(summaries[name].to_pylist(), initial=0)
        offset_array = pa.array(prefix_sums, summaries[name].type)
        summaries = summaries.drop_columns(name).append_column(
            f"{name}_before", offset_array
        )
    offsets = df.sparkSession.createDataFrame(summaries)
    if summaries.nbytes <= get_broadcast_threshold(df.sparkSession):
        offsets = broadcast(offsets)
    return df.join(offsets, BLOCK), totals


def _global_row_number(start: int) -> Column:
    return col("_rows_before") + col(POSITION) - col("_block_start") + start
