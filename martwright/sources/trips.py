"""Read monthly trip files as one table, handling schema drift in columns, order and types."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martwright.functions.cleaning import nan_to_null
from martwright.functions.dates import parse_timestamp
from martwright.operators.numbering import BLOCK, POSITION
from martwright.schemas import TRIP_HISTORY
from martwright.sources.layouts import group_files_by_schema, require_columns

# Columns that exist in only some versions of the file schema.
OPTIONAL_COLUMNS = ("tip_amount", "store_and_fwd_flag")


def read_trip_files(
    spark: SparkSession,
    paths: Sequence[str],
    optional_columns: Collection[str] = OPTIONAL_COLUMNS,
    with_positions: bool = False,
) -> DataFrame:
    """Read all files under ``paths`` into the ``TRIP_HISTORY`` schema, one scan per file schema.

    Column names are matched case-insensitively. NaN and values that cannot be cast to the declared
    type become null; no rows are dropped. The read fails if a file is unreadable or lacks a column
    not in ``optional_columns``. ``with_positions`` adds each row's file path and row index, which
    ``number_by_position`` can use to number the trips without a shuffle.
    """
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    position_columns = [
        col("_metadata.file_path").alias(BLOCK),
        col("_metadata.row_index").alias(POSITION),
    ]
    dfs = []
    for file_schema, files in group_files_by_schema(spark, paths):
        columns = _conform_columns(file_schema, optional_columns, files[0])
        df = reader.schema(file_schema).parquet(*files)
        dfs.append(df.select(columns + position_columns if with_positions else columns))
    return reduce(DataFrame.unionByName, dfs)


def _conform_columns(
    file_schema: StructType, optional_columns: Collection[str], file_path: str
) -> list[Column]:
    require_columns(file_schema, TRIP_HISTORY, optional_columns, file_path)
    source_fields = {field.name.lower(): field for field in file_schema}
    return [
        _cast_to_declared_type(source_fields.get(field.name), field.dataType).alias(
            field.name
        )
        for field in TRIP_HISTORY
    ]


def _cast_to_declared_type(
    source_field: StructField | None, declared_type: DataType
) -> Column:
    if source_field is None:
        return lit(None).cast(declared_type)
    if (
        isinstance(source_field.dataType, StringType)
        and declared_type == TimestampNTZType()
    ):
        return parse_timestamp(col(source_field.name))
    value = col(source_field.name).try_cast(declared_type)
    if (
        isinstance(source_field.dataType, FractionalType)
        and declared_type == LongType()
    ):
        # The cast alone would clamp 2**63 to the maximum long value, 2**63 - 1.
        return when(col(source_field.name) < 2.0**63, value)
    return nan_to_null(value) if declared_type == DoubleType() else value
