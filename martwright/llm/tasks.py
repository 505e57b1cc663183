"""Helpers for running Python in Spark tasks, passing rows as size-bounded Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

Rows = Iterable[tuple]

_ROW_CONVERSION_BATCH_SIZE = 256
_OUTPUT_BATCH_BYTES = 2**20


def chunk_by_size(items: Iterable, size_func: Callable, limit: int) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each once its total size reaches ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_func(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def row_bytes(row: tuple) -> int:
    """Estimate a row's memory usage in bytes from the shallow sizes of its values."""
    return sum(map(sys.getsizeof, row))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting one small slice at a time to limit memory usage."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_CONVERSION_BATCH_SIZE):
            batch_slice = batch.slice(start, _ROW_CONVERSION_BATCH_SIZE)
            yield from zip(*(column.to_pylist() for column in batch_slice.columns))


def rows_to_batches(rows: Rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert row tuples to small Arrow record batches."""
    for chunk in chunk_by_size(rows, row_bytes, _OUTPUT_BATCH_BYTES):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        yield pa.record_batch(columns, schema=schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def map_partitions(
    df: DataFrame, func: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: rows_to_batches(func(batches_to_rows(batches)), arrow_schema),
        schema,
    )


def map_groups(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Group by the first column and stream each group's rows through ``func``.

    Groups share Arrow batches, which keeps overhead low even with millions of small groups.
    """

    def apply_per_group(rows: Rows) -> Rows:
        for _, group in groupby(rows, key=lambda row: row[0]):
            yield from func(group)

    key_col = df.columns[0]
    return map_partitions(
        df.repartition(key_col).sortWithinPartitions(key_col), apply_per_group, schema
    )


def map_values(columns: Sequence[Column], func: Callable, return_type: str) -> Column:
    """Apply ``func`` row by row to the values of ``columns`` using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        return pa.array([func(*row) for row in batches_to_rows([batch])], arrow_type)

    return arrow_udf(apply_to_batch, return_type)(*columns)
