"""Read input tables, each stored as a ``<name>.parquet`` file or directory in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.schemas import INPUT_TABLES
from martwright.sources.layouts import read_with_schema


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table's raw values with its declared schema. All columns are required."""
    return read_with_schema(spark, [table_path(data_dir, name)], INPUT_TABLES[name])
