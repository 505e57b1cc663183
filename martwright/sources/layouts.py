"""Group Parquet files by schema and validate that they have the required columns.

A single Spark scan cannot read a column that is a double in one file and an integer in another,
and it silently fills missing columns with nulls. Each file's footer is therefore inspected first,
using the session's file system and credentials. This does not trigger a Spark job.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.storage.files import Location

_MAX_CONCURRENT_FOOTER_READS = 64

_PARQUET_READER = "org.apache.parquet.hadoop.ParquetFileReader"
_METADATA_FILTERS = "org.apache.parquet.format.converter.ParquetMetadataConverter"
_SCHEMA_CONVERTER = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
)

SchemaGroups = list[tuple[StructType, list[str]]]


class MissingColumnError(ValueError):
    """Raised when a file is missing a required column."""


def group_files_by_schema(spark: SparkSession, paths: Sequence[str]) -> SchemaGroups:
    """Group the Parquet files under ``paths`` into ``(schema, files)`` pairs."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    schema_groups = _group_scan_files_by_schema(listing)
    if not schema_groups:
        raise FileNotFoundError(f"no files under {', '.join(paths)}")
    return [
        (schema, list(map(_escape_glob_path, files))) for schema, files in schema_groups
    ]


def read_with_schema(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read Parquet files with ``schema``. Only ``optional_columns`` may be missing from a file."""
    df = spark.read.schema(schema).parquet(*paths)
    for file_schema, files in _group_scan_files_by_schema(df):
        require_columns(file_schema, schema, optional_columns, files[0])
    return df


def require_columns(
    file_schema: StructType,
    expected_schema: StructType,
    optional_columns: Collection[str],
    file: str,
) -> None:
    """Raise an error listing any required columns missing from ``file`` (case-insensitive)."""
    present_or_optional = {
        *optional_columns,
        *(name.lower() for name in file_schema.names),
    }
    if missing := [
        name for name in expected_schema.names if name not in present_or_optional
    ]:
        raise MissingColumnError(
            f"{file} lacks the required column {', '.join(missing)}"
        )


def _group_scan_files_by_schema(df: DataFrame) -> SchemaGroups:
    spark = df.sparkSession
    files = sorted(map(unquote, df.inputFiles()))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    read_footer = getattr(spark._jvm, _PARQUET_READER).readFooter
    metadata_filter = getattr(spark._jvm, _METADATA_FILTERS).SKIP_ROW_GROUPS
    converter = getattr(spark._jvm, _SCHEMA_CONVERTER)(spark._jconf)

    def read_schema_json(file: str) -> str:
        try:
            footer = read_footer(
                hadoop_conf, Location(spark, file).hadoop_path(), metadata_filter
            )
        except Py4JJavaError as error:
            raise OSError(f"{file} has no readable Parquet footer") from error
        return converter.convert(footer.getFileMetaData().getSchema()).json()

    files_by_schema: dict[str, list[str]] = {}
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        for file, schema in zip(files, pool.map(read_schema_json, files)):
            files_by_schema.setdefault(schema, []).append(file)
    return [
        (StructType.fromJson(json.loads(schema)), paths)
        for schema, paths in files_by_schema.items()
    ]


def _escape_glob_path(file: str) -> str:
    """Escape glob metacharacters so that Spark treats the file path as a literal."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", file)
