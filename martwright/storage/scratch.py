"""Materialize intermediate tables in shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.session import is_local, get_shuffle_partitions
from martwright.storage.files import Location, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}

# The table directories of each active ``temporary_tables`` scope, outermost first.
_active_scopes: ContextVar[tuple[list[OwnedFolder], ...]] = ContextVar(
    "open_blocks", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return context.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Return a unique path in shared storage that is deleted when the application exits."""
    shared_folder = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        folder = OwnedFolder(Location(spark, shared_folder), "martwright")
        folder.remove_when_spark_exits()
        _application_folders[key] = folder.path
    return OwnedFolder(Location(spark, _application_folders[key]), label)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that this thread materialized inside the block."""
    folders: list[OwnedFolder] = []
    token = _active_scopes.set((*_active_scopes.get(), folders))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, label: str, outlive_block: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``, but allows column pruning on later reads.
    Set ``outlive_block`` for a result that must outlive the current ``temporary_tables`` block.
    """
    spark = df.sparkSession
    path = _allocate_table_path(spark, label, outlive_block)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, label: str, join_key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``join_key``, so a join on it shuffles only the other side.

    A task writes one file per bucket that it has rows for, so it should hold few distinct keys.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid4().hex}"
    writer = df.write.bucketBy(get_shuffle_partitions(spark), join_key)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=_allocate_table_path(spark, label),
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    # The DataFrame has resolved its files and bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _allocate_table_path(
    spark: SparkSession, label: str, outlive_block: bool = False
) -> str:
    folder = allocate_scratch_folder(spark, label)
    scopes = _active_scopes.get()[:-1] if outlive_block else _active_scopes.get()
    if scopes:
        scopes[-1].append(folder)
    return folder.path
