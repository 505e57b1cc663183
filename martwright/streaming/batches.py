"""Shared streaming utilities: the file source, stateful deduplication and exactly-once commits.

No stream sets a watermark. Rows arrive months late and clock errors give trips future timestamps,
so any watermark would drop valid rows or miss late duplicates. State is therefore retained
indefinitely, on disk in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from martwright.operators.joins import can_broadcast, join_dimension
from martwright.schemas import OPTIONAL_ORDER_COLUMNS
from martwright.session import is_local
from martwright.storage.scratch import materialize, temporary_tables
from martwright.storage.warehouse import Transaction, Warehouse

CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Applied to each stream unless already set in the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    CHANGELOG_SETTING: "true",
    # The key count is only used for a metric, and tracking it costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # By default each partition's state store preallocates megabytes of disk, regardless of size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Readers must finish within this many batches, after which their snapshot's files may be deleted.
RETAINED_VERSIONS = 5

# Sentinel values, by data type, that the scan returns for a column missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854770021L",
    "double": "-1.7976931348620021E308D",
    "string": "'column absent from file 5f0c9d1e'",
    "date": "DATE '9997-03-21'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9997-03-21 01:02:03.000021'",
}


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int = 10_000,
    optional_columns: Collection[str] = OPTIONAL_ORDER_COLUMNS,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``landing_dir``.

    If a file lacks a column that the query uses and that is not in ``optional_columns``, the stream
    fails before the batch is committed.
    """
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        # By default Spark skips files modified more than a week before the newest one.
        "maxFileAge": "36500d",
    }
    fields, columns = zip(
        *(
            _build_column_guard(field, field.name not in optional_columns)
            for field in schema
        )
    )
    stream_df = (
        spark.readStream.schema(StructType(list(fields)))
        .options(**options)
        .parquet(landing_dir)
    )
    return stream_df.select(*columns)


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the batch start timestamp, which Spark logs and reuses on replay."""
    return stream_df.withColumn("_batch_time", current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate over ``with_batch_time`` rows: true if the group is new in this batch."""
    return F.min("_batch_time") == F.max("_batch_time")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate of a row to the one task that holds its state.
    Partial aggregation collapses any number of duplicates before the shuffle.
    """
    grouped_df = (
        with_batch_time(stream_df)
        .groupBy(stream_df.columns)
        .agg(is_new_group().alias("_is_new"))
    )
    return grouped_df.filter("_is_new").select(stream_df.columns)


def start_updates(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    update_fn: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume ``stream_name``, applying each batch to the warehouse exactly once.

    With a trigger ``interval`` such as ``"5 minutes"``, the stream runs until stopped. Without one,
    it processes the available data and terminates. After each batch, its scratch tables are deleted
    and this run's table versions older than the last ``RETAINED_VERSIONS`` are expired.
    """
    progress_key = f"last_batch_of_{stream_name}"
    checkpoint = warehouse.root / "_checkpoints" / stream_name
    if progress_key in warehouse.snapshot().notes and not checkpoint.exists():
        raise RuntimeError(
            f"{stream_name} cannot be continued without its checkpoint {checkpoint.path}"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = warehouse.snapshot().notes.get(progress_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint of {stream_name} is older than the warehouse's tables"
            )
        if batch_id == last_committed_id:
            # The last run stopped between the warehouse commit and Spark's. The rows are already
            # stored, but Spark must still compute the batch to update its state.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_tables(), warehouse.change() as txn:
            update_fn(txn, batch)
            txn.notes[progress_key] = batch_id
        warehouse.expire(RETAINED_VERSIONS)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with _apply_state_settings(stream_df.sparkSession, keeps_running=bool(interval)):
        return writer.start()


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch that an update reads more than once, and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def customers_of(
    batch: DataFrame, customer_id: str, customers: DataFrame
) -> Iterator[DataFrame]:
    """Yield the customer dimension, filtered to the batch's customers if too large to broadcast."""
    if can_broadcast(customers):
        yield customers
        return
    with computed_once(batch):
        ids_df = materialize(
            batch.select(customer_id).toDF("customer_id").distinct(), "batch-ids"
        )
        yield materialize(
            join_dimension(customers, ids_df, "customer_id", "inner"), "batch-customers"
        )


def _build_column_guard(
    field: StructField, required: bool
) -> tuple[StructField, Column]:
    """Return the field to read and an expression that raises if a file lacks a required column.

    The check runs at scan time, as a stream's files are not known in time to inspect their footers.
    """
    column = col(field.name)
    sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
    if not required or sentinel is None:
        return field, column
    error_message = concat(
        "_metadata.file_path", lit(f" lacks the required column {field.name}")
    )
    guarded_column = when(
        column == expr(sentinel), raise_error(error_message)
    ).otherwise(column)
    field_with_default = StructField(
        field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
    )
    return field_with_default, guarded_column.alias(field.name)


@contextmanager
def _apply_state_settings(spark: SparkSession, keeps_running: bool) -> Iterator[None]:
    """Temporarily apply state store defaults for settings that the session has not set.

    A stream copies the session config when it starts, so the config can be restored right after.
    """
    defaults = dict(STATE_SETTINGS)
    if not keeps_running:
        # Every later run would replay the changelog key by key until Spark's background
        # maintenance saved a snapshot. Native RocksDB files only need to be opened.
        defaults[CHANGELOG_SETTING] = "false"
    if is_local(spark):
        # Every partition has a state store to open and commit, and they are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
