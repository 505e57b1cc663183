"""Write partitioned tables, with one directory per partition value."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Maximum open partition writers per task. Each buffers at most one compressed row group.
MAX_CONCURRENT_WRITERS = 32

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A build stores each order three times, which justifies stronger compression than Spark's default.
COMPRESSION = "zstd"

_running_writes: Counter[SparkSession] = Counter()
_lock = Lock()


def write_partitioned(df: DataFrame, partition_column: str, path: str) -> None:
    """Write Parquet partitioned by ``partition_column``, using concurrent output writers.

    By default a task first buffers and sorts all its rows, however large the join fan-out. Here it
    sorts only the rows that remain after it has opened ``MAX_CONCURRENT_WRITERS`` writers.
    """
    with _enable_concurrent_writers(df.sparkSession):
        df.write.partitionBy(partition_column).parquet(path, compression=COMPRESSION)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers until the session's last write ends, keeping any user-set value."""
    with _lock:
        owns_setting = (
            spark in _running_writes
            or spark.conf.get(CONCURRENT_WRITERS_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(CONCURRENT_WRITERS_SETTING, MAX_CONCURRENT_WRITERS)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(CONCURRENT_WRITERS_SETTING)
