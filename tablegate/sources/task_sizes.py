"""Limit task size during writes, so that more input means more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. Its default 128 MB holds ten million rows of narrow Parquet,
and a task that sorts them, or groups them by a high-cardinality key, needs gigabytes of memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.tablegate.taskBytes"
DEFAULT_TASK_BYTES = 16 * 1024 * 1024

_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OVERRIDDEN_SETTINGS = (
    *_PARTITION_SIZE_SETTINGS,
    _INITIAL_PARTITIONS_SETTING,
    _MAX_WRITERS_SETTING,
)

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 4
_MAX_PARTITIONS = 100_000

# The size Spark reports for a source that it cannot estimate.
_UNKNOWN_BYTES = 2**63 - 1

# Concurrent writer threads share their session's settings. The last to finish restores them.
_lock = Lock()
_active_writers: Counter[str] = Counter()
_original_settings: dict[str, dict[str, str | None]] = {}


def task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def estimate_shuffle_partitions(table: DataFrame) -> int:
    """Estimate the partition count that keeps shuffle tasks small; 0 if any count is enough."""
    return _partition_count(_source_bytes(table), task_bytes(table.sparkSession))


@contextmanager
def bounded_tasks(table: DataFrame, open_files: int = 0) -> Iterator[None]:
    """Limit the size of a large table's scan and shuffle tasks for the duration of the block.

    A task that writes to fewer partitions than ``open_files`` skips sorting by partition column.
    """
    spark = table.sparkSession
    input_bytes = _source_bytes(table)
    limit = task_bytes(spark)
    if input_bytes <= limit:
        yield
        return
    session_id = spark._jsparkSession.sessionUUID()
    try:
        with _lock:
            _active_writers[session_id] += 1
            current_conf = {
                name: spark.conf.get(name, None) for name in _OVERRIDDEN_SETTINGS
            }
            _original_settings.setdefault(session_id, current_conf)
            _apply_task_size_limits(spark, current_conf, input_bytes, limit)
            if open_files and current_conf[_MAX_WRITERS_SETTING] is None:
                spark.conf.set(_MAX_WRITERS_SETTING, open_files)
        yield
    finally:
        with _lock:
            _active_writers[session_id] -= 1
            if not _active_writers[session_id]:
                del _active_writers[session_id]
                for name, value in _original_settings.pop(session_id, {}).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def _apply_task_size_limits(
    spark: SparkSession,
    current_conf: dict[str, str | None],
    input_bytes: int,
    limit: int,
) -> None:
    """Apply the task size limit, preserving settings that already produce smaller tasks."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for name in _PARTITION_SIZE_SETTINGS:
        if current_conf[name] is None or parse_bytes(current_conf[name]) > limit:
            spark.conf.set(name, limit)
    num_partitions = _partition_count(input_bytes, limit)
    if num_partitions > int(
        current_conf[_INITIAL_PARTITIONS_SETTING]
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, num_partitions)


def _partition_count(input_bytes: int, limit: int) -> int:
    return min(_SHUFFLE_EXPANSION_FACTOR * input_bytes // limit, _MAX_PARTITIONS)


def _source_bytes(table: DataFrame) -> int:
    """Sum the known sizes of a table's sources, since its own estimate multiplies join inputs."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)
