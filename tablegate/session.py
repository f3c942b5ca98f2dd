"""Spark helpers for session setup, concurrent actions and moving data to and from the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegate.errors import SizeLimitError

MAX_CONCURRENT_JOBS = 6

# Spark's minimum split size for file scans.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
SMALL_BYTES_SETTING = "spark.tablegate.smallTableBytes"

# Settings the jobs rely on at scale. These can be applied to a running session.
RUNTIME_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Generated validation code for a wide contract can exceed the JVM's JIT method size limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming queries retain IDs indefinitely, so keep their state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark renders every runtime plan update as text, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # A single lifecycle run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one with the defaults and any overrides."""
    if spark := SparkSession.getActiveSession():
        return spark
    settings = {**STARTUP_DEFAULTS, **(overrides or {})}
    spark = SparkSession.builder.appName("tablegate").config(map=settings).getOrCreate()
    for key, value in _get_unset_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def runtime_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``RUNTIME_DEFAULTS`` that are not already set on the session."""
    defaults = _get_unset_defaults(spark)
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Waits for all actions to finish before raising the first failure.
    """
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its source files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough for a single task, without running a job."""
    limit = df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(SMALLEST_SPLIT_BYTES))
    return estimated_bytes(df) <= int(limit)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame to the driver, raising ``SizeLimitError`` above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"expected at most {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with exact size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _get_unset_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = dict(RUNTIME_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Streaming opens a state store per partition; the default 200 is too many in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
