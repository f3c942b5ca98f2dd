"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing an intermediate result truncates its lineage, protects it from executor loss and gives
the optimizer its actual size, so a later join broadcasts it only when it really is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablegate.errors import ConfigurationError
from tablegate.session import is_small
from tablegate.sources.filesystem import Location
from tablegate.sources.task_sizes import bounded_tasks, task_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Tasks read whole row groups, so each needs several to get close to the target task size.
_ROW_GROUPS_PER_TASK = 4

_scoped_tables: ContextVar[list[Location] | None] = ContextVar(
    "scoped_tables", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablegate-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_root(spark)}/tablegate/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = Location(spark, new_scratch_path(spark, "scratch"))
    folder.make_folder()
    folder.delete_on_exit()
    _add_to_scope(folder)
    return str(folder)


def materialize(
    table: DataFrame,
    partition_by: str | None = None,
    reader: SparkSession | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Write a table to scratch storage and read it back, in the ``reader`` session if given.

    Set ``splittable`` when tasks write far more than they read, so that their output files can be
    split across downstream tasks.
    """
    spark = reader or table.sparkSession
    folder = create_scratch_folder(spark)
    write_options = (
        {"parquet.block.size": task_bytes(spark) // _ROW_GROUPS_PER_TASK}
        if splittable
        else {}
    )
    with bounded_tasks(table):
        table.write.options(**write_options).parquet(
            folder, mode="append", partitionBy=partition_by
        )
    return spark.read.schema(table.schema).parquet(folder)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    with scratch_scope() as scratch_folders:
        result_df = materialize(compute())
        result_folder = scratch_folders.pop()
    _add_to_scope(result_folder)
    return result_df


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize a table for repeated reads, unless it is small."""
    return table if is_small(table) else materialize(table)


@contextmanager
def scratch_scope() -> Iterator[list[Location]]:
    """Delete the block's scratch folders on exit, so they do not accumulate in a streaming job."""
    folders: list[Location] = []
    token = _scoped_tables.set(folders)
    try:
        yield folders
    finally:
        _scoped_tables.reset(token)
        for folder in folders:
            folder.delete()


def _add_to_scope(folder: Location) -> None:
    scope = _scoped_tables.get()
    if scope is not None:
        scope.append(folder)
