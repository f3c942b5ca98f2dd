"""Atomic commits for Spark outputs.

Parquet folders have no transactions, so every write goes to a new folder and becomes visible
only when a small manifest references it::

    <root>/<output>/<random name>/part-...     written by Spark, never modified or deleted
    <root>/_manifests/000000000007.json        the folders of every output, plus metadata

An interrupted job leaves orphaned folders that no manifest references, so readers never see them.
A store has one writer at a time, whose threads may share an open transaction.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablegate.errors import StoreError
from tablegate.session import create_local_df
from tablegate.sources.filesystem import Location
from tablegate.sources.scratch import new_scratch_path, materialize
from tablegate.sources.task_sizes import bounded_tasks

log = logging.getLogger(__name__)

# ``tidy`` compacts this many folders of one generation into a single folder of the next.
FOLDERS_PER_MERGE = 16

# Rows usually go to one or two partitions, such as the zones. An open file for each avoids a sort.
_MAX_OPEN_FILES = 4


@dataclass(frozen=True)
class StagedWrite:
    """Rows written to a store and partitioned ``by`` a column, but not yet committed."""

    folder: str
    by: str
    rows: DataFrame
    then_by: Sequence[str]


class Store:
    """The outputs under one folder, as of the latest manifest or an earlier ``version``.

    Without a ``root`` the store starts empty in the cluster's shared checkpoint folder.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = str(Location(spark, root or new_scratch_path(spark, "workspace")))
        self._manifests = Location(spark, f"{self.root}/_manifests")
        self._in_transaction = False
        self.version = self._latest_version() if version is None else version
        self._state: dict[str, dict[str, Any]] = {"outputs": {}, "notes": {}}
        if self.version:
            self._state = json.loads(self._manifest(self.version).read_text())

    def __contains__(self, name: str) -> bool:
        return name in self._state["outputs"]

    def folders(self, name: str) -> list[str]:
        """Return the folders that make up an output, oldest first."""
        if name not in self:
            raise StoreError(
                f"nothing named {name!r} has been published to {self.root}"
            )
        return [
            f"{self.root}/{folder}"
            for folder in self._state["outputs"][name]["folders"]
        ]

    def read(self, name: str, empty_schema: str | None = None) -> DataFrame:
        """Read a snapshot of a table at this version, unaffected by later commits.

        Given an ``empty_schema``, a table that was never written reads as empty.
        """
        if empty_schema and name not in self:
            return create_local_df(self.spark, [], empty_schema)
        folders = self.folders(name)
        return self._scan(self._state["outputs"][name], folders)

    def unseen(self, name: str, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the named table."""
        return (
            rows.join(self.read(name), list(join_keys), "left_anti")
            if name in self
            else rows
        )

    def pending(
        self, name: str, rows: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame | None:
        """Return the ``unseen`` rows to process, or None if the table exists and none are new."""
        if name not in self:
            return rows
        new_df = materialize(self.unseen(name, rows, join_keys))
        return None if new_df.isEmpty() else new_df

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small JSON metadata value that was committed with the outputs."""
        return deepcopy(self._state["notes"].get(name, default))

    def set_note(self, name: str, value: Any) -> None:
        with self.transaction():
            self._state["notes"][name] = json.loads(json.dumps(value))

    def adopt(self, name: str, config: Any, dependents: Iterable[str]) -> None:
        """Record the configuration that outputs depend on, and invalidate them if it changed."""
        with self.transaction():
            if not self.has_terms(name, config):
                for output in dependents:
                    self.withdraw(output)
                self.set_note(name, config)

    def has_terms(self, name: str, config: Any) -> bool:
        return self.note(name) == json.loads(json.dumps(config))

    def append(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Append rows to a table and return a scan of the appended rows."""
        return self._write(name, rows, file_format, append=True)

    def replace(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table with these rows and return a scan of them."""
        return self._write(name, rows, file_format, append=False)

    def stage(
        self, rows: DataFrame, partition_col: str, *subpartition_cols: str
    ) -> StagedWrite:
        """Write rows in one pass, partitioned by ``partition_col``, without committing them.

        The ``subpartition_cols`` remain partition columns of the tables the rows are attached to.
        """
        folder = f"{partition_col.lstrip('_')}/{uuid4().hex}"
        _save(
            rows,
            "parquet",
            f"{self.root}/{folder}",
            [partition_col, *subpartition_cols],
        )
        staged_df = self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}")
        return StagedWrite(folder, partition_col, staged_df, subpartition_cols)

    def attach(
        self, name: str, staged: StagedWrite, partition_value: str | int
    ) -> None:
        """Append the staged partition with this value to a table, without copying data."""
        partition_folder = f"{staged.folder}/{staged.by}={partition_value}"
        schema = StructType(
            [field for field in staged.rows.schema if field.name != staged.by]
        )
        Location(self.spark, f"{self.root}/{partition_folder}").make_folder()
        metadata = {
            "format": "parquet",
            "schema": schema.jsonValue(),
            "by": list(staged.then_by),
        }
        with self.transaction():
            self._enter(name, partition_folder, append=True, **metadata)

    def distribute(
        self,
        rows: DataFrame,
        partition_col: str,
        table_names: Sequence[str],
        *subpartition_cols: str,
    ) -> DataFrame:
        """Append each row to the listed table named in ``partition_col``; return the staged rows."""
        staged = self.stage(rows, partition_col, *subpartition_cols)
        with self.transaction():
            for name in table_names:
                self.attach(name, staged, name)
        return staged.rows

    def compact(self, name: str) -> None:
        """Compact a table fragmented by many small appends into a single folder."""
        df = self.read(name)
        output = self._state["outputs"][name]
        metadata = {key: value for key, value in output.items() if key != "folders"}
        if len(output["folders"]) > 1:
            with self.folder(name, **metadata) as path:
                _save(df, output["format"], path, output.get("by", ()))

    def tidy(self) -> None:
        """Run tiered compaction on the latest folders of tables fragmented by many appends.

        Both the folders per table and the rewrites per row grow logarithmically with appends.
        """
        for name, output in self._state["outputs"].items():
            folders = output["folders"]
            while (
                "schema" in output
                and (count := _count_latest_generation(folders)) >= FOLDERS_PER_MERGE
            ):
                compacted_folder = (
                    f"{name}/{uuid4().hex}.{_compaction_generation(folders[-1]) + 1}"
                )
                df = self._scan(output, self.folders(name)[-count:])
                _save(
                    df,
                    output["format"],
                    f"{self.root}/{compacted_folder}",
                    output.get("by", ()),
                )
                with self.transaction():
                    folders[-count:] = [compacted_folder]

    def withdraw(self, name: str) -> None:
        """Drop an output from the manifest. Its files remain for readers of earlier versions."""
        with self.transaction():
            self._state["outputs"].pop(name, None)

    def document(self, name: str) -> Any:
        """Read a document committed by ``set_document``."""
        return json.loads(
            Location(self.spark, f"{self.folders(name)[0]}/{name}.json").read_text()
        )

    def set_document(self, name: str, content: Any) -> None:
        """Commit a small report as one JSON file. Equal content produces identical bytes."""
        with self.folder(name) as path:
            text = json.dumps(content, indent=2, sort_keys=True)
            Location(self.spark, f"{path}/{name}.json").write_text(f"{text}\n")

    @contextmanager
    def folder(self, name: str, append: bool = False, **metadata: Any) -> Iterator[str]:
        """Yield a new path to write to, and commit it if the block succeeds."""
        relative_path = f"{name}/{uuid4().hex}"
        with self.transaction():
            yield f"{self.root}/{relative_path}"
            self._enter(name, relative_path, append, **metadata)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically. Nested blocks join the outer transaction."""
        if self._in_transaction:
            yield
            return
        previous_state = deepcopy(self._state)
        self._in_transaction = True
        try:
            yield
            if self._state != previous_state:
                self._publish()
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False

    def _scan(self, output: dict[str, Any], folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(output["schema"])
        # Allow a table's partitions to span multiple base folders.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        return reader.format(output["format"]).schema(schema).load(folders)

    def _enter(self, name: str, folder: str, append: bool, **metadata: Any) -> None:
        existing_folders = (
            self._state["outputs"][name]["folders"] if append and name in self else []
        )
        self._state["outputs"][name] = {
            "folders": [*existing_folders, folder],
            **metadata,
        }

    def _write(
        self, name: str, rows: DataFrame, file_format: str, append: bool
    ) -> DataFrame:
        with self.folder(
            name, append, format=file_format, schema=rows.schema.jsonValue()
        ) as path:
            _save(rows, file_format, path)
        return self.spark.read.format(file_format).schema(rows.schema).load(path)

    def _publish(self) -> None:
        temp_manifest = self._manifests / f"draft-{uuid4().hex}"
        temp_manifest.write_text(json.dumps(self._state, sort_keys=True))
        temp_manifest.move_to(self._manifest(self.version + 1))
        self.version += 1
        log.info("published version %d of %s", self.version, self.root)

    def _manifest(self, version: int) -> Location:
        return self._manifests / f"{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._manifest(n).exists()
        )


def _save(
    rows: DataFrame, file_format: str, path: str, partition_cols: Sequence[str] = ()
) -> None:
    with bounded_tasks(rows, _MAX_OPEN_FILES):
        rows.write.option("ignoreNullFields", False).save(
            path, file_format, partitionBy=partition_cols or None
        )


def _count_latest_generation(folders: list[str]) -> int:
    """Count the folders in the last folder's generation. Generations are non-increasing."""
    generations = list(map(_compaction_generation, folders))
    return generations.count(generations[-1])


def _compaction_generation(folder: str) -> int:
    """Return how many times ``tidy`` has compacted the rows in a folder."""
    suffix = folder.rpartition(".")[2]
    return int(suffix) if suffix.isdigit() else 0
