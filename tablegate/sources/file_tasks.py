"""File I/O that runs inside Spark tasks.

Hadoop readers skip names starting with a dot or underscore and cannot open names containing a
colon, and Spark writers generate their own file names. Arrow file systems accept any name as is.
This module is shipped to the executors with each task, so it imports nothing from its package.

An ``address`` is the URI of a single file, or of a directory that each ``name`` is relative to.
"""

from __future__ import annotations

import codecs
import hashlib
import io
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

LISTING_SCHEMA = "name string, size_bytes bigint, modified_ns bigint"
CONTENTS_SCHEMA = (
    "name string, size_bytes bigint, sha256 string, read_error string, content string"
)
LINES_SCHEMA = "file string, file_size bigint, split bigint, text string"

UNREADABLE = "unreadable"
CHANGED_WHILE_READ = "changed_while_read"
NOT_UTF8 = "not_utf8"

BLOCK_BYTES = 4 << 20

# Opening small files is dominated by I/O latency, especially on object stores.
_MAX_OPEN_FILES = 8
_ROWS_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


class Folder:
    """Lists, reads and writes the files at a URI."""

    def __init__(self, address: str) -> None:
        self._filesystem, self._root = FileSystem.from_uri(address)
        self._own = self._filesystem.get_file_info(self._root)
        self._make_folder = cache(self._filesystem.create_dir)

    def entries(self, pattern: str) -> Iterator[tuple[str, int, int]]:
        """Yield ``LISTING_SCHEMA`` rows for matching top-level files; none if the path is missing."""
        selector = FileSelector(self._root, allow_not_found=True)
        for file_info in (
            [self._own]
            if self._own.is_file
            else self._filesystem.get_file_info(selector)
        ):
            if file_info.is_file and fnmatchcase(file_info.base_name, pattern):
                yield file_info.base_name, file_info.size, file_info.mtime_ns

    def open(self, name: str) -> pa.NativeFile:
        path = self._root if self._own.is_file else f"{self._root}/{name}"
        return self._filesystem.open_input_file(path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, making task retries idempotent."""
        target_path = f"{self._root}/{name}"
        parent_dir = target_path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid4().hex}"
        self._make_folder(parent_dir)
        with self._filesystem.open_output_stream(temp_path) as stream:
            yield stream
        self._filesystem.move(temp_path, target_path)


def list_folder(address: str, pattern: str, _: object = None) -> Batches:
    for entries in batched(Folder(address).entries(pattern), _ROWS_PER_BATCH):
        yield _to_record_batch(entries, LISTING_SCHEMA)


def read_whole(address: str, largest_kept: int, files: Batches) -> Batches:
    """Read files as ``CONTENTS_SCHEMA`` rows. Files over ``largest_kept`` bytes are only hashed."""
    folder = Folder(address)

    def read_file(entry: dict) -> tuple:
        name, size = entry["name"], entry["size_bytes"]
        try:
            with folder.open(name) as file:
                return (
                    name,
                    size,
                    *_read_and_hash(file, size, keep=size <= largest_kept),
                )
        except OSError:
            return name, size, None, UNREADABLE, None

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for entries in _group_by_block_size(
            entry for batch in files for entry in batch.to_pylist()
        ):
            yield _to_record_batch(pool.map(read_file, entries), CONTENTS_SCHEMA)


def read_lines(address: str, split_bytes: int, splits: Batches) -> Batches:
    """Read the lines starting in each split as ``LINES_SCHEMA`` rows, stripping LFs and the BOM."""
    folder = Folder(address)
    for split in (entry for batch in splits for entry in batch.to_pylist()):
        start = split["split"]
        end = min(start + split_bytes, split["file_size"])
        with io.BufferedReader(folder.open(split["file"])) as file:
            if start:
                file.seek(start - 1)
                file.readline(split_bytes + 1)
            while (offset := file.tell()) < end:
                block = file.read(min(end - offset, BLOCK_BYTES) - 1) + file.readline()
                if not block:
                    raise OSError(f"{split['file']} has shrunk while it was read")
                text = block.decode("utf-8" if offset else "utf-8-sig")
                lines = text.removesuffix("\n").split("\n")
                split_metadata = {
                    name: pa.repeat(value, len(lines)) for name, value in split.items()
                }
                yield pa.record_batch({**split_metadata, "text": lines})


def read_texts(address: str, columns: list[str], rows: Batches) -> Batches:
    """Replace the file names in ``columns`` with the contents of those files."""
    folder = Folder(address)

    def read_text(name: str | None) -> str | None:
        if name is None:
            return None
        with folder.open(name) as file:
            return file.read().decode()

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for batch in rows:
            column_data = dict(zip(batch.schema.names, batch.columns, strict=True))
            column_data |= {
                name: [*pool.map(read_text, batch[name].to_pylist())]
                for name in columns
            }
            yield pa.RecordBatch.from_pydict(column_data, batch.schema)


def write_whole(address: str, files: Batches) -> Batches:
    """Write each row's ``content`` to the file ``name`` and yield all columns but ``content``."""
    folder = Folder(address)

    def write_file(name: pa.StringScalar, content: pa.StringScalar) -> None:
        with folder.create(name.as_py()) as stream:
            stream.write(content.as_buffer())

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for batch in files:
            list(pool.map(write_file, batch["name"], batch["content"]))
            yield batch.drop_columns("content")


def write_in_parts(address: str, heading: str, parts: Batches) -> Batches:
    """Write the header, then each ``text``, to the file ``name``. Its rows must be contiguous."""
    folder = Folder(address)
    for name, blocks in groupby(_concat_parts_by_name(parts), itemgetter(0)):
        with folder.create(name) as stream:
            stream.write(heading.encode())
            for _, block in blocks:
                stream.write(block.as_buffer())
        yield pa.record_batch({"name": [name]})


class FolderSource(DataSource):
    """A streaming source that emits a directory's full listing whenever it changes.

    Spark's built-in file source skips hidden and redelivered files. This source is stateless,
    so the consumer must track which files it has processed.
    """

    @classmethod
    def name(cls) -> str:
        return "tablegate_folder"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _FolderReader(self.options["address"], self.options["pattern"])


class _FolderReader(DataSourceStreamReader):
    """A stream reader whose offsets include a per-run ID, so every restart emits a new listing."""

    def __init__(self, address: str, pattern: str) -> None:
        self._address = address
        self._pattern = pattern
        self._start = uuid4().hex

    def initialOffset(self) -> dict:
        return {"start": "", "listing": ""}

    def latestOffset(self) -> dict:
        entries = Folder(self._address).entries(self._pattern)
        digests = (hashlib.sha256(repr(entry).encode()).digest() for entry in entries)
        return {"start": self._start, "listing": hex(sum(map(int.from_bytes, digests)))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._address)]

    def read(self, partition: InputPartition) -> Batches:
        return list_folder(partition.value, self._pattern)


def _read_and_hash(
    file: pa.NativeFile, size: int, keep: bool
) -> tuple[str | None, ...]:
    """Read a file in blocks and return its SHA-256, any error code and, if ``keep``, its text."""
    digest = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    chunks, error = [], None
    for offset in range(0, size, BLOCK_BYTES):
        block = file.read(min(BLOCK_BYTES, size - offset))
        digest.update(block)
        try:
            chunks += [decoder.decode(block, final=offset + BLOCK_BYTES >= size)] * keep
        except UnicodeDecodeError:
            error = NOT_UTF8
    if not size == file.tell() == file.size():
        return None, CHANGED_WHILE_READ, None
    return digest.hexdigest(), error, "".join(chunks) if keep and not error else None


def _group_by_block_size(entries: Iterable[dict]) -> Iterator[list[dict]]:
    group, group_bytes = [], 0
    for entry in entries:
        group.append(entry)
        group_bytes += entry["size_bytes"]
        if group_bytes >= BLOCK_BYTES or len(group) == _ROWS_PER_BATCH:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _concat_parts_by_name(parts: Batches) -> Iterator[tuple[str, pa.StringScalar]]:
    for batch in parts:
        name_runs = pc.run_end_encode(batch["name"])
        texts = batch["text"]
        grouped_texts = pa.ListArray.from_arrays(
            [0, *name_runs.run_ends.to_pylist()], texts
        )
        blocks = pc.binary_join(grouped_texts, pa.scalar("", texts.type))
        yield from zip(name_runs.values.to_pylist(), blocks, strict=True)


def _to_record_batch(rows: Iterable[tuple], columns: str) -> pa.RecordBatch:
    arrow_types = {"string": pa.string(), "bigint": pa.int64()}
    schema = pa.schema(
        (name, arrow_types[sql_type])
        for name, sql_type in map(str.split, columns.split(","))
    )
    return pa.record_batch(list(zip(*rows, strict=True)), schema)
