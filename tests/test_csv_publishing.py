"""Test deterministic CSV output and checksums of stored files."""

import hashlib
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from tablegate.sources import file_tasks
from tablegate.sources.files import hash_files
from tablegate.sources.filesystem import Location
from tests.builders import materialize_rows
from tests.support import assert_same_rows, stop


def contents(directory):
    return {
        path.name: path.read_bytes()
        for path in Path(urlparse(str(directory)).path).iterdir()
    }


def format_expected_csv_line(record):
    def format_field(value):
        if isinstance(value, str) and set(value) & set(',"\r\n'):
            return '"' + value.replace('"', '""') + '"'
        return f"{value:z.2f}" if isinstance(value, float) else str(value)

    return ",".join(map(format_field, record)) + "\n"


def test_file_checksums_match_hashlib(spark, tmp_path):
    block_size = file_tasks.BLOCK_BYTES
    files = {
        "empty": b"",
        "_a:b.gz": Random(0).randbytes(2 * block_size + 1),
        "whole": bytes(block_size),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert_same_rows(hash_files(Location(spark, str(tmp_path))).collect(), expected)


def test_large_file_is_hashed_and_validated_without_buffering_content(
    tmp_path, monkeypatch
):
    content = "aé😀".encode() * 50
    (tmp_path / "a.csv").write_bytes(content)
    monkeypatch.setattr(file_tasks, "BLOCK_BYTES", 5)
    listing = pa.record_batch({"name": ["a.csv"], "size_bytes": [len(content)]})
    [batch] = file_tasks.read_whole(
        tmp_path.as_uri(), len(content) - 1, iter([listing])
    )
    [actual] = batch.select(["sha256", "read_error", "content"]).to_pylist()
    assert list(actual.values()) == [hashlib.sha256(content).hexdigest(), None, None]
