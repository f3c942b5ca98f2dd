"""Test CSV reading and writing. The corrupted files are synthetic test data."""

import csv
import hashlib
import json
from random import Random

import pytest

from tablegate import Contract, Field, Kind, Role
from tablegate.plans.files import ingest_folder_with_reports
from tablegate.sources.landing import (
    DISPLACED_UPLOADS,
    land_under_own_paths,
    land_uploads,
)
from tablegate.sources.tables import SCHEMAS
from tests.builders import materialize_rows

THREE_TEXT_COLUMNS_CONTRACT = Contract(
    (Field("a", Kind.TEXT, Role.KEY), *(Field(n, Kind.TEXT) for n in "bc"))
)


def read_with_python(path):
    """Return the data rows padded to the header width, or None if the file is malformed."""
    with path.open(newline="", encoding="utf-8-sig") as file:
        try:
            header, *records = [
                record for record in csv.reader(file, strict=True) if record
            ]
        except csv.Error:
            return None
    if any(len(record) > len(header) for record in records):
        return None
    return [tuple(record + [None] * (len(header) - len(record))) for record in records]


@pytest.mark.parametrize("land", [land_uploads, land_under_own_paths])
def test_landing_preserves_bytes_and_prevents_path_traversal(spark, tmp_path, land):
    paths = [
        "../up.csv",
        "/root.csv",
        "a/./b",
        "a",
        "a",
        "x" * 400,
        "",
        "b",
        "b/c",
        "d",
        "d",
    ]
    paths += [DISPLACED_UPLOADS, f"{DISPLACED_UPLOADS}/3_a", "e/", "nul\0"]
    uploads = [(i, path, f"\ufeff{i}\r\n") for i, path in enumerate(paths)]
    land(
        materialize_rows(spark, uploads, SCHEMAS["csv_files"]),
        str(tmp_path / "landing zone"),
    )
    landed_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert all(path.is_relative_to(tmp_path / "landing zone") for path in landed_files)
    assert sorted(path.read_bytes().decode() for path in landed_files) == sorted(
        r[2] for r in uploads
    )
