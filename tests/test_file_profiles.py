"""Test per-file CSV profile reports. The corrupted files are synthetic test data."""

import json
import statistics
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from tablegate.plans.files import profile_csv_files
from tablegate.sources.store import Store
from tablegate.sources.tables import SCHEMAS
from tablegate.workspace.file_profiles import FILE_PROFILES, PROFILED_FILES
from tests.awkward import csv_text
from tests.builders import make_customer, make_records_with_override, materialize_rows
from tests.support import index_rows_by_key

RECORDS = [
    make_customer(n, monthly_spend=Random(n).uniform(0, 500), usage_hours_monthly=0.1)
    for n in range(200)
]


@pytest.fixture
def uploads(spark, tmp_path):
    valid_csv = csv_text(RECORDS)
    files = [
        ("one/a.csv", csv_text(make_records_with_override(age=5))),
        ("one/a.csv", valid_csv),
        ("two/a.csv", valid_csv),
        ("_a:b.csv.tmp", "﻿" + csv_text(RECORDS[::-1])),
        ("no suffix", valid_csv),
        ("../refused.csv", csv_text(make_records_with_override(region="x"))),
        ("broken.csv", 'a,"b'),
    ]
    rows = [(delivery_id, *file) for delivery_id, file in enumerate(files)]
    uploads_df = materialize_rows(spark, rows, SCHEMAS["csv_files"])
    uploads_df.toPandas().to_parquet(tmp_path / "csv_files.parquet")
    return str(tmp_path)


def write_and_read_profiles(spark, workspace):
    store = Store(spark, workspace)
    report_dir = Path(urlparse(store.folders(FILE_PROFILES)[0]).path)
    results = index_rows_by_key(store.read(PROFILED_FILES), "delivery_id")
    paths = {
        delivery_id: row.report_path
        for delivery_id, row in results.items()
        if row.report_path
    }
    assert len(list(report_dir.rglob("*.json"))) == len(paths)
    return results, {
        delivery_id: (report_dir / path).read_text()
        for delivery_id, path in paths.items()
    }


def to_dict_checking_key_order(pairs):
    assert [key for key, _ in pairs] == sorted(key for key, _ in pairs)
    return dict(pairs)


def test_profile_is_identical_when_file_is_split_across_tasks(
    spark, uploads, tmp_path, request
):
    profile_csv_files(spark, uploads, str(tmp_path / "small"))
    request.getfixturevalue("as_if_large")
    profile_csv_files(spark, uploads, str(tmp_path / "large"))
    small, large = (
        write_and_read_profiles(spark, str(tmp_path / size))[1]
        for size in ("small", "large")
    )
    assert small == large
