"""Fixtures for the larger corpus and for forcing large-table code paths on small inputs."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tablegate.llm import tasks
from tablegate.llm.sieve import FILTER_BYTES_SETTING
from tests.support import configured


@pytest.fixture(scope="session")
def large_data_dir(data_dir: str) -> str:
    """Return the data directory that has enough labels for model evaluation."""
    return str(Path(data_dir).with_name("sf0.1"))


@pytest.fixture(params=["small", "large"])
def at_any_size(request, spark: SparkSession, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(tasks, "SMALLEST_SPLIT_BYTES", 1)
    is_large = request.param == "large"
    if is_large:
        request.getfixturevalue("as_if_large")
    with configured(spark, {FILTER_BYTES_SETTING: "0"} if is_large else {}):
        yield


@pytest.fixture(scope="session")
def empty_data_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _copy_data_with_missing_texts(
        data_dir, tmp_path_factory.mktemp("empty"), rows=0
    )


@pytest.fixture(scope="session")
def blank_data_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _copy_data_with_missing_texts(
        data_dir, tmp_path_factory.mktemp("blank"), rows=20
    )


def _copy_data_with_missing_texts(data_dir: str, output_dir: Path, rows: int) -> str:
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        records = [
            {**record, "text": None} for record in table.slice(0, rows).to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
