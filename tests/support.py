"""Test helpers for comparing results and running reference SQL over a data directory."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def stop(*_: object, **__: object) -> None:
    raise SimulatedJobFailure


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark session configs. On exit they are unset, not restored."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def index_rows_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[name] for name in key_cols) if key_cols[1:] else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def compute_pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in `data_dir` with DuckDB and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> list[tuple]:
    """Assert that `df` matches the result of the reference SQL, and return the expected rows."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
    return expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_place) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _place(row: tuple) -> tuple[list[str], list[str]]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return type(got) is type(wanted) and got == wanted
