"""Counts per distinct value, from which profiles and drift metrics are derived.

A histogram has its grouping columns, ``column_name``, the value and a ``count``. The value is in
``number`` for a numeric column and in ``category`` for any other; the unused one is null.
Pre-aggregating means that only distinct values are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablegate.functions.sql import NULL_DOUBLE, NULL_STRING, is_finite, literal, quoted
from tablegate.operators.relational import aggregate, melt

VALUE_COLUMNS = ["number", "category"]


def build_histogram(
    table: DataFrame,
    groups: Sequence[str] = (),
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Count the values of the given columns per group, excluding null, NaN and infinity."""
    projections = [
        {
            "column_name": literal(name),
            "number": f"double({quoted(name)})",
            "category": NULL_STRING,
        }
        for name in numeric
    ]
    projections += [
        {
            "column_name": literal(name),
            "number": NULL_DOUBLE,
            "category": f"string({quoted(name)})",
        }
        for name in categorical
    ]
    values = melt(table, groups, projections).where(
        f"{is_finite('number')} OR category IS NOT NULL"
    )
    return values.groupBy(*groups, "column_name", *VALUE_COLUMNS).count()


def merge_histogram_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Sum the counts of histogram rows with the same group, column and value."""
    return aggregate(
        counts, [*groups, "column_name", *VALUE_COLUMNS], count="sum(count)"
    )
