"""General DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.sql import (
    alias_columns,
    is_in,
    column_list,
    literal,
    quoted,
    struct,
)
from tablegate.session import SMALLEST_SPLIT_BYTES, estimated_bytes

MAX_IN_LIST_VALUES = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, like ``withColumns`` but with SQL expressions."""
    if columns.keys().isdisjoint(rows.columns):
        return rows.selectExpr("*", *alias_columns(columns))
    return rows.selectExpr(
        *alias_columns({**{name: quoted(name) for name in rows.columns}, **columns})
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Apply ``groupBy(keys).agg`` with aggregates given as SQL expressions."""
    return rows.groupBy(*keys).agg(*map(F.expr, alias_columns(measures)))


def join_counts(rows: DataFrame, counts: DataFrame, join_key: str) -> DataFrame:
    """Left join ``counts`` on ``join_key``, filling missing counts with 0."""
    fill_exprs = {
        name: f"coalesce({quoted(name)}, 0)"
        for name in counts.columns
        if name != join_key
    }
    return with_columns(rows.join(counts, join_key, "left"), fill_exprs)


def prune_to_values(
    rows: DataFrame, filter_values: DataFrame, column: str
) -> DataFrame:
    """Add a pushdown filter so a large scan can skip files and pages without any ``filter_values``.

    Uses an IN list for up to ``MAX_IN_LIST_VALUES`` values. Beyond that it falls back to a min/max
    range, which can also match other values.
    """
    quoted_column = quoted(column)
    values = [
        row[0]
        for row in filter_values.select(column).distinct().take(MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) <= MAX_IN_LIST_VALUES:
        return rows.where(is_in(quoted_column, values))
    min_value, max_value = map(
        literal,
        filter_values.selectExpr(
            f"min({quoted_column})", f"max({quoted_column})"
        ).first(),
    )
    return rows.where(
        f"{quoted_column} >= {min_value} AND {quoted_column} <= {max_value}"
    )


def window(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build the window spec for an ``OVER (...)`` clause from partition keys and sort expressions."""
    partition_clause = f"PARTITION BY {column_list(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order_by)}"


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    Spark also applies this limit before the shuffle, so a skewed group stays small.
    """
    ranked = rows.selectExpr(
        "*", f"row_number() OVER ({window(keys, order_by)}) AS _rank"
    )
    return ranked.where(f"_rank <= {n}").drop("_rank")


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by``. Nulls sort lowest."""
    return top_n_per_group(rows, keys, [f"{quoted(name)} DESC" for name in order_by], 1)


def compute_once(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so later filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference, which multiplies the cost of parsing. Filters on generator output are not pushed down.
    """
    return rows.selectExpr("*", f"inline(array({struct(columns)}))")


def melt(
    rows: DataFrame, id_columns: Sequence[str], projections: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Unpivot each row into one row per projection. All projections must have the same schema."""
    output_columns = list(projections[0])
    stack_args = ", ".join(
        projection[name] for projection in projections for name in output_columns
    )
    stack_expr = (
        f"stack({len(projections)}, {stack_args}) AS ({column_list(output_columns)})"
    )
    return rows.selectExpr(*map(quoted, id_columns), stack_expr)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition an input with too few splits to use every core, before costly per-row work.

    Larger inputs are returned unchanged, so this never shuffles much data. Tiny and streaming
    inputs are also unchanged.
    """
    if rows.isStreaming:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    estimated_splits = estimated_bytes(rows) / SMALLEST_SPLIT_BYTES
    return (
        rows.repartition(parallelism)
        if 1 / 32 < estimated_splits < parallelism / 2
        else rows
    )
