"""Skew-tolerant running sums, minimums and maximums.

A standard window sorts each group in a single task, so it is only used after checking that no
group is heavily skewed. Otherwise the rows are range-partitioned into slices of bounded size,
each slice is windowed in its own task, and the aggregates of a group's earlier slices are merged in.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.sql import alias_columns, all_of, quoted
from tablegate.operators.relational import aggregate, window
from tablegate.operators.skew import hot_group_threshold
from tablegate.session import is_small
from tablegate.sources.scratch import materialize
from tablegate.sources.task_sizes import estimate_shuffle_partitions

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the preceding rows of a group, or over the whole group.

    ``merge`` is a SQL template that combines the nullable result from other slices with the
    result from the row's own slice.
    """

    function: str
    value: str
    merge: str
    frame_end: str = "1 PRECEDING"

    def over(self, window_spec: str, value: str | None = None) -> str:
        """Build the SQL window expression, optionally overriding the aggregated value."""
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {self.frame_end}"
        window_expr = (
            f"{self.function}({value or self.value}) OVER ({window_spec} {frame})"
        )
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr


def sum_before(value: str) -> WindowAggregate:
    """Return the sum over the group's preceding rows; 0 for the first row."""
    return WindowAggregate("sum", value, "coalesce({others}, 0) + {own}")


def min_before(value: str) -> WindowAggregate:
    """Return the minimum over the group's preceding rows; null for the first row."""
    return WindowAggregate("min", value, "least({others}, {own})")


def max_before(value: str) -> WindowAggregate:
    """Return the maximum over the group's preceding rows; null for the first row.

    For a struct that begins with the ordering columns, this is the previous row's struct.
    """
    return WindowAggregate("max", value, "greatest({others}, {own})")


def rows_before() -> WindowAggregate:
    """Return the row's zero-based position within its group."""
    return sum_before("1")


def group_sum(value: str) -> WindowAggregate:
    """Return the sum over the whole group."""
    return WindowAggregate(
        "sum", value, "coalesce({others}, {own})", "UNBOUNDED FOLLOWING"
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    descending: bool = False,
    sized_like: DataFrame | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` and ordered by ``order_by``.

    ``order_by`` must be unique within each group. Unless it is small, ``rows`` is scanned more
    than once, so it should come from ``materialize_if_large`` or be cheap to recompute from a
    materialized table. Otherwise pass such a table as ``sized_like``; its groups must be at
    least as large.
    """
    sort_exprs = [
        f"{quoted(name)} {'DESC' if descending else 'ASC'}" for name in order_by
    ]
    sizing_df = rows if sized_like is None else sized_like
    num_slices = 0 if is_small(sizing_df) else _slice_count(sizing_df, keys)
    if not num_slices:
        window_spec = window(keys, sort_exprs)
        agg_exprs = {name: agg.over(window_spec) for name, agg in aggregates.items()}
        return rows.selectExpr("*", *alias_columns(agg_exprs))

    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    partitioned_df = rows.repartitionByRange(
        num_slices, *keys, *map(F.desc if descending else F.asc, order_by)
    )
    sliced_df = materialize(
        partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    slice_keys = [*keys, _SLICE_COLUMN]
    join_condition = all_of(
        f"{quoted(name)} <=> {_carryover_column(name)}" for name in slice_keys
    )
    # Hash partitioning would put several slices in one task, and collisions grow with the slice count.
    repartitioned_df = sliced_df.repartitionById(num_slices, _SLICE_COLUMN)
    joined_df = repartitioned_df.join(
        F.broadcast(_compute_carryover(sliced_df, keys, aggregates)),
        F.expr(join_condition),
        "left",
    )
    agg_exprs = {
        name: agg.merge.format(
            others=_carryover_column(name), own=agg.over(window(slice_keys, sort_exprs))
        )
        for name, agg in aggregates.items()
    }
    return joined_df.selectExpr(*map(quoted, rows.columns), *alias_columns(agg_exprs))


def with_row_index(
    rows: DataFrame, order_by: Sequence[str], index_column: str
) -> DataFrame:
    """Add a zero-based global row index using a single sort.

    Rows are numbered within each sorted partition, then shifted by a per-partition offset.
    """
    id_columns = {
        _SLICE_COLUMN: F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    sliced_df = materialize(rows.orderBy(*order_by).withColumns(id_columns))
    slice_stats = aggregate(
        sliced_df, [_SLICE_COLUMN], _first="min(_counter)", _size="count(*)"
    )
    offset_expr = (
        f"{sum_before('_size').over(window([], [_SLICE_COLUMN]))} - _first AS _shift"
    )
    joined_df = sliced_df.join(
        F.broadcast(slice_stats.selectExpr(_SLICE_COLUMN, offset_expr)), _SLICE_COLUMN
    )
    return joined_df.selectExpr(
        *map(quoted, rows.columns), f"_counter + _shift AS {quoted(index_column)}"
    )


def _slice_count(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the slice count needed to bound rows and bytes per slice; 0 if no group needs splitting."""
    group_sizes = aggregate(rows, keys, _size="count(*)")
    max_group_size, total_rows = group_sizes.selectExpr(
        "max(_size)", "sum(_size)"
    ).first()
    threshold = hot_group_threshold(rows.sparkSession, total_rows or 0)
    # Slicing costs a second shuffle, so it has to at least halve the largest task.
    if (max_group_size or 0) <= 2 * threshold:
        return 0
    return max(math.ceil(total_rows / threshold), estimate_shuffle_partitions(rows))


def _compute_carryover(
    sliced_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Compute the aggregates carried into each slice of a group from the group's other slices.

    Only the first and last group in a slice can cross its boundaries, so the result has at most
    two rows per slice, regardless of the number of groups.
    """
    slice_keys = [*keys, _SLICE_COLUMN]
    window_spec = window(keys, [_SLICE_COLUMN])
    partial_aggs = {
        name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()
    }
    carryover_df = aggregate(sliced_df, slice_keys, **partial_aggs).selectExpr(
        *(f"{quoted(name)} AS {_carryover_column(name)}" for name in slice_keys),
        *(
            f"{agg.over(window_spec, quoted(name))} AS {_carryover_column(name)}"
            for name, agg in aggregates.items()
        ),
        f"{group_sum('1').over(window_spec)} AS _pieces",
    )
    return carryover_df.where("_pieces > 1")


def _carryover_column(name: str) -> str:
    return quoted(f"_carried_{name}")
