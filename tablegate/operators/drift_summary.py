"""Build a compact baseline summary and estimate drift against it with bounded error.

The summary bins adjacent baseline values at their maximum, as long as each bin moves less than
``SHARE_ERROR`` of the rows by less than ``SHIFT_ERROR`` standard deviations. KS and Wasserstein
distances are metrics, so by the triangle inequality those two tolerances bound their errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablegate.functions.sql import quoted
from tablegate.operators.histogram import build_histogram
from tablegate.operators.order_distances import deviation_unit, order_measures
from tablegate.operators.relational import aggregate
from tablegate.operators.running import group_sum, with_running_aggregates, sum_before
from tablegate.sources.scratch import materialize_if_large

SHARE_ERROR = 0.005
SHIFT_ERROR = 0.01


def summarize_baseline(baseline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a binned histogram per column, with the ``unit`` that scales Wasserstein distances."""
    scale_exprs = {
        name: deviation_unit(f"stddev_pop({quoted(name)})") for name in columns
    }
    scales = aggregate(baseline, [], **scale_exprs).unpivot(
        [], list(columns), "column_name", "unit"
    )
    cumulative_counts = with_running_aggregates(
        materialize_if_large(build_histogram(baseline, numeric=columns)),
        ["column_name"],
        ["number"],
        below=sum_before("count"),
        size=group_sum("count"),
    )
    binned = cumulative_counts.join(scales, "column_name").selectExpr(
        "*",
        f"floor(below / size / {SHARE_ERROR}) AS rank_cell",
        f"floor(number / unit / {SHIFT_ERROR}) AS value_cell",
    )
    bin_key = ["column_name", "category", "unit", "rank_cell", "value_cell"]
    merged = aggregate(binned, bin_key, number="max(number)", count="sum(count)")
    return merged.drop("rank_cell", "value_cell")


def estimate_drift(
    summary: DataFrame, current: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Estimate KS and Wasserstein distances per group and column of a materialized histogram."""
    scales = summary.select("column_name", "unit").distinct()
    distances = order_measures(summary, current, group_by).join(scales, "column_name")
    return distances.selectExpr(
        *group_by,
        "column_name",
        "value_count",
        "ks AS ks_statistic",
        "area / unit AS wasserstein",
    )
