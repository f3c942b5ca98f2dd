"""Exact two-sample statistics based on value frequencies.

Compares any number of ``groups`` in a materialized histogram with the baseline histogram, or with
the baseline subset that matches on the ``strata`` columns. Each group looks up only its own values,
so the baseline is never replicated per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablegate.functions.significance import (
    chi_square_p_value,
    normal_p_value,
    two_proportion_z,
)
from tablegate.functions.sql import column_list
from tablegate.operators.histogram import VALUE_COLUMNS
from tablegate.operators.relational import aggregate
from tablegate.operators.running import group_sum, with_running_aggregates
from tablegate.operators.skew import join_salted


def share_measures(
    baseline: DataFrame,
    current: DataFrame,
    groups: Sequence[str],
    strata: Sequence[str] = (),
) -> DataFrame:
    """Compare the relative frequencies of numeric or categorical values with the baseline.

    Returns, per group and column: both sample sizes, the combined ``distinct_count``, the
    ``jensen_shannon`` distance, the ``chi_square`` goodness-of-fit statistic (null if the group
    has a value not in the baseline) and the two-proportion ``z`` statistic for the baseline's
    maximum value, with p-values for both tests.
    """
    baseline_keys = [*strata, "column_name"]
    group_keys = [*groups, "column_name"]
    value_expr = "struct(number, category) AS value"
    baseline_counts = baseline.selectExpr(
        *baseline_keys, value_expr, "count AS base_count"
    )
    baseline_totals = aggregate(
        baseline_counts,
        baseline_keys,
        base_size="sum(base_count)",
        base_distinct="count(*)",
        greatest="max(value)",
        base_hits="max_by(base_count, value)",
    )
    enriched_df = with_running_aggregates(
        current, group_keys, VALUE_COLUMNS, size=group_sum("count")
    ).selectExpr("*", value_expr)
    for lookup_df, join_keys, how in (
        (baseline_totals, baseline_keys, "inner"),
        (baseline_counts, [*baseline_keys, "value"], "left"),
    ):
        key_counts = aggregate(
            current.selectExpr("*", value_expr), join_keys, size="count(*)"
        )
        enriched_df = join_salted(
            enriched_df,
            lookup_df,
            join_keys,
            key_counts,
            how,
            salt=column_list([*group_keys, "value"]),
        )
    proportions = enriched_df.selectExpr(
        "*", "base_count / base_size AS p", "count / size AS q"
    )
    group_stats = aggregate(
        proportions,
        group_keys,
        value_count="sum(count)",
        base_size="max(base_size)",
        distinct_count="max(base_distinct) + count_if(p IS NULL)",
        foreign_values="count_if(p IS NULL)",
        # Baseline probability mass of values missing from the group; their terms have a closed form.
        absent="(max(base_size) - sum(coalesce(base_count, 0))) / max(base_size)",
        divergence="sum(coalesce(p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q)), q * ln(2)))",
        misfit="sum(pow(q - p, 2) / p)",
        hits="sum(IF(value = greatest, count, 0))",
        base_hits="max(base_hits)",
    )
    p_value_expr = chi_square_p_value("chi_square", "distinct_count - 1")
    return group_stats.selectExpr(
        *group_keys,
        "value_count",
        "base_size",
        "distinct_count",
        "sqrt(greatest(divergence + absent * ln(2), 0) / 2) AS jensen_shannon",
        "IF(foreign_values = 0, value_count * (misfit + absent), NULL) AS chi_square",
        f"{two_proportion_z('hits', 'value_count', 'base_hits', 'base_size')} AS z",
    ).selectExpr(
        "*",
        f"IF(chi_square IS NULL, 0D, {p_value_expr}) AS chi_square_p_value",
        f"{normal_p_value('z')} AS z_p_value",
    )
