"""Exact two-sample statistics between empirical cumulative distribution functions (CDFs).

Compares any number of ``groups`` in a stored histogram with the baseline histogram, or with the
baseline rows that match on the ``strata`` columns. With few groups, the baseline is replicated and
sorted together with each group. With more, each group looks up baseline statistics at its own
distinct values only, so the cost scales with the sum of the input sizes rather than their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.significance import kolmogorov_p_value
from tablegate.functions.sql import all_of, column_list, literal
from tablegate.operators.relational import aggregate, with_columns
from tablegate.operators.running import (
    group_sum,
    max_before,
    with_running_aggregates,
    sum_before,
)
from tablegate.operators.skew import with_join_hint, join_salted
from tablegate.sources.scratch import materialize, materialize_if_large

# Lower bound on the baseline standard deviation used to normalize Wasserstein distances.
MIN_STANDARD_DEVIATION = 0.001

# Above this threshold, replicating the baseline shuffles more rows than the lookup strategy.
MAX_BASELINE_COPIES = 8

# Maximum number of equal-width rank blocks used to look up baseline ranks with an equi-join.
_RANK_BLOCKS = 2**20


def order_measures(
    baseline: DataFrame,
    current: DataFrame,
    groups: Sequence[str],
    strata: Sequence[str] = (),
) -> DataFrame:
    """Compare the baseline and current CDFs of the numeric columns.

    Returns, per group and column: both sample sizes, their combined ``distinct_count``, the
    Kolmogorov-Smirnov statistic ``ks`` with its p-value, the ``area`` between the two CDFs,
    and ``wasserstein``, that area normalized by the baseline standard deviation.
    """
    baseline, current = (df.where("number IS NOT NULL") for df in (baseline, current))
    groups_df = current.select(*groups, "column_name").distinct()
    group_counts = aggregate(groups_df, [*strata, "column_name"], _copies="count(*)")
    if group_counts.where(f"_copies > {MAX_BASELINE_COPIES}").isEmpty():
        distances = _distances_by_merge(baseline, current, groups_df, strata)
    else:
        distances = _distances_by_lookup(baseline, current, groups, strata)
    area = "IF(ks = 0, 0D, greatest(area, 0D))"
    scaled_ks = "ks * sqrt(value_count / (value_count + base_size) * base_size)"
    scores = {
        "area": area,
        "wasserstein": f"{area} / {deviation_unit('deviation')}",
        "ks_p_value": kolmogorov_p_value(scaled_ks),
    }
    return with_columns(distances, scores)


def deviation_unit(deviation: str) -> str:
    """Return SQL for the lower-bounded standard deviation that normalizes the area between CDFs."""
    return f"greatest({deviation}, {literal(MIN_STANDARD_DEVIATION)})"


def _distances_by_merge(
    baseline: DataFrame, current: DataFrame, groups_df: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Compute distances from the CDF difference just before each value in the merged samples."""
    baseline_keys = [*strata, "column_name"]
    group_keys = groups_df.columns
    replicated_baseline = baseline.select(*baseline_keys, "number", "count").join(
        groups_df, baseline_keys
    )
    combined = current.selectExpr(
        *group_keys, "number", "count", "0L AS base_count"
    ).union(replicated_baseline.selectExpr(*group_keys, "number", "0L", "count"))
    steps = with_running_aggregates(
        materialize_if_large(combined),
        group_keys,
        ["number", "count"],
        below=sum_before("count"),
        size=group_sum("count"),
        base_below=sum_before("base_count"),
        base_size=group_sum("base_count"),
        base_mass=group_sum("base_count * number"),
        last_number=max_before("number"),
    )
    cdf_diff = (
        "IF(number > last_number, abs(below / size - base_below / base_size), 0D)"
    )
    return aggregate(
        steps.where("base_size > 0"),
        group_keys,
        value_count="sum(count)",
        base_size="sum(base_count)",
        distinct_count="count_if(number IS DISTINCT FROM last_number)",
        ks=f"max({cdf_diff})",
        area=f"sum({cdf_diff} * (number - last_number))",
        deviation="sqrt(sum(base_count / base_size * pow(number - base_mass / base_size, 2)))",
    )


def _distances_by_lookup(
    baseline: DataFrame,
    current: DataFrame,
    groups: Sequence[str],
    strata: Sequence[str],
) -> DataFrame:
    """Compute distances by looking up the baseline CDF at each group's own values only.

    Between consecutive values of a group, its CDF is constant at ``level`` while the
    baseline CDF F increases. The area over that interval is derived from the integral of F at
    both endpoints and, if F crosses ``level`` within the interval, at the crossing point.
    """
    baseline_keys = [*strata, "column_name"]
    group_keys = [*groups, "column_name"]
    baseline_cdf = _build_baseline_cdf(baseline, current, strata)
    key_counts = baseline_cdf.selectExpr(*baseline_keys, "number", "lookups AS size")
    # F and its integral are non-decreasing, so the max over preceding rows is the previous value.
    ranked = with_running_aggregates(
        join_salted(
            current,
            baseline_cdf,
            [*baseline_keys, "number"],
            key_counts,
            salt=column_list(group_keys),
        ),
        group_keys,
        ["number"],
        sized_like=current,
        below=sum_before("count"),
        size=group_sum("count"),
        last_number=max_before("number"),
        last_share=max_before("share_through"),
        last_integral=max_before("integral"),
    )
    steps = ranked.selectExpr("*", "below / size AS level")
    area_before = """CASE
        WHEN below = 0 THEN integral
        WHEN block < 0 THEN abs(integral - last_integral - level * (number - last_number))
        ELSE integral + last_integral - 2 * crossing.integral
             - level * (number + last_number - 2 * crossing.number) END"""
    distances = aggregate(
        _with_crossings(steps, baseline_cdf, baseline_keys),
        group_keys,
        value_count="sum(count)",
        base_size="max(base_size)",
        distinct_count="max(base_distinct) + count_if(base_count = 0)",
        ks="max(greatest(share_below - level, (below + count) / size - share_through))",
        area=f"sum({area_before} + IF(below + count = size, area_above, 0))",
    )
    return distances.join(
        aggregate(baseline_cdf, baseline_keys, deviation="sqrt(sum(variance_part))"),
        baseline_keys,
        "left",
    )


def _build_baseline_cdf(
    baseline: DataFrame, current: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Evaluate the baseline CDF and its integral at every value in either sample.

    ``lookups`` counts the groups containing each value, saving the salted join a counting pass.
    """
    baseline_keys = [*strata, "column_name"]
    combined = baseline.selectExpr(
        *baseline_keys, "number", "count", "0 AS lookups"
    ).union(current.selectExpr(*baseline_keys, "number", "0", "1"))
    totals = with_running_aggregates(
        materialize_if_large(
            aggregate(
                combined,
                [*baseline_keys, "number"],
                count="sum(count)",
                lookups="sum(lookups)",
            )
        ),
        baseline_keys,
        ["number"],
        below=sum_before("count"),
        mass_below=sum_before("count * number"),
        size=group_sum("count"),
        mass=group_sum("count * number"),
        base_distinct=group_sum("least(count, 1)"),
    )
    baseline_cdf = totals.where("size > 0").selectExpr(
        *baseline_keys,
        "number",
        "lookups",
        "count AS base_count",
        "size AS base_size",
        "base_distinct",
        f"least(base_distinct, {_RANK_BLOCKS}) AS blocks",
        "below / size AS share_below",
        "(below + count) / size AS share_through",
        "(below * number - mass_below) / size AS integral",
        "IF(below < size, (mass - mass_below - (size - below) * number) / size, 0) AS area_above",
        "IF(count > 0, count / size * pow(number - mass / size, 2), 0) AS variance_part",
    )
    return materialize(baseline_cdf)


def _with_crossings(
    steps: DataFrame, baseline_cdf: DataFrame, column: Sequence[str]
) -> DataFrame:
    """Add the point where the baseline CDF crosses each step's ``level``, and its rank ``block``.

    Most steps have no crossing. They get a hashed negative block to avoid skew in the join.
    """
    block = """IF(last_share < level AND level < share_below, floor(level * blocks),
        -1 - shiftrightunsigned(xxhash64(number, below, size), 1)) AS block"""
    crossing_candidates = baseline_cdf.where("base_count > 0").selectExpr(
        *(f"{name} AS _{name}" for name in column),
        "explode(sequence(floor(share_below * blocks), floor(share_through * blocks))) AS _block",
        "struct(number, integral, share_below, share_through) AS crossing",
    )
    same_block = all_of(f"{name} = _{name}" for name in [*column, "block"])
    crosses_level = "crossing.share_below < level AND level <= crossing.share_through"
    join_condition = F.expr(f"{same_block} AND {crosses_level}")
    return steps.selectExpr("*", block).join(
        with_join_hint(crossing_candidates), join_condition, "left"
    )
