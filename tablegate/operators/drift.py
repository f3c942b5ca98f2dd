"""Detect which columns have drifted from the baseline and whether the drift is significant.

Both inputs are materialized histograms. Only features count toward significance. Label drift is
only reported, because a change in outcomes alone says nothing about the inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablegate.contract import Contract
from tablegate.errors import ConfigurationError, InvalidDataError
from tablegate.functions.significance import normal_p_value, two_proportion_z
from tablegate.functions.sql import (
    first_matching_label,
    is_in,
    column_list,
    literal,
    quoted,
)
from tablegate.operators.histogram import build_histogram
from tablegate.operators.order_distances import order_measures
from tablegate.operators.relational import aggregate, union_all
from tablegate.operators.share_distances import share_measures
from tablegate.session import collect_bounded
from tablegate.settings import DRIFT_TESTS, DriftPolicy
from tablegate.sources.scratch import materialize

_MAX_COLUMNS = 10_000

# Map each drift method to the column that holds its score.
_NUMERIC_SCORE_COLUMNS = {"ks": "ks_p_value", "wasserstein": "wasserstein"}
_CATEGORICAL_SCORE_COLUMNS = {
    "chi_square": "chi_square_p_value",
    "z_test": "z_p_value",
    "jensen_shannon": "jensen_shannon",
}


def feature_counts(
    df: DataFrame, contract: Contract, group_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a histogram of the features, excluding categorical grouping columns."""
    categorical = [name for name in contract.categoricals if name not in group_by]
    return materialize(build_histogram(df, group_by, contract.numerics, categorical))


def record_counts(
    df: DataFrame, contract: Contract, group_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a histogram of the features and the label."""
    categorical = [*contract.categoricals, contract.target]
    return materialize(build_histogram(df, group_by, contract.numerics, categorical))


def column_distances(
    baseline: DataFrame,
    current: DataFrame,
    group_by: Sequence[str] = (),
    strata: Sequence[str] = (),
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Compute ``value_count``, ``distance`` and ``is_drifted`` per group and column.

    Uses Wasserstein distance for numeric columns and Jensen-Shannon distance for the others.
    """
    common_columns = [*group_by, "column_name", "value_count"]
    category_counts = [df.where("category IS NOT NULL") for df in (baseline, current)]
    numeric_metrics = order_measures(baseline, current, group_by, strata)
    categorical_metrics = share_measures(*category_counts, group_by, strata)
    return (
        numeric_metrics.selectExpr(*common_columns, "wasserstein AS distance")
        .union(categorical_metrics.selectExpr(*common_columns, "jensen_shannon"))
        .selectExpr("*", f"{policy.is_far('distance')} AS is_drifted")
    )


def column_verdicts(
    baseline: DataFrame,
    current: DataFrame,
    group_by: Sequence[str] = (),
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Return ``method``, ``score``, ``threshold`` and ``is_drifted`` per group and column.

    ==========================  ==============  ==============
    combined distinct values    small baseline  large baseline
    ==========================  ==============  ==============
    high-cardinality numeric    ks              wasserstein
    otherwise, more than two    chi_square      jensen_shannon
    one or two                  z_test          jensen_shannon
    ==========================  ==============  ==============

    The policy can override the method per column. A test's score is its p-value, which indicates
    drift below the threshold; a distance indicates drift at or above the threshold.
    """
    column_stats = aggregate(
        baseline, ["column_name"], size="sum(count)", numbers="count(number)"
    )
    methods_by_column = {
        name: _select_drift_methods(name, baseline_size, numeric_cardinality, policy)
        for name, baseline_size, numeric_cardinality in collect_bounded(
            column_stats, _MAX_COLUMNS, "compared columns"
        )
    }
    if not methods_by_column:
        raise InvalidDataError("the baseline has no values to compare with")
    method_cases = [
        f"WHEN {literal(name)} THEN {first_matching_label(methods)}"
        for name, methods in methods_by_column.items()
    ]
    method_expr = f"CASE column_name {' '.join(method_cases)} END AS method"

    comparisons = []
    for compute_metrics, score_columns in (
        (order_measures, _NUMERIC_SCORE_COLUMNS),
        (share_measures, _CATEGORICAL_SCORE_COLUMNS),
    ):
        column_names = [
            name
            for name, methods in methods_by_column.items()
            if methods.keys() & score_columns.keys()
        ]
        used_methods = [
            m
            for m in score_columns
            if any(m in methods for methods in methods_by_column.values())
        ]
        if column_names:
            histograms = [
                df.where(is_in("column_name", column_names))
                for df in (baseline, current)
            ]
            score_cases = " ".join(
                f"WHEN '{m}' THEN {score_columns[m]}" for m in used_methods
            )
            comparisons.append(
                compute_metrics(*histograms, group_by)
                .selectExpr("*", method_expr)
                .where(is_in("method", used_methods))
                .selectExpr(
                    *group_by,
                    "column_name",
                    "method",
                    f"CASE method {score_cases} END AS score",
                )
            )
    is_test = is_in("method", DRIFT_TESTS)
    p_value_threshold, distance_threshold = map(
        literal, (policy.p_value_threshold, policy.distance_threshold)
    )
    return union_all(comparisons).selectExpr(
        "*",
        f"double(IF({is_test}, {p_value_threshold}, {distance_threshold})) AS threshold",
        f"IF({is_test}, {policy.is_unlikely('score')}, {policy.is_far('score')}) AS is_drifted",
    )


def with_significance(
    drift_results: DataFrame,
    contract: Contract,
    group_by: Sequence[str] = (),
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Add each group's ``drift_share`` and ``is_significant`` to its per-column drift results."""
    gate_results = evaluate_drift_gate(drift_results, contract, group_by, policy)
    return gate_results.selectExpr(
        *group_by, "inline(columns)", "drift_share", "is_significant"
    )


def evaluate_drift_gate(
    drift_results: DataFrame,
    contract: Contract,
    group_by: Sequence[str] = (),
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Aggregate each group's per-column drift results into a retraining decision.

    Returns ``drifted_features`` in contract order, ``drifted_count``, ``drift_share`` and
    ``is_significant``. ``columns`` holds the per-column results, also in contract order.
    """
    detail_columns = column_list(
        name for name in drift_results.columns if name not in group_by
    )
    position = f"array_position({literal(contract.names)}, column_name)"
    indexed_result = (
        f"struct({position} AS position, struct({detail_columns}) AS verdict)"
    )
    is_drifted_feature = f"v.is_drifted AND {is_in('v.column_name', contract.features)}"
    return (
        aggregate(
            drift_results,
            group_by,
            columns=f"sort_array(collect_list({indexed_result})).verdict",
        )
        .selectExpr(
            "*",
            f"filter(columns, v -> {is_drifted_feature}).column_name AS drifted_features",
        )
        .selectExpr("*", "bigint(size(drifted_features)) AS drifted_count")
        .selectExpr("*", f"drifted_count / {len(contract.features)} AS drift_share")
        .selectExpr(
            "*", f"drift_share >= {literal(policy.significant_share)} AS is_significant"
        )
    )


def distances_from_previous(counts: DataFrame, period: str, previous: str) -> DataFrame:
    """Compute ``column_distances`` between each period and the latest earlier one with data."""
    # One row per calendar period, so this unpartitioned window stays tiny.
    lag_expr = f"lag({period}) OVER (ORDER BY {period}) AS {previous}"
    period_pairs = (
        counts.select(period).distinct().selectExpr(period, lag_expr).dropna()
    )
    baseline = counts.withColumnRenamed(period, previous)
    current = counts.join(period_pairs, period)
    return column_distances(
        baseline, materialize(current), [period, previous], [previous]
    )


def rate_tests(
    baseline: DataFrame, current: DataFrame, column: str, group_by: Sequence[str]
) -> DataFrame:
    """Run a two-proportion z-test of a 0/1 column against the baseline for each group of rows."""
    flag = quoted(column)
    count_exprs = {
        "hits": f"count_if({flag} = 1)",
        "value_count": f"count_if({flag} IN (0, 1))",
    }
    baseline_hits, baseline_size = map(
        literal, aggregate(baseline, [], **count_exprs).first()
    )
    return (
        aggregate(current, group_by, **count_exprs)
        .where("value_count > 0")
        .selectExpr(
            *group_by,
            "value_count",
            f"{baseline_hits} / {baseline_size} AS baseline_rate",
            "hits / value_count AS current_rate",
            f"{two_proportion_z('hits', 'value_count', baseline_hits, baseline_size)} AS z",
        )
        .selectExpr("*", f"{normal_p_value('z')} AS p_value")
    )


def label_distribution(
    counts: DataFrame, contract: Contract, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``distribution``, a map from each allowed label to its proportion."""
    labels = [literal(str(label)) for label in contract[contract.target].allowed]
    map_entries = [
        f"{label}, sum(IF(category = {label}, count, 0)) / sum(count)"
        for label in labels
    ]
    label_counts = counts.where(f"column_name = {literal(contract.target)}")
    return aggregate(
        label_counts, group_by, distribution=f"map({', '.join(map_entries)})"
    )


def _select_drift_methods(
    column: str, baseline_size: int, numeric_cardinality: int, policy: DriftPolicy
) -> dict[str, str]:
    """Map a column's candidate drift methods to SQL conditions; the first match applies.

    ``numeric_cardinality`` is the column's distinct count in the baseline, or 0 if not numeric.
    """
    if override := policy.methods.get(column):
        if override in _NUMERIC_SCORE_COLUMNS and not numeric_cardinality:
            raise ConfigurationError(
                f"{override} cannot compare the categories of {column}"
            )
        return {override: "true"}
    if baseline_size <= policy.largest_tested_baseline:
        numeric_method = "ks"
        categorical_methods = {"chi_square": "distinct_count > 2", "z_test": "true"}
    else:
        numeric_method = "wasserstein"
        categorical_methods = {"jensen_shannon": "true"}
    if numeric_cardinality > policy.few_values:
        return {numeric_method: "true"}
    return (
        {numeric_method: f"distinct_count > {policy.few_values}", **categorical_methods}
        if numeric_cardinality
        else categorical_methods
    )
