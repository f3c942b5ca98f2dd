"""Evaluation metrics for binary classifiers, over any number of groups of predictions.

Predictions have a ``label`` and a ``predicted_class``, where 1 is positive, and the
``probability`` of class 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablegate.functions.sql import is_true, literal
from tablegate.operators.relational import aggregate, window
from tablegate.operators.running import with_running_aggregates, sum_before
from tablegate.session import is_small
from tablegate.sources.scratch import (
    materialize,
    materialize_result,
    materialize_if_large,
)

# 1 if the probability exceeds 0.5, 0 if it does not, and null if it is null.
PREDICTED_CLASS = "bigint(probability > 0.5D) AS predicted_class"
IS_VALID_PROBABILITY = "(probability >= 0 AND probability <= 1)"

CONFUSION_COUNTS = {
    "tn": "count_if(label = 0 AND predicted_class = 0)",
    "fp": "count_if(label = 0 AND predicted_class = 1)",
    "fn": "count_if(label = 1 AND predicted_class = 0)",
    "tp": "count_if(label = 1 AND predicted_class = 1)",
}

# Metrics are compared at this precision, so floating-point summation order never breaks a tie.
_COMPARISON_DECIMALS = 12

_SCORE_BINS = 4096

_COUNTS_ABOVE_THRESHOLD = {
    "positives_above": sum_before("positives"),
    "negatives_above": sum_before("negatives"),
}

# Both AUCs are sums over descending scores. Tied rows share a threshold; a tied pair counts as 0.5.
_ROC_AUC = """try_divide(
    sum(negatives * (positives_above + positives / 2)), double(sum(positives)) * sum(negatives))"""
_PRECISION_AT_THRESHOLD = """(positives_above + positives)
    / (positives_above + positives + negatives_above + negatives)"""
_PR_AUC = f"try_divide(sum(positives * ({_PRECISION_AT_THRESHOLD})), sum(positives))"


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions with a binary label, a binary class and a probability in [0, 1]."""
    is_binary = "label IN (0, 1) AND predicted_class IN (0, 1)"
    return predictions.where(f"{is_binary} AND {IS_VALID_PROBABILITY}")


def serving_compliance(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count the predictions per group that are invalid to serve. A null probability is allowed."""
    counts = aggregate(
        predictions,
        groups,
        row_count="count(*)",
        bad_class_rows=f"count_if(NOT {is_true('predicted_class IN (0, 1)')})",
        bad_probability_rows=f"count_if(NOT {IS_VALID_PROBABILITY})",
        absent_probability_rows="count_if(probability IS NULL)",
    )
    return counts.selectExpr(
        "*", "bad_class_rows + bad_probability_rows = 0 AS is_compatible"
    )


def with_class_metrics(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to confusion counts; 0 on a zero denominator."""
    return counts.selectExpr(
        "*",
        "IF(tp = 0, 0D, tp / (tp + fp)) AS precision",
        "IF(tp = 0, 0D, tp / (tp + fn)) AS recall",
        "IF(tp = 0, 0D, 2 * tp / (2 * tp + fp + fn)) AS f1",
    )


def evaluate(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute all exact metrics per group in one pass over the predictions.

    Returns the confusion counts, ``positives``, ``negatives``, ``row_count``, ``threshold_count``,
    ``precision``, ``recall``, ``f1``, ``roc_auc`` (null unless both labels occur), ``pr_auc``
    (average precision; null without positives) and whether all probabilities are valid.
    """
    if is_small(predictions):
        return _evaluated(predictions, groups)
    # Scoring one scan with many models gives each task an unbounded number of distinct scores to
    # aggregate. Materializing them first bounds that number by the input split size.
    scores = predictions.select(*groups, "label", "predicted_class", "probability")
    return materialize_result(
        lambda: _evaluated(materialize(scores, splittable=True), groups)
    )


def _evaluated(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    counts_by_score = aggregate(
        predictions, [*groups, "probability"], **CONFUSION_COUNTS
    )
    label_counts = materialize_if_large(
        counts_by_score.selectExpr("*", "fn + tp AS positives", "tn + fp AS negatives")
    )
    totals = aggregate(
        with_running_aggregates(
            label_counts,
            groups,
            ["probability"],
            descending=True,
            **_COUNTS_ABOVE_THRESHOLD,
        ),
        groups,
        **{
            name: f"sum({name})"
            for name in [*CONFUSION_COUNTS, "positives", "negatives"]
        },
        row_count="sum(positives + negatives)",
        threshold_count="count(*)",
        roc_auc=_ROC_AUC,
        pr_auc=_PR_AUC,
        is_compatible=f"count_if(NOT {IS_VALID_PROBABILITY}) = 0",
    )
    return with_class_metrics(totals)


def estimate_ranking(
    predictions: DataFrame,
    groups: Sequence[str],
    roc_auc_error: float,
    pr_auc_error: float,
) -> DataFrame:
    """Estimate ``roc_auc`` and ``pr_auc`` within the given tolerances, per group with both labels.

    Scores are counted in a fixed number of bins, so a group of any size shrinks to a few
    thousand rows before the shuffle. Only the order within each bin is lost, and the worst-case
    error is summed over the bins. Groups whose error bound exceeds a tolerance are evaluated exactly.
    """
    counts = aggregate(
        predictions.selectExpr("*", f"floor(probability * {_SCORE_BINS}) AS bin"),
        [*groups, "bin"],
        positives="count_if(label = 1)",
        negatives="count_if(label = 0)",
        is_mixed="min(probability) < max(probability)",
    )
    bin_window = window(groups, ["bin DESC"])
    running_count_exprs = [
        f"{agg.over(bin_window)} AS {name}"
        for name, agg in _COUNTS_ABOVE_THRESHOLD.items()
    ]
    max_precision = "(positives_above + positives) / (positives_above + positives + negatives_above)"
    min_precision = (
        "(positives_above + 1) / (positives_above + 1 + negatives_above + negatives)"
    )
    estimates = aggregate(
        counts.selectExpr("*", *running_count_exprs),
        groups,
        row_count="sum(positives + negatives)",
        roc_auc=_ROC_AUC,
        pr_auc=_PR_AUC,
        is_close=f"""
            sum(IF(is_mixed, positives / 2 * negatives, 0))
                <= {literal(roc_auc_error)} * sum(positives) * sum(negatives)
            AND sum(IF(is_mixed AND positives > 0, positives * ({max_precision} - {min_precision}), 0))
                <= {literal(pr_auc_error)} * sum(positives)""",
    )
    estimates = materialize(estimates.where("roc_auc IS NOT NULL"))
    within_tolerance = estimates.where("is_close").drop("is_close")
    out_of_tolerance = estimates.where("NOT is_close")
    if out_of_tolerance.isEmpty():
        return within_tolerance
    exact_metrics = evaluate(
        predictions.join(out_of_tolerance, list(groups), "left_semi"), groups
    )
    return within_tolerance.union(exact_metrics.select(within_tolerance.columns))


def sweep_cutoffs(
    predictions: DataFrame, groups: Sequence[str], cutoff_percents: Sequence[int]
) -> DataFrame:
    """Compute metrics per group and ``cutoff_percent``, predicting positive above the cutoff.

    ``is_best`` marks the lowest cutoff with the highest F1. Rows are pre-aggregated by the highest
    cutoff that they exceed, so only those counts are exploded per cutoff.
    """
    descending_cutoffs = sorted(cutoff_percents, reverse=True)
    cases = " ".join(
        f"WHEN probability > {literal(p / 100)} THEN {p}" for p in descending_cutoffs
    )
    binned = predictions.selectExpr("*", f"CASE {cases} ELSE -1 END AS exceeded")
    bin_counts = aggregate(binned, [*groups, "label", "exceeded"], size="count(*)")
    counts = aggregate(
        bin_counts.selectExpr(
            "*", f"explode({literal(cutoff_percents)}) AS cutoff_percent"
        ),
        [*groups, "cutoff_percent"],
        tp="sum(IF(exceeded >= cutoff_percent AND label = 1, size, 0))",
        fp="sum(IF(exceeded >= cutoff_percent AND label = 0, size, 0))",
        fn="sum(IF(exceeded < cutoff_percent AND label = 1, size, 0))",
    )
    f1_window = window(groups, [f"{round_for_comparison('f1')} DESC", "cutoff_percent"])
    is_best = f"row_number() OVER ({f1_window}) = 1 AS is_best"
    return with_class_metrics(counts).selectExpr("*", is_best)


def with_rank(
    candidates: DataFrame,
    groups: Sequence[str],
    primary_metric: str,
    tiebreak_columns: Sequence[str],
) -> DataFrame:
    """Add each candidate's ``rank`` within its group, where 1 is best. Assumes small groups.

    Orders by ``primary_metric``, ROC-AUC, F1 and recall descending, then by ``tiebreak_columns``
    ascending.
    """
    metric_order = [
        f"{round_for_comparison(metric)} DESC"
        for metric in (primary_metric, "roc_auc", "f1", "recall")
    ]
    rank_window = window(groups, [*metric_order, *tiebreak_columns])
    return candidates.selectExpr("*", f"row_number() OVER ({rank_window}) AS rank")


def round_for_comparison(metric: str) -> str:
    """Return SQL that rounds a metric to the precision used for comparisons."""
    return f"round({metric}, {_COMPARISON_DECIMALS})"
