"""Test classification metrics and candidate ranking."""

import numpy as np
import pytest

from tablegate.operators import metrics
from tablegate.plans import evaluation, evaluation_sql
from tests.builders import materialize_rows
from tests.support import index_rows_by_key, compute_pairwise_auc, run_sql


def predictions(spark, runs):
    rows = [
        (name, int(label), float(score))
        for name, (labels, scores) in runs.items()
        for label, score in zip(labels, scores, strict=True)
    ]
    df = materialize_rows(spark, rows, "run string, label bigint, probability double")
    return df.selectExpr("*", metrics.PREDICTED_CLASS)


def test_metrics_match_known_values(spark):
    runs = {
        "perfect": ([0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9]),
        "tied": ([0, 0, 1, 1, 0, 1], [0.1, 0.4, 0.4, 0.8, 0.7, 0.3]),
        "constant": ([0, 0, 0, 1], [0.5] * 4),
        "no positives": ([0, 0], [0.2, 0.9]),
    }
    metrics_df = metrics.evaluate(predictions(spark, runs), ["run"])
    actual = index_rows_by_key(
        metrics_df.select("run", "roc_auc", "pr_auc", "precision", "recall", "f1"),
        "run",
    )
    assert actual["perfect"][1:] == (1, 1, 1, 1, 1)
    assert actual["tied"][1:] == pytest.approx((11 / 18, 0.7, 1 / 2, 1 / 3, 0.4))
    assert actual["constant"][1:] == (0.5, 0.25, 0, 0, 0)
    assert actual["no positives"][1:] == (None, None, 0, 0, 0)


def test_approx_auc_is_within_tolerance_when_scores_share_one_bin(spark):
    rng = np.random.default_rng(0)
    scores = rng.random(3000)
    labels = rng.random(3000) < scores
    runs = {"spread": (labels, scores), "crowded": (labels, 0.5 + scores * 1e-6)}
    actual = metrics.estimate_ranking(
        predictions(spark, runs), ["run"], 0.002, 0.01
    ).collect()
    exact_auc = compute_pairwise_auc(labels, scores)
    assert [row.roc_auc for row in actual] == pytest.approx(
        [exact_auc, exact_auc], abs=0.002
    )


def test_approx_metrics_for_stored_runs_are_within_tolerance(spark, data_dir):
    _, expected = run_sql(
        f"""WITH {evaluation_sql.RUN_METRICS}
        SELECT run_id, row_count, roc_auc, pr_auc FROM measured WHERE roc_auc IS NOT NULL""",
        data_dir,
    )
    actual = index_rows_by_key(
        evaluation.approx_ranking_metrics(spark, data_dir), "run_id"
    )
    assert len(actual) == len(expected)
    for run_id, row_count, roc_auc, pr_auc in expected:
        assert actual[run_id].row_count == row_count
        assert actual[run_id].roc_auc == pytest.approx(roc_auc, abs=0.002)
        assert actual[run_id].pr_auc == pytest.approx(pr_auc, abs=0.01)


def test_rank_breaks_ties_by_secondary_metrics_then_name(spark):
    rows = [
        ("first", 0.9, 0.1, 0.1, 0.1),
        ("by f1", 0.8, 0.7, 0.6, 0.1),
        ("a by name", 0.8, 0.7, 0.5, 0.3),
        ("b by name", 0.8 + 1e-15, 0.7, 0.5, 0.1 + 0.2),
    ]
    schema = "name string, pr_auc double, roc_auc double, f1 double, recall double"
    ranked_df = metrics.with_rank(
        materialize_rows(spark, rows[::-1], schema), [], "pr_auc", ["name"]
    )
    assert [row.name for row in ranked_df.orderBy("rank").collect()] == [
        row[0] for row in rows
    ]
