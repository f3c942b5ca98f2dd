"""DuckDB reference queries for the exact evaluation jobs."""

CONFUSION_COUNTS = """
    count(*) FILTER (churned = 0 AND predicted_class = 0) AS tn,
    count(*) FILTER (churned = 0 AND predicted_class = 1) AS fp,
    count(*) FILTER (churned = 1 AND predicted_class = 0) AS fn,
    count(*) FILTER (churned = 1 AND predicted_class = 1) AS tp"""

F1 = "if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1"

_CLASS_METRICS = f"""
    if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall, {F1}"""


def classification_metrics_ctes(predictions: str, group_keys: str) -> str:
    """Build CTEs ending in ``measured``, which holds all classification metrics per group.

    ROC-AUC is computed from the mean rank of the positive examples.
    """
    return f"""
ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank,
        avg(churned) OVER (PARTITION BY {group_keys} ORDER BY probability DESC) AS precision_here
    FROM ({predictions}) WINDOW upward AS (PARTITION BY {group_keys} ORDER BY probability)),
measured AS (
    SELECT {group_keys}, count(*) AS row_count, {CONFUSION_COUNTS}, {_CLASS_METRICS},
        fn + tp AS positives, tn + fp AS negatives, count(DISTINCT probability) AS threshold_count,
        (avg(mean_rank) FILTER (churned = 1) - (positives + 1) / 2) / nullif(negatives, 0)
            AS roc_auc,
        avg(precision_here) FILTER (churned = 1) AS pr_auc
    FROM ranked GROUP BY {group_keys})"""


_VALID_PREDICTIONS = """FROM validation_scores
    WHERE churned IN (0, 1) AND predicted_class IN (0, 1) AND probability BETWEEN 0 AND 1"""

RUN_METRICS = classification_metrics_ctes(_VALID_PREDICTIONS, "run_id")

ELIGIBLE_RUNS = f"""{RUN_METRICS},
competing AS (
    FROM candidate_runs JOIN measured USING (run_id)
    WHERE failure IS NULL AND roc_auc IS NOT NULL)"""

TIE_BREAKERS = """
    round(roc_auc, 12) DESC, round(f1, 12) DESC, round(recall, 12) DESC, algorithm, run_id"""

CONFUSION_METRICS = f"""
WITH {RUN_METRICS}
SELECT run_id, tn, fp, fn, tp, negatives AS retained_count, positives AS churned_count,
    "precision", recall, f1
FROM measured"""

ROC_AUC = (
    f"WITH {RUN_METRICS} SELECT run_id, positives, negatives, roc_auc FROM measured"
)

AVERAGE_PRECISION = f"""
WITH {RUN_METRICS} SELECT run_id, positives, threshold_count, pr_auc FROM measured"""

CUTOFF_SWEEP = f"""
WITH flagged AS (
    SELECT run_id, churned, cutoff_percent::INT AS cutoff_percent,
        (probability > cutoff_percent / 100)::INT AS predicted_class
    FROM (SELECT *, unnest(range(5, 100, 5)) AS cutoff_percent {_VALID_PREDICTIONS})),
swept AS (
    SELECT run_id, cutoff_percent, {CONFUSION_COUNTS}, {_CLASS_METRICS}
    FROM flagged GROUP BY run_id, cutoff_percent)
SELECT run_id, cutoff_percent, tp, fp, fn, "precision", recall, f1,
    row_number() OVER (PARTITION BY run_id ORDER BY round(f1, 12) DESC, cutoff_percent) = 1
        AS is_best
FROM swept"""

SELECT_BEST_CANDIDATE = f"""
WITH {ELIGIBLE_RUNS},
entries AS (
    SELECT *, unnest(['roc_auc', 'pr_auc', 'f1', 'precision', 'recall']) AS primary_metric,
        unnest([roc_auc, pr_auc, f1, "precision", recall]) AS selected_value
    FROM competing)
SELECT training_id, primary_metric, run_id, algorithm, selected_value,
    count(*) OVER (PARTITION BY training_id, primary_metric) AS candidate_count
FROM entries
QUALIFY row_number() OVER (
    PARTITION BY training_id, primary_metric
    ORDER BY round(selected_value, 12) DESC, {TIE_BREAKERS}) = 1"""

SCORING_OUTPUT_CHECK = """
SELECT run_id, count(*) AS row_count,
    count(*) FILTER (predicted_class IS NULL OR predicted_class NOT IN (0, 1)) AS bad_class_rows,
    count(*) FILTER (isnan(probability) OR probability < 0 OR probability > 1)
        AS bad_probability_rows,
    count(*) - count(probability) AS absent_probability_rows,
    bad_class_rows = 0 AND bad_probability_rows = 0 AS is_compatible
FROM validation_scores GROUP BY run_id"""
