"""Jobs that evaluate candidate runs from their stored validation predictions.

Except for the output check, they use only predictions with binary classes and a valid
probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.functions.sql import literal
from tablegate.operators import metrics
from tablegate.operators.relational import aggregate, melt
from tablegate.plans.inputs import Inputs
from tablegate.settings import METRICS

PER_RUN = ["run_id"]

CUTOFF_PERCENTS = range(5, 100, 5)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, class counts, precision, recall and F1."""
    predictions = Inputs(spark, data_dir).usable_predictions()
    counts = aggregate(predictions, PER_RUN, **metrics.CONFUSION_COUNTS)
    totals = counts.selectExpr(
        "*", "tn + fp AS retained_count", "fn + tp AS churned_count"
    )
    return metrics.with_class_metrics(totals)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve, counting tied pairs as 0.5."""
    run_metrics = metrics.evaluate(
        Inputs(spark, data_dir).usable_predictions(), PER_RUN
    )
    return run_metrics.select("run_id", "positives", "negatives", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact average precision as a stepwise sum, without interpolation."""
    run_metrics = metrics.evaluate(
        Inputs(spark, data_dir).usable_predictions(), PER_RUN
    )
    return run_metrics.select("run_id", "positives", "threshold_count", "pr_auc")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC within 0.002 and average precision within 0.01, without a per-run sort."""
    predictions = Inputs(spark, data_dir).usable_predictions()
    return metrics.estimate_ranking(
        predictions, PER_RUN, roc_auc_error=0.002, pr_auc_error=0.01
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and cutoff, and flag the cutoff with the best F1."""
    predictions = Inputs(spark, data_dir).usable_predictions()
    return metrics.sweep_cutoffs(predictions, PER_RUN, CUTOFF_PERCENTS)


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best candidate run per training job for each possible primary metric."""
    inputs = Inputs(spark, data_dir)
    run_metrics = metrics.evaluate(inputs.usable_predictions(), PER_RUN).where(
        "roc_auc IS NOT NULL"
    )
    candidates = (
        inputs.table("candidate_runs")
        .where("failure IS NULL")
        .join(run_metrics, PER_RUN)
    )
    metric_exprs = [
        {"primary_metric": literal(name), "selected_value": name} for name in METRICS
    ]
    unpivoted = melt(
        candidates, ["training_id", "run_id", "algorithm", *METRICS], metric_exprs
    )
    partition_keys = ["training_id", "primary_metric"]
    return (
        metrics.with_rank(
            unpivoted, partition_keys, "selected_value", ["algorithm", "run_id"]
        )
        .withColumn(
            "candidate_count", F.count("*").over(Window.partitionBy(partition_keys))
        )
        .where("rank = 1")
        .select(
            *partition_keys, "run_id", "algorithm", "selected_value", "candidate_count"
        )
    )


def scoring_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run outputs the binary classes and valid probabilities serving requires."""
    return metrics.serving_compliance(Inputs(spark, data_dir).predictions, PER_RUN)
