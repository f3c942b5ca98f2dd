"""Jobs that score records with the champion models and monitor model performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.customers import CUSTOMERS
from tablegate.functions.sql import all_of, is_true, literal
from tablegate.models import serving
from tablegate.models.scoring import MODEL_KEY
from tablegate.operators import metrics
from tablegate.operators.deliveries import get_delivery_records
from tablegate.operators.records import select_features_and_label
from tablegate.operators.relational import aggregate
from tablegate.operators.requests import distinct_requests
from tablegate.plans.inputs import Inputs, month_of
from tablegate.session import run_concurrently
from tablegate.settings import PromotionPolicy
from tablegate.sources.store import Store
from tablegate.workspace.predictions import score_new_requests, publish_record_scores

CHURN_PROBABILITY = "probability AS churn_probability"
RESPONSE_COLUMNS = (
    *("request_id", "model_name", "status"),
    *("predicted_class", CHURN_PROBABILITY, "model_version", "model_alias"),
)


def score_requests(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Validate logged requests and score the valid ones with the requested model's champion."""
    inputs = Inputs(spark, data_dir)
    champions = inputs.registry().load_champions()
    responses_df = score_new_requests(
        Store(spark, workspace), inputs.requests, champions
    )
    return responses_df.selectExpr(*RESPONSE_COLUMNS)


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level validation errors for each rejected request."""
    parsed_df = distinct_requests(Inputs(spark, data_dir).requests, CUSTOMERS)
    return parsed_df.where("NOT is_good").selectExpr("request_id", "inline(errors)")


def score_curated_customers(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Score every curated customer with each champion and store the churn predictions."""
    inputs = Inputs(spark, data_dir)
    customers_df, champions = run_concurrently(
        spark, inputs.curated, inputs.registry().load_champions
    )
    return publish_record_scores(
        Store(spark, workspace), customers_df, champions
    ).selectExpr(
        "model_name",
        "customer_id",
        "model_version",
        CHURN_PROBABILITY,
        "predicted_class",
    )


def score_as_of_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each valid request with the champion as of its request time, for auditing."""
    inputs = Inputs(spark, data_dir)
    requests_df = inputs.good_requests("model_name", "requested_at")
    return serving.score_requests_as_of(requests_df, inputs.registry()).selectExpr(
        "request_id", *MODEL_KEY, CHURN_PROBABILITY, "predicted_class"
    )


def shadow_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many live predictions each non-champion version would change if promoted."""
    inputs = Inputs(spark, data_dir)
    differences_df = serving.shadow_differences(
        inputs.good_requests("model_name"), inputs.registry()
    )
    return differences_df.withColumnRenamed("model_version", "version")


def late_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the champions on live requests using delayed labels from later deliveries."""
    inputs = Inputs(spark, data_dir)
    accepted_df, champions = run_concurrently(
        spark, inputs.accepted, inputs.registry().load_champions
    )
    requests_df = inputs.good_requests("model_name", "customer_id", "requested_at")
    scored_df = champions.score(requests_df, ["model_name"]).where(
        "model_version IS NOT NULL"
    )
    records_df = get_delivery_records(
        accepted_df, inputs.rows, CUSTOMERS, "received_at"
    )
    joined_df = serving.with_delayed_labels(
        scored_df.select(
            "request_id", "model_name", "customer_id", "requested_at", "predicted_class"
        ),
        records_df.withColumnRenamed(CUSTOMERS.target, "label"),
        CUSTOMERS.key,
    )
    counts_df = aggregate(
        joined_df.select("*", month_of("requested_at")),
        ["model_name", "month"],
        scored_count="count(*)",
        labelled_count="count(label)",
        **metrics.CONFUSION_COUNTS,
    )
    return metrics.with_class_metrics(counts_df).drop("precision", "recall")


def champion_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's holdout metrics by plan and region to see where it underperforms."""
    inputs = Inputs(spark, data_dir)
    segment_cols = CUSTOMERS.categoricals
    holdout_df = select_features_and_label(inputs.holdout, CUSTOMERS)
    champions = inputs.registry().load_champions()
    return serving.metrics_by_segment(holdout_df, champions, segment_cols).selectExpr(
        *("model_name", *segment_cols, "row_count", "positives AS churned_count"),
        *("roc_auc", "f1", "recall"),
    )


def champion_on_deliveries(
    spark: SparkSession, data_dir: str, policy: PromotionPolicy = PromotionPolicy()
) -> DataFrame:
    """Evaluate each champion on every accepted delivery to detect degradation caused by drift."""
    inputs = Inputs(spark, data_dir)
    group_cols = ["delivery_id", *MODEL_KEY]
    accepted_df, champions = run_concurrently(
        spark, inputs.accepted, inputs.registry().load_champions
    )
    records_df = select_features_and_label(
        get_delivery_records(accepted_df, inputs.rows, CUSTOMERS),
        CUSTOMERS,
        "delivery_id",
    )
    meets_minimums_expr = all_of(
        is_true(f"{metrics.round_for_comparison(metric)} >= {literal(minimum)}")
        for metric, minimum in policy.minimums.items()
    )
    metrics_df = metrics.evaluate(champions.score_with_each(records_df), group_cols)
    return metrics_df.selectExpr(
        *group_cols,
        "row_count",
        *policy.minimums,
        f"{meets_minimums_expr} AS meets_minimums",
    )
