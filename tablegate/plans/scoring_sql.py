"""DuckDB reference queries for the scoring and monitoring jobs."""

from tablegate.plans.evaluation_sql import (
    CONFUSION_COUNTS,
    F1,
    classification_metrics_ctes,
)
from tablegate.plans.inputs_sql import (
    CURATED,
    PROBABILITY,
    REGISTRY,
    REQUESTS,
    VALIDATION_RESULTS,
    model_scores_sql,
)

RESPONSES = f"""{REGISTRY}, {REQUESTS},
scored AS (
    SELECT good_requests.*, version AS model_version, {PROBABILITY} AS churn_probability,
        (churn_probability > 0.5)::BIGINT AS predicted_class
    FROM good_requests JOIN serving USING (model_name)),
answers AS (
    SELECT requests.*, model_version, churn_probability, predicted_class, CASE
        WHEN request_id IN (SELECT request_id FROM request_faults) THEN 'refused'
        WHEN model_version IS NULL THEN 'unavailable' ELSE 'scored' END AS status
    FROM requests LEFT JOIN scored USING (request_id))"""

SCORE_REQUESTS = f"""
WITH {RESPONSES}
SELECT request_id, model_name, status, predicted_class, churn_probability, model_version,
    CASE WHEN status = 'scored' THEN 'champion' END AS model_alias
FROM answers"""

REQUEST_ERRORS = f"WITH {REQUESTS} SELECT * FROM request_faults"

SCORE_CURATED_CUSTOMERS = f"""
WITH {CURATED}, {REGISTRY}
SELECT model_name, customer_id, version AS model_version, probability AS churn_probability,
    predicted_class
FROM ({model_scores_sql("curated", "serving")})"""

SCORE_AS_OF_REQUEST_TIME = f"""
WITH {REGISTRY}, {REQUESTS},
assigned AS (
    SELECT *, (
        SELECT version FROM alias_events AS event
        WHERE event.model_name = asked.model_name AND alias = 'champion' AND set_at <= requested_at
        ORDER BY set_at DESC, event_id DESC LIMIT 1) AS version
    FROM good_requests AS asked)
SELECT request_id, model_name, version AS model_version, {PROBABILITY} AS churn_probability,
    (churn_probability > 0.5)::BIGINT AS predicted_class
FROM assigned LEFT JOIN loadable USING (model_name, version)"""

SHADOW_SCORE_COMPARISON = f"""
WITH {RESPONSES},
shadowed AS (
    SELECT *, {PROBABILITY} AS shadow FROM scored JOIN loadable USING (model_name)
    WHERE version != model_version)
SELECT model_name, version, model_version AS champion_version, count(*) AS request_count,
    count(*) FILTER (shadow > 0.5 AND predicted_class = 0) AS newly_flagged,
    count(*) FILTER (shadow <= 0.5 AND predicted_class = 1) AS newly_cleared,
    avg(abs(shadow - churn_probability)) AS mean_abs_difference,
    max(abs(shadow - churn_probability)) AS max_abs_difference
FROM shadowed GROUP BY ALL"""

LATE_LABEL_METRICS = f"""
WITH {VALIDATION_RESULTS}, {RESPONSES},
matched AS (
    SELECT *, (
        SELECT churned FROM accepted_records AS later
        WHERE later.customer_id = scored.customer_id AND received_at > requested_at
        ORDER BY received_at, delivery_id LIMIT 1) AS churned
    FROM scored)
SELECT model_name, month, count(*) AS scored_count, count(churned) AS labelled_count,
    {CONFUSION_COUNTS}, {F1}
FROM matched GROUP BY model_name, month"""

_BY_SEGMENT = f"""
    SELECT model_name, churned, probability, predicted_class,
        unnest([plan_type, plan_type, 'all', 'all']) AS plan_type,
        unnest([region, 'all', region, 'all']) AS region
    FROM ({model_scores_sql("holdout_customers", "serving")})"""

CHAMPION_METRICS_BY_SEGMENT = f"""
WITH {REGISTRY}, {classification_metrics_ctes(_BY_SEGMENT, "model_name, plan_type, region")}
SELECT model_name, plan_type, region, row_count, positives AS churned_count, roc_auc, f1, recall
FROM measured"""

CHAMPION_ON_DELIVERIES = f"""
WITH {VALIDATION_RESULTS}, {REGISTRY},
{classification_metrics_ctes(model_scores_sql("accepted_records", "serving"), "delivery_id, model_name, version")}
SELECT delivery_id, model_name, version AS model_version, row_count, roc_auc, f1, recall,
    coalesce(round(roc_auc, 12) >= 0.80 AND round(f1, 12) >= 0.70 AND round(recall, 12) >= 0.65,
        false) AS meets_minimums
FROM measured"""
