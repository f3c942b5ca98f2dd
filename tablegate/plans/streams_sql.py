"""DuckDB reference queries for the streaming jobs' final state after all input has arrived."""

from tablegate.plans.curation_sql import CURATE_TRAINING_SET
from tablegate.plans.drift_sql import DELIVERY_GATES
from tablegate.plans.inputs_sql import VALIDATED_ROWS
from tablegate.plans.scoring_sql import RESPONSES
from tablegate.plans.validation_sql import DUPLICATE_COUNTS

STREAM_INGEST_DELIVERIES = f"""
WITH {DELIVERY_GATES}
SELECT delivery_id, row_count, is_valid,
    if(is_current, if(is_valid, 'accepted', 'rejected'), 'replaced') AS zone,
    drift_share, is_significant
FROM verdicts LEFT JOIN gates ON pool = delivery_id"""

STREAM_CURATED_UPSERT = CURATE_TRAINING_SET

STREAM_ROW_VALIDATION = f"""
WITH {VALIDATED_ROWS}, {DUPLICATE_COUNTS}
SELECT delivery_id, count(*) AS row_count, count(*) FILTER (NOT is_clean) AS unclean_rows,
    count(*) FILTER (key_copies > 1) AS repeated_id_rows,
    row_count >= 50 AND unclean_rows = 0 AND repeated_id_rows = 0 AS rows_pass
FROM copies GROUP BY delivery_id"""

STREAM_SCORE_REQUESTS = f"""
WITH {RESPONSES}
SELECT request_id, model_name, customer_id, model_version, churn_probability, predicted_class
FROM scored"""

STREAM_REQUEST_MONITOR = f"""
WITH {RESPONSES}
SELECT requested_at::DATE AS day, model_name, count(*) AS request_count,
    count(*) FILTER (status = 'refused') AS refused_count,
    count(*) FILTER (status = 'scored') AS scored_count,
    count(*) FILTER (predicted_class = 1) AS flagged_count,
    avg(churn_probability) AS mean_probability
FROM answers GROUP BY ALL"""
