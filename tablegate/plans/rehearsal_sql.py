"""DuckDB reference queries for the drift and violation injection jobs."""

from tablegate.plans.drift_sql import drift_gate_ctes
from tablegate.plans.inputs_sql import VALIDATION_RESULTS


def _inject_drift_sql(strength: str) -> str:
    return f"""* REPLACE (
    round(least(monthly_spend + 125 * {strength}, 500), 2) AS monthly_spend,
    least(support_tickets_90d + floor(4 * {strength})::BIGINT, 20) AS support_tickets_90d,
    round(greatest(usage_hours_monthly - 75 * {strength}, 0), 2) AS usage_hours_monthly)"""


INJECT_DRIFT = f"SELECT {_inject_drift_sql('1')} FROM baseline_customers"

INJECT_VIOLATIONS = f"""
WITH {VALIDATION_RESULTS},
marked AS (
    SELECT *, ['category', 'range', 'duplicate_key'][row_number() OVER in_file] AS planted,
        first_value(customer_id) OVER in_file AS first_id
    FROM valid_records WINDOW in_file AS (PARTITION BY delivery_id ORDER BY row_no))
SELECT delivery_id, row_no, if(planted = 'duplicate_key', first_id, customer_id) AS customer_id,
    if(planted = 'range', 17, age) AS age,
    if(planted = 'category', 'unsupported-region', region) AS region, planted
FROM marked"""

_DRIFTED_HOLDOUT = f"""SELECT {_inject_drift_sql("pool / 100")}
    FROM (SELECT *, unnest([0, 2, 10, 25, 100]) AS pool FROM holdout_customers)"""

DRIFT_GATE_REHEARSAL = f"""
WITH {drift_gate_ctes(_DRIFTED_HOLDOUT)}
SELECT pool AS strength_percent, drifted_count, drifted_features, is_significant FROM gates"""
