"""DuckDB reference queries for the lifecycle jobs, recomputing each curated snapshot in full."""

from tablegate.plans.drift_sql import DELIVERY_GATES
from tablegate.plans.inputs_sql import (
    COLUMNS,
    CURATED_AS_OF,
    RECORD_COLUMNS_SQL,
    VALIDATION_RESULTS,
    render_per_column,
)

_CURATED_SNAPSHOTS = f"""{CURATED_AS_OF},
states AS (
    SELECT moment, count(*) AS curated_rows, list(({RECORD_COLUMNS_SQL}) ORDER BY customer_id) AS content
    FROM curated_at GROUP BY moment),
changes AS (
    SELECT moment, curated_rows, content IS DISTINCT FROM lag(content) OVER (ORDER BY moment)
        AS is_changed
    FROM states)"""

DELIVERY_LIFECYCLE = f"""
WITH {DELIVERY_GATES},
arrivals AS (
    SELECT *, row_number() OVER (ORDER BY received_at, delivery_id) AS turn
    FROM verdicts LEFT JOIN gates ON pool = delivery_id),
moments AS (
    SELECT turn AS moment FROM arrivals WHERE is_valid AND (is_significant OR force_retrain)),
seen AS (SELECT * FROM moments JOIN arrivals ON turn <= moment),
{_CURATED_SNAPSHOTS}
SELECT delivery_id,
    CASE WHEN NOT is_valid THEN 'rejected' WHEN moment IS NULL THEN 'skipped_no_significant_drift'
        WHEN is_changed THEN 'registered' ELSE 'skipped_unchanged' END AS status,
    curated_rows,
    CASE WHEN is_changed THEN count(*) FILTER (is_changed) OVER (ORDER BY turn) END
        AS registration_no
FROM arrivals LEFT JOIN changes ON turn = moment"""

REBUILD_CHANGED_STAGES = f"""
WITH {VALIDATION_RESULTS},
moments AS (SELECT unnest([1, 2, 3, 4]) AS moment),
seen AS (SELECT * FROM moments JOIN verdicts ON moment > 2 OR received_at < DATE '2025-07-01'),
{_CURATED_SNAPSHOTS},
raw_inputs AS (
    SELECT moment,
        list((batch_name, {render_per_column("raw_#", COLUMNS)}) ORDER BY batch_name, customer_id) AS content
    FROM current_at JOIN verdicts USING (delivery_id) JOIN checked USING (delivery_id)
    WHERE is_valid GROUP BY moment),
runs AS (
    SELECT moment, curated_rows, is_changed,
        moment = 1 OR content IS DISTINCT FROM lag(content) OVER (ORDER BY moment) AS has_new_input
    FROM changes LEFT JOIN raw_inputs USING (moment))
SELECT moment AS run_no, unnest(['curate', 'profile', 'train']) AS stage,
    unnest([if(is_built, 'built', 'reused')
        FOR is_built IN [has_new_input, is_changed, is_changed OR moment = 4]]) AS action,
    curated_rows
FROM runs"""
