"""DuckDB reference queries for the curation jobs."""

from tablegate.plans.inputs_sql import (
    COLUMNS,
    CURATED,
    CURATED_AS_OF,
    FEATURES,
    RECORD_COLUMNS_SQL,
    VALIDATION_RESULTS,
    render_per_column,
)

CURATE_TRAINING_SET = f"WITH {CURATED} SELECT * FROM curated"

CURATION_SUMMARY = f"""
WITH {CURATED}
SELECT count(DISTINCT source_batch) + 1 AS source_count, count(*) AS input_row_count,
    count(DISTINCT customer_id) AS output_row_count,
    input_row_count - output_row_count AS duplicate_customer_count
FROM sources"""

CURATION_SOURCE_LINEAGE = f"""
WITH {CURATED},
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY source_batch NULLS FIRST) - 1 AS source_order
    FROM sources),
placed AS (
    SELECT source_order, source_batch AS batch_name,
        source_order = max(source_order) OVER (PARTITION BY customer_id) AS is_kept,
        source_order = min(source_order) OVER (PARTITION BY customer_id) AS is_new
    FROM numbered)
SELECT source_order, batch_name, delivery_id, count(*) AS input_rows,
    count(*) FILTER (is_kept) AS kept_rows, count(*) FILTER (is_new) AS new_customers
FROM placed LEFT JOIN (FROM verdicts WHERE is_current) USING (batch_name) GROUP BY ALL"""

CURATED_UPSERT = f"""
WITH {VALIDATION_RESULTS},
months AS (SELECT month, row_number() OVER (ORDER BY month) AS moment FROM verdicts GROUP BY month),
moments AS (SELECT moment FROM months UNION ALL SELECT 0),
seen AS (SELECT moment, verdicts.* FROM months JOIN verdicts ON verdicts.month <= months.month),
{CURATED_AS_OF}
SELECT month, count(*) FILTER (earlier.customer_id IS NULL) AS inserted,
    count(*) FILTER ({render_per_column("earlier.# != later.#", COLUMNS, " OR ")}) AS updated,
    count(*) FILTER (later.customer_id IS NULL) AS deleted, count(later.customer_id) AS row_count
FROM curated_at AS later
FULL JOIN curated_at AS earlier
    ON earlier.moment + 1 = later.moment AND earlier.customer_id = later.customer_id
JOIN months ON months.moment = coalesce(later.moment, earlier.moment + 1)
GROUP BY month"""

CURATED_HISTORY = f"""
WITH {VALIDATION_RESULTS},
states AS (SELECT *, row_number() OVER (ORDER BY received_at, delivery_id) AS state FROM verdicts),
moments AS (SELECT state AS moment FROM states UNION ALL SELECT 0),
seen AS (SELECT * FROM moments JOIN states ON state <= moment),
{CURATED_AS_OF},
suppliers AS (
    SELECT moment, batch_name AS source_batch, delivery_id
    FROM current_at JOIN verdicts USING (delivery_id)),
runs AS (
    SELECT *,
        moment - row_number() OVER (PARTITION BY customer_id, delivery_id ORDER BY moment) AS run
    FROM curated_at LEFT JOIN suppliers USING (moment, source_batch))
SELECT {RECORD_COLUMNS_SQL}, delivery_id, min(moment) AS from_state,
    nullif(max(moment), (SELECT count(*) FROM deliveries)) + 1 AS to_state
FROM runs GROUP BY {RECORD_COLUMNS_SQL}, delivery_id, run"""

CURATED_VERSION_DIFF = f"""
WITH {CURATED},
moments AS (SELECT DATE '2025-07-01' AS moment),
seen AS (SELECT * FROM moments JOIN verdicts ON received_at < moment),
{CURATED_AS_OF}
SELECT customer_id,
    CASE WHEN earlier.age IS NULL THEN 'added' WHEN later.age IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    nullif(concat_ws(',', {render_per_column("CASE WHEN earlier.# != later.# THEN '#' END", COLUMNS)}), '')
        AS changed_columns,
    earlier.source_batch AS old_batch, later.source_batch AS new_batch
FROM curated_at AS earlier FULL JOIN curated AS later USING (customer_id)
WHERE change != 'changed' OR changed_columns IS NOT NULL"""

HOLDOUT_OVERLAP = f"""
WITH {CURATED}
SELECT customer_id, source_batch, curated.churned = held.churned AS same_label,
    {render_per_column("curated.# = held.#", FEATURES, " AND ")} AS same_features
FROM curated JOIN holdout_customers AS held USING (customer_id)"""

REDELIVERY_CHANGES = f"""
WITH {VALIDATION_RESULTS},
moments AS (SELECT unnest(['first', 'all']) AS moment),
seen AS (
    SELECT 'first' AS moment, * FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY batch_name ORDER BY received_at, delivery_id) = 1
    UNION ALL SELECT 'all', * FROM verdicts),
{CURATED_AS_OF},
states AS (SELECT moment, customer_id, source_batch, ({RECORD_COLUMNS_SQL}) AS record FROM curated_at)
SELECT customer_id, CASE WHEN earlier.moment IS NULL THEN 'insert'
    WHEN later.moment IS NULL THEN 'delete' WHEN earlier.record != later.record THEN 'update'
    WHEN earlier.source_batch IS DISTINCT FROM later.source_batch THEN 'relabel' END AS action,
    later.source_batch
FROM (FROM states WHERE moment = 'first') earlier
FULL JOIN (FROM states WHERE moment = 'all') later USING (customer_id)
WHERE action IS NOT NULL"""
