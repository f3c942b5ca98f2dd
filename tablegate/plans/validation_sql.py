"""DuckDB SQL equivalents of the validation jobs."""

from tablegate.plans.inputs_sql import (
    VALIDATED_ROWS,
    COLUMNS,
    VALIDATION_RESULTS,
    render_per_column,
)

_HEADER_ERRORS = f"""
sent AS (
    SELECT delivery_id, column_name, count(*) AS times, min(place) AS place,
        list_position({COLUMNS}, column_name) AS due
    FROM (
        SELECT delivery_id, unnest(string_split(header, ',')) AS column_name,
            generate_subscripts(string_split(header, ','), 1) AS place
        FROM deliveries)
    GROUP BY delivery_id, column_name),
header_faults AS (
    SELECT delivery_id, 'missing_column' AS code, column_name, 1::BIGINT AS failure_count
    FROM (SELECT delivery_id, unnest({COLUMNS}) AS column_name FROM deliveries)
    ANTI JOIN sent USING (delivery_id, column_name)
    UNION ALL
    SELECT delivery_id, 'unexpected_column', column_name, times - (due IS NOT NULL)::INT
    FROM sent WHERE due IS NULL OR times > 1
    UNION ALL
    SELECT delivery_id, 'incorrect_column_order', NULL, count(*) FROM (
        SELECT delivery_id FROM sent WHERE due IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY delivery_id ORDER BY place)
            != rank() OVER (PARTITION BY delivery_id ORDER BY due))
    GROUP BY delivery_id)"""

_CELL_ERRORS_TEMPLATE = """SELECT delivery_id, row_no, '#' AS column_name, fault_# AS code,
    raw_# AS cell_text FROM checked WHERE fault_# IS NOT NULL"""

_CELL_ERRORS = f"""
cell_faults AS (
    SELECT * FROM ({render_per_column(_CELL_ERRORS_TEMPLATE, COLUMNS, " UNION ALL ")})
    SEMI JOIN sent USING (delivery_id, column_name))"""

DUPLICATE_COUNTS = f"""
copies AS (
    SELECT delivery_id, row_no, raw_customer_id AS customer_id, is_clean,
        nullif(count(text_customer_id) OVER (PARTITION BY delivery_id, text_customer_id), 0)
            AS key_copies,
        count(*) OVER (PARTITION BY delivery_id, {render_per_column("text_#", COLUMNS)}) AS row_copies
    FROM checked)"""

_ISSUES = f"""{VALIDATION_RESULTS}, {_HEADER_ERRORS}, {_CELL_ERRORS}, {DUPLICATE_COUNTS},
failures AS (
    SELECT delivery_id, code, column_name,
        'row=' || row_no || ', value=' || if(code = 'null_value', '<null>', cell_text) AS example
    FROM cell_faults
    UNION ALL
    SELECT delivery_id, 'duplicate_customer_id', 'customer_id',
        'row=' || row_no || ', value=' || customer_id
    FROM copies WHERE key_copies > 1
    UNION ALL
    SELECT delivery_id, 'duplicate_rows', NULL, 'row=' || row_no FROM copies WHERE row_copies > 1
    UNION ALL
    SELECT delivery_id, 'tenure_inconsistent_with_age', NULL, 'row=' || row_no
    FROM checked WHERE excess_months > 0),
issues AS (
    SELECT delivery_id, code, column_name, count(*) AS failure_count,
        array_to_string(list_sort(list(example))[1:10], ' | ') AS examples
    FROM failures SEMI JOIN deliveries USING (delivery_id) GROUP BY ALL
    UNION ALL SELECT *, NULL FROM header_faults
    UNION ALL
    SELECT delivery_id, 'minimum_batch_size', NULL, 1, NULL FROM verdicts WHERE row_count < 50)"""

INGEST_AND_ROUTE_DELIVERIES = f"""
WITH {VALIDATION_RESULTS}
SELECT batch_name, delivery_id, if(is_valid, 'accepted', 'rejected') AS zone, row_count,
    count(DISTINCT customer_id) AS customer_count
FROM verdicts LEFT JOIN checked USING (delivery_id) WHERE is_current GROUP BY ALL"""

HEADER_VIOLATIONS = f"WITH {_HEADER_ERRORS} SELECT * FROM header_faults"

CELL_VIOLATIONS = (
    f"WITH {VALIDATED_ROWS}, {_HEADER_ERRORS}, {_CELL_ERRORS} SELECT * FROM cell_faults"
)

DUPLICATE_VIOLATIONS = f"""
WITH {VALIDATED_ROWS}, {DUPLICATE_COUNTS}
SELECT * EXCLUDE (is_clean) FROM copies WHERE key_copies > 1 OR row_copies > 1"""

TENURE_AGE_VIOLATIONS = f"""
WITH {VALIDATED_ROWS}
SELECT delivery_id, row_no, age, tenure_months, try_cast(excess_months AS BIGINT) AS excess_months
FROM checked WHERE checked.excess_months > 0"""

VALIDATION_ISSUES = f"WITH {_ISSUES} SELECT * FROM issues"

VALIDATION_SUMMARY = f"""
WITH {_ISSUES}
SELECT delivery_id, row_count, len(string_split(header, ',')) AS column_count, unclean_rows,
    row_count < 50 AS is_too_small, count(code) AS issue_count, is_valid
FROM verdicts LEFT JOIN issues USING (delivery_id) GROUP BY ALL"""

MONTHLY_QUALITY_TREND = f"""
WITH {VALIDATION_RESULTS}
SELECT month, count(*) AS delivery_count, count(*) FILTER (NOT is_valid) AS rejected_count,
    rejected_count / delivery_count AS rejection_rate, count(was_valid) AS redelivery_count,
    count(*) FILTER (is_valid AND NOT was_valid) AS repaired_count,
    sum(row_count)::BIGINT AS row_count, sum(unclean_rows)::BIGINT AS unclean_rows,
    sum(if(is_valid, 0, row_count - unclean_rows))::BIGINT AS clean_rows_rejected
FROM (
    SELECT *,
        lag(is_valid) OVER (PARTITION BY batch_name ORDER BY received_at, delivery_id) AS was_valid
    FROM verdicts)
GROUP BY month"""

_UNCHANGED_COLUMNS = [name for name in COLUMNS if name != "plan_type"]

RULE_CHANGE_IMPACT = f"""
WITH {VALIDATION_RESULTS},
proposed AS (
    SELECT delivery_id, count(*) AS clean_rows FROM checked
    WHERE coalesce({render_per_column("fault_#", _UNCHANGED_COLUMNS)}) IS NULL AND excess_months <= 0
        AND late_payments_12m <= 11
        AND plan_type IN ('basic', 'standard', 'premium', 'family', 'student')
    GROUP BY delivery_id)
SELECT delivery_id, is_valid AS valid_now,
    list_sort(string_split(header, ',')) = {sorted(COLUMNS)} AND row_count >= 40
        AND row_count = coalesce(clean_rows, 0) AND has_unique_ids AS valid_proposed,
    unclean_rows AS unclean_now, row_count - coalesce(clean_rows, 0) AS unclean_proposed
FROM verdicts LEFT JOIN proposed USING (delivery_id)"""
