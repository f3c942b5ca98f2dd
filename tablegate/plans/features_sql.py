"""DuckDB reference queries for the jobs that prepare training data."""

from tablegate.plans.inputs_sql import (
    CATEGORIES,
    VALIDATED_ROWS,
    COLUMNS,
    CURATED,
    HEADER,
    NUMERICS,
    render_per_column,
)

TRAINING_PRECHECK = f"""
WITH {VALIDATED_ROWS}
SELECT delivery_id, count(row_no) AS row_count, count(*) FILTER (churned = 0) AS retained_count,
    count(*) FILTER (churned = 1) AS churned_count,
    CASE WHEN header != '{HEADER}' THEN 'wrong_columns' WHEN row_count = 0 THEN 'empty'
        WHEN bool_or({render_per_column("text_# IS NULL", COLUMNS, " OR ")}) THEN 'null_values'
        WHEN count(fault_churned) > 0 OR retained_count = 0 OR churned_count = 0 THEN 'bad_labels'
        ELSE 'ok' END AS verdict
FROM deliveries LEFT JOIN checked USING (delivery_id) GROUP BY delivery_id, header"""

_SCALED = """(held.# - (SELECT avg(#) FROM baseline_customers))
    / (SELECT coalesce(nullif(stddev_pop(#), 0), 1) FROM baseline_customers) AS #"""


def _one_hot_sql(column: str, categories: list[str]) -> str:
    is_known = f"held.{column} IN (SELECT {column} FROM baseline_customers)"
    return render_per_column(
        f"(held.{column} = '#' AND {is_known})::INT AS {column}_#", categories
    )


FEATURE_MATRIX = f"""
SELECT customer_id, {render_per_column(_SCALED, NUMERICS)},
    {_one_hot_sql("plan_type", ["basic", "premium", "standard"])},
    {_one_hot_sql("region", ["east", "north", "south", "west"])}
FROM holdout_customers AS held"""

_VOCABULARY = "(SELECT list_sort(list(DISTINCT #)) FROM baseline_customers) AS #_words"
_ONE_HOT_BITS = (
    "array_to_string([if(word = #, '1', '0') FOR word IN #_words], '') AS #_bits"
)

ONE_HOT_UNSEEN = f"""
SELECT delivery_id, row_no, {render_per_column(_ONE_HOT_BITS, list(CATEGORIES))}
FROM (SELECT *, {render_per_column(_VOCABULARY, list(CATEGORIES))} FROM delivery_rows)"""

CLASS_WEIGHTS = f"""
WITH {CURATED}
SELECT customer_id, churned,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY churned)) AS weight
FROM curated"""
