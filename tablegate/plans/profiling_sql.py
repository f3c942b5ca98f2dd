"""DuckDB reference queries for the exact profiling jobs."""

from tablegate.plans.inputs_sql import (
    CATEGORIES,
    VALIDATED_ROWS,
    COLUMNS,
    CURATED,
    NUMERICS,
    RECORD_COLUMNS_SQL,
    render_per_column,
)

STATISTICS = """min(number) AS minimum, max(number) AS maximum, avg(number) AS mean,
    median(number) AS median, stddev_pop(number) AS standard_deviation"""

_UNION = " UNION ALL "

PROFILE_TRAINING_SET = f"""
WITH {CURATED},
numbers AS (
    {render_per_column("SELECT '#' AS column_name, #::DOUBLE AS number FROM curated", NUMERICS, _UNION)}),
summaries AS (SELECT column_name, {STATISTICS} FROM numbers GROUP BY column_name)
SELECT * FROM summaries
    UNPIVOT (value FOR statistic IN (minimum, maximum, mean, median, standard_deviation))
UNION ALL SELECT '*', 'row_count', count(*) FROM curated
UNION ALL SELECT '*', 'feature_count', 8
UNION ALL SELECT '*', 'duplicate_row_count', count(*) - count(DISTINCT ({RECORD_COLUMNS_SQL})) FROM curated
UNION ALL {render_per_column("SELECT '#', 'missing_count', count(*) - count(#) FROM curated", COLUMNS, _UNION)}
UNION ALL {
    render_per_column(
        "SELECT '#', 'count:' || #, count(*) FROM curated GROUP BY #",
        [*CATEGORIES, "churned"],
        _UNION,
    )
}"""

_MISSING_COUNTS_TEMPLATE = """
SELECT delivery_id, '#' AS column_name, count(*) AS row_count,
    count(*) FILTER (fault_# = 'null_value') AS missing_count,
    count(*) FILTER (fault_# = 'invalid_dtype') AS unreadable_count
FROM checked GROUP BY delivery_id"""

PROFILE_MISSING = f"WITH {VALIDATED_ROWS} {render_per_column(_MISSING_COUNTS_TEMPLATE, COLUMNS, _UNION)}"

_NUMERIC_VALUES_TEMPLATE = (
    "SELECT delivery_id, '#' AS column_name, #::DOUBLE AS number FROM checked"
)

PROFILE_NUMERIC = f"""
WITH {VALIDATED_ROWS}
SELECT delivery_id, column_name, count(*) AS value_count, {STATISTICS}
FROM ({render_per_column(_NUMERIC_VALUES_TEMPLATE, NUMERICS, _UNION)}) WHERE number IS NOT NULL GROUP BY ALL"""

_FREQUENCIES_TEMPLATE = """
SELECT delivery_id, '#' AS column_name, # AS category, count(*) AS row_count,
    fault_# IS NULL AS is_allowed
FROM checked GROUP BY ALL"""

PROFILE_FREQUENCIES = f"WITH {VALIDATED_ROWS} {render_per_column(_FREQUENCIES_TEMPLATE, list(CATEGORIES), _UNION)}"

TARGET_DISTRIBUTION = f"""
WITH {VALIDATED_ROWS}
SELECT delivery_id, churned AS label, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY delivery_id) AS share
FROM checked WHERE churned IS NOT NULL GROUP BY delivery_id, churned"""

PROFILE_DUPLICATES = f"""
WITH {VALIDATED_ROWS}
SELECT delivery_id, count(*) AS row_count,
    count(*) - count(DISTINCT ({render_per_column("text_#", COLUMNS)})) AS duplicate_row_count,
    count(customer_id) - count(DISTINCT customer_id) AS duplicate_customer_count
FROM checked GROUP BY delivery_id"""
