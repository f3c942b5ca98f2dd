"""The results of the drift jobs, in DuckDB SQL.

Unlike the jobs, it lays the whole baseline beside every group and follows the textbook formulas.
"""

from tablegate.plans.inputs_sql import (
    CATEGORIES,
    VALIDATED_ROWS,
    CURATED,
    FEATURES,
    NUMERICS,
    REQUESTS,
    VALIDATION_RESULTS,
    render_per_column,
)

_CATEGORICALS = list(CATEGORIES)
_CATEGORICALS_WITH_LABEL = [*CATEGORIES, "churned"]
_BASELINE = "SELECT 0 AS stratum, * FROM baseline_customers"


def _chi_square_tail(statistic: str, degrees: str) -> str:
    term = f"({degrees} / 2 + k) * ln({statistic} / 2) - {statistic} / 2"
    return f"""CASE WHEN {degrees} = 0 OR {statistic} = 0 THEN 1
        WHEN {statistic} IS NULL OR {statistic} > 400 THEN 0
        ELSE 1 - list_sum([exp({term} - lgamma({degrees} / 2 + k + 1)) FOR k IN range(600)]) END"""


def _reported_p_value_sql(p_value: str) -> str:
    return f"if({p_value} < 1e-6, 0, {p_value}) AS {p_value}"


def drift_metrics_ctes(
    baseline: str, current: str, numerics: list[str], categoricals: list[str]
) -> str:
    """``measures``: every statistic per ``pool`` of ``current`` and column.

    Each pool is compared with the rows of ``baseline`` that have its ``stratum``.
    """
    number = "{column_name: '#', number: #::DOUBLE, category: NULL::TEXT}, "
    category = "{column_name: '#', number: NULL::DOUBLE, category: #::TEXT}, "
    cells = render_per_column(number, numerics, "") + render_per_column(
        category, categoricals, ""
    )
    values = f"unnest([{cells}], recursive := true)"
    counted = "WHERE isfinite(number) OR category IS NOT NULL GROUP BY ALL"
    return f"""
base_counts AS (
    SELECT *, count(*) AS expected FROM (SELECT stratum, {values} FROM ({baseline})) {counted}),
pool_counts AS (
    SELECT *, count(*) AS seen FROM (SELECT pool, stratum, {values} FROM ({current})) {counted}),
aligned AS (
    SELECT pool, stratum, column_name, number, category,
        coalesce(sum(expected), 0) AS expected, coalesce(sum(seen), 0) AS seen
    FROM (
        SELECT * FROM pool_counts UNION ALL BY NAME
        SELECT * FROM (SELECT DISTINCT pool, stratum FROM pool_counts)
        JOIN base_counts USING (stratum))
    GROUP BY ALL),
shares AS (
    SELECT *, sum(expected) OVER whole AS n, sum(seen) OVER whole AS m,
        expected / n AS p, seen / m AS q, sum(expected * number) OVER whole / n AS mean,
        abs(sum(expected) OVER so_far / n - sum(seen) OVER so_far / m) AS gap,
        lead(number) OVER so_far - number AS width
    FROM aligned
    WINDOW whole AS (PARTITION BY pool, column_name),
        so_far AS (PARTITION BY pool, column_name ORDER BY number)),
sums AS (
    SELECT pool, stratum, column_name, n::BIGINT AS base_size, m::BIGINT AS value_count,
        count(*) AS distinct_count, count(number) > 0 AS is_numeric, max(gap) AS ks,
        ks * sqrt(n * m / (n + m)) AS t,
        coalesce(sum(gap * width), 0) / greatest(sqrt(sum(p * (number - mean) ** 2)), 0.001)
            AS wasserstein,
        sqrt(greatest(0, sum(if(p > 0, p * ln(2 * p / (p + q)), 0)
            + if(q > 0, q * ln(2 * q / (p + q)), 0))) / 2) AS jensen_shannon,
        CASE WHEN min(p) > 0 THEN sum((seen - p * m) ** 2 / nullif(p * m, 0)) END AS chi_square,
        arg_max(p, (number, category)) AS top_p, arg_max(q, (number, category)) AS top_q,
        (top_p * n + top_q * m) / (n + m) AS pooled,
        if(count(*) = 1, 0, (top_q - top_p) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))) AS z
    FROM shares WHERE n > 0 AND m > 0 GROUP BY pool, stratum, column_name, n, m),
tails AS (
    SELECT *, if(is_numeric, wasserstein, jensen_shannon) AS distance,
        if(t < 0.2, 1, list_sum([2 * (-1) ** (j - 1) * exp(-2 * (j * t) ** 2)
            FOR j IN range(1, 101)])) AS ks_p,
        {_chi_square_tail("chi_square", "(distinct_count - 1)")} AS chi_square_p,
        {_chi_square_tail("z * z", "1")} AS z_p
    FROM sums),
measures AS (
    SELECT * REPLACE ({_reported_p_value_sql("ks_p")}, {_reported_p_value_sql("chi_square_p")}, {_reported_p_value_sql("z_p")})
    FROM tails)"""


def drift_gate_ctes(current: str, named_method: str = "NULL") -> str:
    """``column_verdicts`` of each pool against the baseline, and the ``gates`` that follow."""
    pools = f"SELECT 0 AS stratum, * FROM ({current})"
    return f"""{drift_metrics_ctes(_BASELINE, pools, NUMERICS, _CATEGORICALS_WITH_LABEL)},
column_verdicts AS (
    SELECT *, is_numeric AND distinct_count > 5 AS is_continuous,
        CASE WHEN {named_method} IS NOT NULL THEN {named_method}
            WHEN base_size > 1000 THEN if(is_continuous, 'wasserstein', 'jensen_shannon')
            WHEN is_continuous THEN 'ks' WHEN distinct_count > 2 THEN 'chi_square'
            ELSE 'z_test' END AS method,
        CASE method WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN jensen_shannon
            WHEN 'ks' THEN ks_p WHEN 'chi_square' THEN chi_square_p ELSE z_p END AS score,
        method IN ('wasserstein', 'jensen_shannon') AS is_distance,
        if(is_distance, 0.1, 0.05)::DOUBLE AS threshold,
        if(is_distance, score >= threshold, score < threshold) AS is_drifted
    FROM measures),
gates AS (
    SELECT pool, count(*) FILTER (is_drifted) AS drifted_count, drifted_count / 8 AS drift_share,
        coalesce(string_agg(column_name, ',' ORDER BY list_position({FEATURES}, column_name))
            FILTER (is_drifted), '') AS drifted_features,
        drifted_count >= 2 AS is_significant
    FROM column_verdicts WHERE column_name != 'churned' GROUP BY pool)"""


_ALL_DELIVERIES = "SELECT delivery_id AS pool, 0 AS stratum, * FROM checked"
_NUMERIC_METRICS = (
    f"{VALIDATED_ROWS}, {drift_metrics_ctes(_BASELINE, _ALL_DELIVERIES, NUMERICS, [])}"
)
_CATEGORICAL_METRICS = f"{VALIDATED_ROWS}, {drift_metrics_ctes(_BASELINE, _ALL_DELIVERIES, [], _CATEGORICALS)}"

_VALID_DELIVERIES = "SELECT delivery_id AS pool, * FROM valid_records"

DELIVERY_GATES = f"{VALIDATION_RESULTS}, {drift_gate_ctes(_VALID_DELIVERIES)}"

_DRIFT_REPORT_SELECT = """
SELECT delivery_id, column_name, method, score, threshold, is_drifted, drift_share, is_significant
FROM column_verdicts JOIN gates USING (pool) JOIN verdicts ON pool = delivery_id WHERE is_current"""

DRIFT_REPORT = f"WITH {DELIVERY_GATES} {_DRIFT_REPORT_SELECT}"

_METHOD_OVERRIDE_EXPR = """CASE column_name
    WHEN 'age' THEN 'ks' WHEN 'usage_hours_monthly' THEN 'ks'
    WHEN 'monthly_spend' THEN 'wasserstein' WHEN 'support_tickets_90d' THEN 'jensen_shannon'
    WHEN 'plan_type' THEN 'chi_square' WHEN 'churned' THEN 'z_test' END"""

DRIFT_METHOD_OVERRIDES = f"""
WITH {VALIDATION_RESULTS}, {drift_gate_ctes(_VALID_DELIVERIES, _METHOD_OVERRIDE_EXPR)} {_DRIFT_REPORT_SELECT}"""

DRIFT_GATE = f"""
WITH {DELIVERY_GATES}
SELECT delivery_id, row_count, drifted_count, drift_share, drifted_features,
    if(is_valid, if(is_significant, 'retrain', 'skip'), 'reject') AS decision
FROM verdicts LEFT JOIN gates ON pool = delivery_id"""

DRIFT_TARGET = f"""
WITH {DELIVERY_GATES}
SELECT delivery_id, 1 - top_p AS baseline_share_0, top_p AS baseline_share_1,
    1 - top_q AS current_share_0, top_q AS current_share_1, method, score, is_drifted
FROM column_verdicts JOIN verdicts ON pool = delivery_id
WHERE is_current AND column_name = 'churned'"""

DRIFT_KS = f"""
WITH {_NUMERIC_METRICS}
SELECT pool AS delivery_id, column_name, value_count, ks AS statistic, ks_p AS p_value,
    ks_p < 0.05 AS is_drifted
FROM measures"""

DRIFT_WASSERSTEIN = f"""
WITH {_NUMERIC_METRICS}
SELECT pool AS delivery_id, column_name, value_count, distance, distance >= 0.1 AS is_drifted
FROM measures"""

DRIFT_CHI_SQUARE = f"""
WITH {_CATEGORICAL_METRICS}
SELECT pool AS delivery_id, column_name, distinct_count - 1 AS degrees_of_freedom,
    chi_square AS statistic, chi_square_p AS p_value, chi_square_p < 0.05 AS is_drifted
FROM measures"""

DRIFT_JENSEN_SHANNON = f"""
WITH {_CATEGORICAL_METRICS}
SELECT pool AS delivery_id, column_name, distinct_count AS category_count, distance,
    distance >= 0.1 AS is_drifted
FROM measures"""

DRIFT_Z_TEST = f"""
WITH {VALIDATED_ROWS}, {drift_metrics_ctes(_BASELINE, f"{_ALL_DELIVERIES} WHERE churned IN (0, 1)", [], ["churned"])}
SELECT pool AS delivery_id, value_count, top_p AS baseline_rate, top_q AS current_rate, z,
    z_p AS p_value, z_p < 0.05 AS is_drifted
FROM measures"""

CURATED_DRIFT = f"""
WITH {CURATED},
{drift_metrics_ctes(_BASELINE, "SELECT 0 AS pool, 0 AS stratum, * FROM curated", NUMERICS, _CATEGORICALS_WITH_LABEL)}
SELECT column_name, distance, distance >= 0.1 AS is_drifted,
    count(*) FILTER (distance >= 0.1 AND column_name != 'churned') OVER () >= 2 AS is_significant
FROM measures"""

_REGION_GROUPS = """SELECT {quarter: date_trunc('quarter', received_at)::DATE, region: region}
    AS pool, region AS stratum, * FROM accepted_records"""
_REGION_BASELINES = "SELECT region AS stratum, * FROM baseline_customers"

DRIFT_BY_REGION = f"""
WITH {VALIDATION_RESULTS}, {drift_metrics_ctes(_REGION_BASELINES, _REGION_GROUPS, NUMERICS, ["plan_type"])}
SELECT pool.quarter, pool.region, column_name, value_count AS row_count, distance,
    distance >= 0.1 AS is_drifted
FROM measures"""

_MONTH_GROUPS = (
    "SELECT month AS pool, * FROM accepted_records JOIN months USING (month)"
)
_MONTH_BASELINES = "SELECT month AS stratum, * FROM accepted_records"

DRIFT_MONTH_OVER_MONTH = f"""
WITH {VALIDATION_RESULTS},
months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS stratum FROM accepted_records GROUP BY month),
{drift_metrics_ctes(_MONTH_BASELINES, _MONTH_GROUPS, NUMERICS, _CATEGORICALS)}
SELECT pool AS month, column_name, stratum AS previous_month, value_count AS row_count, distance,
    distance >= 0.1 AS is_drifted
FROM measures"""

_REQUEST_GROUPS = f"SELECT month AS pool, 0 AS stratum, {render_per_column('#', FEATURES)} FROM good_requests"

REQUEST_DRIFT_MONTHLY = f"""
WITH {REQUESTS}, {drift_metrics_ctes(_BASELINE, _REQUEST_GROUPS, NUMERICS, _CATEGORICALS)}
SELECT pool AS month, column_name, value_count AS request_count, distance,
    distance >= 0.1 AS is_drifted,
    count(*) FILTER (distance >= 0.1) OVER (PARTITION BY pool) >= 2 AS is_significant
FROM measures"""
