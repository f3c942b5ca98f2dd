"""DuckDB common table expressions (CTEs) for the input views shared across jobs.

These serve as an independent reference for the Spark jobs, so they restate the rules instead of
reading them from the contract, and favour clarity over performance.
"""

INTEGERS = [
    "age",
    "tenure_months",
    "support_tickets_90d",
    "late_payments_12m",
    "churned",
]
BOUNDS = {
    "age": "18 AND 100",
    "tenure_months": "0 AND 120",
    "monthly_spend": "0 AND 500",
    "support_tickets_90d": "0 AND 20",
    "late_payments_12m": "0 AND 12",
    "usage_hours_monthly": "0 AND 300",
}
CATEGORIES = {
    "plan_type": "'basic', 'standard', 'premium'",
    "region": "'north', 'south', 'east', 'west'",
}
NUMERICS = list(BOUNDS)
FEATURES = [*BOUNDS, *CATEGORIES]
COLUMNS = ["customer_id", *FEATURES, "churned"]
RECORD_COLUMNS_SQL = ", ".join(COLUMNS)
HEADER = ",".join(COLUMNS)

INTEGER = " *[+-]?[0-9]{1,18} *"
DECIMAL = r" *[+-]?[0-9]{1,18}(\.[0-9]+)?([eE][+-]?[0-9]{1,2})? *"
BLANK_PATTERN = r"[\s\p{Z}\x0B\x{85}]*"


def render_per_column(template: str, columns: list[str], separator: str = ", ") -> str:
    """Render the template for each column, replacing ``#`` with its name, and join the results."""
    return separator.join(template.replace("#", name) for name in columns)


def _typed_value_sql(name: str) -> str:
    if name not in [*NUMERICS, "churned"]:
        return f"text_{name}"
    pattern, sql_type = (INTEGER, "BIGINT") if name in INTEGERS else (DECIMAL, "DOUBLE")
    return f"if(regexp_full_match(text_{name}, '{pattern}'), trim(text_{name})::{sql_type}, NULL)"


def _cell_error_code_sql(name: str) -> str:
    if name in BOUNDS:
        violation_clause = f"{name} NOT BETWEEN {BOUNDS[name]} THEN 'out_of_range'"
    elif name in CATEGORIES:
        violation_clause = f"{name} NOT IN ({CATEGORIES[name]}) THEN 'invalid_category'"
    elif name == "churned":
        violation_clause = "churned NOT IN (0, 1) THEN 'invalid_target'"
    else:
        violation_clause = f"regexp_full_match(customer_id, '{BLANK_PATTERN}') THEN 'empty_customer_id'"
    return f"""CASE WHEN text_{name} IS NULL THEN 'null_value'
        WHEN {name} IS NULL THEN 'invalid_dtype' WHEN {violation_clause} END"""


def row_validation_ctes(raw_table: str) -> str:
    """Build the CTEs that parse and validate raw rows, ending in ``checked``.

    For each column, ``checked`` holds the typed value, the original cell (``raw_*``), the text
    with missing-value markers replaced by null (``text_*``) and the error code (``fault_*``).
    """
    text_template = "CASE WHEN # NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN # END AS text_#"
    return f"""
texts AS (
    SELECT delivery_id, row_no, {render_per_column("# AS raw_#", COLUMNS)}, {render_per_column(text_template, COLUMNS)}
    FROM {raw_table}),
parsed AS (SELECT *, {", ".join(f"{_typed_value_sql(name)} AS {name}" for name in COLUMNS)} FROM texts),
faulted AS (
    SELECT *, {", ".join(f"{_cell_error_code_sql(name)} AS fault_{name}" for name in COLUMNS)},
        tenure_months - (age::HUGEINT - 18) * 12 AS excess_months
    FROM parsed),
checked AS (
    SELECT *, coalesce({render_per_column("fault_#", COLUMNS)}) IS NULL AND excess_months <= 0 AS is_clean
    FROM faulted)"""


VALIDATED_ROWS = row_validation_ctes("delivery_rows")

VALIDATION_RESULTS = f"""{VALIDATED_ROWS},
tallies AS (
    SELECT delivery_id, count(row_no) AS row_count,
        count(*) FILTER (NOT is_clean) AS unclean_rows,
        count(customer_id) = count(DISTINCT customer_id) AS has_unique_ids
    FROM deliveries LEFT JOIN checked USING (delivery_id) GROUP BY delivery_id),
verdicts AS (
    SELECT *, date_trunc('month', received_at)::DATE AS month,
        header = '{HEADER}' AND row_count >= 50 AND unclean_rows = 0 AND has_unique_ids AS is_valid,
        row_number() OVER (PARTITION BY batch_name ORDER BY received_at DESC, delivery_id DESC) = 1
            AS is_current
    FROM deliveries JOIN tallies USING (delivery_id)),
valid_records AS (
    SELECT delivery_id, row_no, batch_name, received_at, month, is_current, {RECORD_COLUMNS_SQL}
    FROM verdicts JOIN checked USING (delivery_id) WHERE is_valid),
accepted_records AS (SELECT * FROM valid_records WHERE is_current)"""

CURATED = f"""{VALIDATION_RESULTS},
sources AS (
    SELECT {RECORD_COLUMNS_SQL}, batch_name AS source_batch FROM accepted_records
    UNION ALL SELECT {RECORD_COLUMNS_SQL}, NULL FROM baseline_customers),
curated AS (
    SELECT * FROM sources
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY source_batch DESC NULLS LAST) = 1)"""

# Point-in-time curated set for each ``moment`` in ``moments``, from its deliveries in ``seen``.
CURATED_AS_OF = f"""
current_at AS (
    SELECT moment, delivery_id FROM seen QUALIFY row_number() OVER (
        PARTITION BY moment, batch_name ORDER BY received_at DESC, delivery_id DESC) = 1),
curated_at AS (
    SELECT * FROM (
        SELECT moment, {RECORD_COLUMNS_SQL}, batch_name AS source_batch
        FROM current_at JOIN valid_records USING (delivery_id)
        UNION ALL
        SELECT unnest((SELECT list(moment) FROM moments)), {RECORD_COLUMNS_SQL}, NULL FROM baseline_customers)
    QUALIFY row_number() OVER (
        PARTITION BY moment, customer_id ORDER BY source_batch DESC NULLS LAST) = 1)"""

REGISTRY = """
loadable AS (
    SELECT * FROM model_versions
    WHERE isfinite(intercept) AND len(weights) = 13
        AND len([weight FOR weight IN weights IF isfinite(weight)]) = 13),
champions AS (
    SELECT model_name, version FROM alias_events WHERE alias = 'champion'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY set_at DESC, event_id DESC) = 1),
serving AS (SELECT * FROM champions JOIN loadable USING (model_name, version))"""

PROBABILITY = f"""1 / (1 + exp(-(intercept
    + {" + ".join(f"{name} * weights[{index}]" for index, name in enumerate(NUMERICS, 1))}
    + weights[6 + list_position([{CATEGORIES["plan_type"]}], plan_type)]
    + weights[9 + list_position([{CATEGORIES["region"]}], region)])))"""


def model_scores_sql(records_table: str, models_table: str) -> str:
    """Build a query that scores every record with every model.

    Each row includes the model's name and version, ``probability`` and ``predicted_class``.
    """
    return f"""
    SELECT *, {PROBABILITY} AS probability, (probability > 0.5)::BIGINT AS predicted_class
    FROM (SELECT *, unnest((SELECT list({models_table}) FROM {models_table}), max_depth := 2) FROM {records_table})"""


def _request_error_code_sql(name: str) -> str:
    if name in CATEGORIES:
        return f"CASE WHEN text NOT IN ({CATEGORIES[name]}) THEN 'invalid_category' END"
    non_integer_clause = " OR number != floor(number)" if name in INTEGERS else ""
    return f"""CASE WHEN number IS NULL{non_integer_clause} THEN 'invalid_type'
        WHEN number NOT BETWEEN {BOUNDS[name]} THEN 'out_of_range' END"""


# DuckDB's parser also accepts NaN, Infinity and trailing commas, which are not standard JSON.
REQUESTS = rf"""
requests AS (
    SELECT DISTINCT * EXCLUDE (body),
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{') AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
        THEN body END AS body
    FROM scoring_requests),
members AS (
    SELECT request_id, member.key AS field, member.type AS kind, member.value ->> '$' AS text,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR kind = 'VARCHAR' AND regexp_full_match(text, '{DECIMAL}')
        THEN trim(text)::DOUBLE END AS number
    FROM requests, json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY request_id, field ORDER BY member.id DESC) = 1),
request_faults AS (
    SELECT request_id, field, CASE
        WHEN field NOT IN ({render_per_column("'#'", FEATURES)}) THEN 'unexpected_field'
        WHEN coalesce(kind, 'NULL') = 'NULL' THEN 'missing_value'
        {" ".join(f"WHEN field = '{name}' THEN {_request_error_code_sql(name)}" for name in FEATURES)}
        END AS code
    FROM members FULL JOIN (
        SELECT request_id, unnest({FEATURES}) AS field FROM requests WHERE body IS NOT NULL
    ) USING (request_id, field)
    WHERE code IS NOT NULL
    UNION ALL SELECT request_id, NULL, 'invalid_body' FROM requests WHERE body IS NULL),
good_requests AS (
    SELECT request_id, requested_at, model_name, customer_id,
        date_trunc('month', requested_at)::DATE AS month,
        {render_per_column("max(number) FILTER (field = '#') AS #", NUMERICS)},
        {render_per_column("max(text) FILTER (field = '#') AS #", list(CATEGORIES))}
    FROM requests ANTI JOIN request_faults USING (request_id) JOIN members USING (request_id)
    GROUP BY ALL)"""
