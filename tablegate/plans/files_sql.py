"""DuckDB reference queries for the CSV and data versioning jobs."""

from tablegate.plans.inputs_sql import (
    COLUMNS,
    CURATED,
    HEADER,
    NUMERICS,
    row_validation_ctes,
    render_per_column,
)

# Tokenize each file into fields, keeping the trailing comma or line ending. Malformed quoting
# leaves unmatched text, which marks the file as unparsable.
_PARSED_FILES = rf"""
cut AS (
    SELECT file_id, regexp_replace(content, '^\x{{FEFF}}', '') || chr(13) || chr(10) AS text,
        regexp_extract_all(text, '("([^"]|"")*"|([^",\n][^,\n]*?)??)(,|\r?\n)') AS pieces
    FROM csv_files),
pieces AS (
    SELECT file_id, place, regexp_replace(piece, '(,|\r?\n)$', '') AS written,
        count(*) FILTER (ends_with(piece, chr(10))) OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM (
        SELECT file_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM cut WHERE array_to_string(pieces, '') = text)),
records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 2 AS row_no,
        list(if(written[1] = '"', replace(written[2:-2], '""', '"'), written) ORDER BY place)
            AS fields
    FROM pieces GROUP BY file_id, line HAVING count(*) > 1 OR max(written) != ''),
parsable AS (
    SELECT file_id, count(*) - 1 AS row_count, max(fields) FILTER (row_no = -1) AS header
    FROM records GROUP BY file_id HAVING max(len(fields)) = len(header)),
file_rows AS (
    SELECT file_id AS delivery_id, row_no,
        {render_per_column("fields[list_position(header, '#')] AS #", COLUMNS)}
    FROM records JOIN parsable USING (file_id) WHERE row_no >= 0),
{row_validation_ctes("file_rows")}"""

_OUTCOMES = f"""{_PARSED_FILES},
sound AS (
    SELECT delivery_id AS file_id FROM checked GROUP BY delivery_id
    HAVING count(*) >= 50 AND bool_and(is_clean) AND count(DISTINCT customer_id) = count(*)),
outcomes AS (
    SELECT file_id, row_count, len(header) AS column_count, CASE WHEN header IS NULL THEN 2
        WHEN header = {COLUMNS} AND file_id IN (FROM sound) THEN 0 ELSE 1 END AS exit_code
    FROM csv_files LEFT JOIN parsable USING (file_id))"""

VALIDATE_CSV_FILES = f"""
WITH {_OUTCOMES}
SELECT file_id, ['accepted', 'rejected', 'error'][exit_code + 1] AS status, exit_code, row_count,
    column_count
FROM outcomes"""

PROFILE_CSV_FILES = rf"""
WITH {_OUTCOMES},
latest AS (
    SELECT file_id, exit_code, row_count, sha256(content) AS digest,
        regexp_extract(path, '[^/]*$') AS dataset_name
    FROM csv_files JOIN outcomes USING (file_id)
    QUALIFY file_id = max(file_id) OVER (PARTITION BY path)),
valid AS (FROM checked JOIN latest ON delivery_id = file_id WHERE exit_code = 0),
figures AS (
    SELECT file_id, '*' AS column_name,
        unnest(['row_count', 'feature_count', 'duplicate_row_count']) AS statistic,
        unnest([count(*), 8, count(*) - count(DISTINCT ({render_per_column("#", COLUMNS)}))])::DOUBLE AS value
    FROM valid GROUP BY file_id
    UNION ALL
    SELECT file_id, unnest({COLUMNS}), 'missing_count',
        unnest([{render_per_column("count(*) - count(#)", COLUMNS)}])
    FROM valid GROUP BY file_id
    UNION ALL
    SELECT file_id, name, unnest(['minimum', 'maximum', 'mean', 'median', 'standard_deviation']),
        unnest([min(x), max(x), avg(x), median(x), stddev_pop(x)])
    FROM (SELECT file_id, unnest({NUMERICS}) AS name, unnest([{render_per_column("#", NUMERICS)}]) x FROM valid)
    GROUP BY file_id, name
    UNION ALL
    SELECT file_id, name, 'count:' || category, count(*)
    FROM (
        SELECT file_id, unnest(['plan_type', 'region', 'churned']) AS name,
            unnest([plan_type, region, churned::TEXT]) AS category
        FROM valid)
    GROUP BY file_id, name, category)
SELECT file_id, dataset_name, ['profiled', 'refused', 'error'][exit_code + 1] AS status,
    if(exit_code = 0, digest, NULL) AS data_version,
    if(exit_code = 0, regexp_replace(dataset_name, '\.[^.]*$', '') || '.profile.json', NULL)
        AS report_name,
    coalesce(column_name, '*') AS column_name, coalesce(statistic, 'row_count') AS statistic, value
FROM latest LEFT JOIN figures USING (file_id)"""

READ_CSV_RECORDS = f"""
WITH {_PARSED_FILES} SELECT delivery_id AS file_id, row_no, {render_per_column("#", COLUMNS)} FROM checked"""

SCAN_CSV_FOLDER = rf"""
WITH {_PARSED_FILES},
listed AS (
    SELECT path[10:] AS file_name, file_id, row_count
    FROM csv_files LEFT JOIN parsable USING (file_id)
    WHERE regexp_full_match(path, 'incoming/[^/]*\.csv')
    UNION ALL SELECT NULL, NULL, count(*) FROM baseline_customers)
SELECT count(*) OVER earlier AS source_order, file_name, row_count,
    coalesce(sum(row_count) OVER earlier, 0)::BIGINT AS first_row
FROM listed
WINDOW earlier AS (
    ORDER BY file_name NULLS FIRST, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

_CSV_LINE = r"""concat_ws(',',
    if(regexp_matches(customer_id, '[,"\r\n]'),
        '"' || replace(customer_id, '"', '""') || '"', customer_id),
    age, tenure_months, printf('%.2f', monthly_spend), support_tickets_90d, late_payments_12m,
    printf('%.2f', usage_hours_monthly), plan_type, region, churned)"""

EXPORT_CUSTOMERS_CSV = (
    f"SELECT customer_id, {_CSV_LINE} AS line FROM baseline_customers"
)

PUBLISH_CURATED_CSV = f"""
WITH {CURATED},
lines AS (
    SELECT customer_id, {_CSV_LINE} || chr(10) AS line,
        (row_number() OVER (ORDER BY customer_id) - 1) // 10000 AS file_no
    FROM curated),
files AS (
    SELECT file_no, count(*) AS row_count,
        min(customer_id) AS first_customer_id, max(customer_id) AS last_customer_id,
        '{HEADER}' || chr(10) || string_agg(line, '' ORDER BY customer_id) AS content
    FROM lines GROUP BY file_no)
SELECT printf('training-%06d.csv', file_no) AS file_name, * EXCLUDE (file_no, content),
    strlen(content) AS size_bytes, sha256(content) AS sha256,
    (SELECT sha256(string_agg(sha256(content), '' ORDER BY file_no)) FROM files) AS data_version
FROM files"""

FILE_DATA_VERSIONS = """
SELECT file_id, sha256(content) AS data_version, strlen(content) AS size_bytes,
    min(file_id) OVER (PARTITION BY content) AS first_file_id
FROM csv_files"""
