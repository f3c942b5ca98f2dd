"""DuckDB reference queries for the jobs on the orders and lineitem tables."""

from tablegate.plans.drift_sql import drift_metrics_ctes
from tablegate.plans.inputs_sql import render_per_column
from tablegate.plans.profiling_sql import STATISTICS

_AMOUNT_COLUMNS = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
_OTHER_COLUMNS = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_shipdate"]
_FLAG_COLUMNS = ["l_returnflag", "l_linestatus"]

VALIDATE_LINEITEM_MONTHS = f"""
WITH items AS (
    SELECT * REPLACE ({render_per_column("if(isnan(#), NULL, #) AS #", _AMOUNT_COLUMNS)}),
        date_trunc('month', l_shipdate)::DATE AS month,
        count(l_orderkey + l_partkey) OVER (PARTITION BY month, l_orderkey, l_partkey) AS copies
    FROM lineitem)
SELECT month, count(*) AS row_count,
    count(*) FILTER ({render_per_column("# IS NULL", [*_AMOUNT_COLUMNS, *_OTHER_COLUMNS, *_FLAG_COLUMNS], " OR ")}) AS null_rows,
    count(*) FILTER (l_quantity NOT BETWEEN 1 AND 50 OR l_discount NOT BETWEEN 0 AND 0.1
        OR l_extendedprice NOT BETWEEN 910 AND 105000) AS range_rows,
    count(*) FILTER (l_returnflag NOT IN ('A', 'N', 'R') OR l_linestatus NOT IN ('F', 'O'))
        AS category_rows,
    count(*) FILTER (l_extendedprice < 25 * l_quantity) AS cross_rule_rows,
    count(*) FILTER (copies > 1) AS duplicate_key_rows,
    row_count >= 50
        AND null_rows + range_rows + category_rows + cross_rule_rows + duplicate_key_rows = 0
        AS is_valid
FROM items GROUP BY month"""

_COLUMN_PROFILE_TEMPLATE = f"""
SELECT '#' AS column_name, count(*) - count(number) AS missing_count, count(number) AS value_count,
    {STATISTICS}
FROM (SELECT if(isfinite(#), #, NULL) AS number FROM lineitem)"""

PROFILE_LINEITEM = render_per_column(
    _COLUMN_PROFILE_TEMPLATE, _AMOUNT_COLUMNS, " UNION ALL "
)

_YEARLY_DRIFT_METRICS = drift_metrics_ctes(
    "FROM yearly WHERE pool = first_year",
    "FROM yearly WHERE pool > first_year",
    ["o_totalprice"],
    ["o_orderstatus", "o_orderpriority"],
)

DRIFT_ORDERS_BY_YEAR = f"""
WITH yearly AS (
    SELECT *, year(o_orderdate)::INT AS pool, 0 AS stratum, min(pool) OVER () AS first_year
    FROM orders),
{_YEARLY_DRIFT_METRICS}
SELECT pool AS order_year, column_name, value_count, distance, distance >= 0.1 AS is_drifted
FROM measures"""
