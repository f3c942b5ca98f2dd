"""Locate contract violations in deliveries so that senders can fix them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tablegate.contract import Contract
from tablegate.functions.cells import NULL_VALUE, cell_error_code, nullify_missing
from tablegate.functions.headers import (
    is_valid_header,
    names_to_validate,
    misplaced_count,
)
from tablegate.functions.sql import (
    NULL_STRING,
    all_of,
    first_matching_label,
    column_list,
    literal,
    quoted,
    struct,
)
from tablegate.operators.deliveries import get_delivery_rows
from tablegate.operators.records import breaks, is_unclean, parse_records, raw
from tablegate.operators.relational import (
    aggregate,
    compute_once,
    melt,
    union_all,
    window,
)
from tablegate.operators.running import group_sum, with_running_aggregates
from tablegate.operators.skew import join_salted
from tablegate.operators.validation import header_names
from tablegate.sources.scratch import materialize

MISSING_COLUMN = "missing_column"
UNEXPECTED_COLUMN = "unexpected_column"
INCORRECT_COLUMN_ORDER = "incorrect_column_order"
MINIMUM_BATCH_SIZE = "minimum_batch_size"
DUPLICATE_ROWS = "duplicate_rows"

ISSUE_KEY = ["delivery_id", "code", "column_name"]

# Each issue's failures are ranked in this many buckets, assigned by hashing blocks of adjacent rows.
_EXAMPLE_BUCKETS = 4096
_NEIGHBOURING_ROWS = 8192


def duplicate_key_code(contract: Contract) -> str:
    return f"duplicate_{'_'.join(contract.key)}"


def header_faults(deliveries: DataFrame, contract: Contract) -> DataFrame:
    """Find missing, unexpected, duplicate and out-of-order header columns.

    Returns ``ISSUE_KEY`` and ``failure_count``. Each delivered name counts +1 and each required
    name -1, so the net count is negative for missing columns and positive for unexpected or
    duplicate ones.
    """
    header_expr = header_names(deliveries)
    entries = f"""concat(
        transform({names_to_validate(header_expr, contract)}, n -> struct(n AS column_name, 1 AS weight)),
        transform({literal(contract.names)}, n -> struct(n AS column_name, -1 AS weight)),
        array(struct({NULL_STRING} AS column_name, {misplaced_count(header_expr, contract)} AS weight)))"""
    invalid_deliveries = deliveries.where(
        f"NOT {is_valid_header(header_expr, contract)}"
    )
    net_counts = aggregate(
        invalid_deliveries.selectExpr("delivery_id", f"inline({entries})"),
        ["delivery_id", "column_name"],
        balance="sum(weight)",
    )
    conditions_by_code = {
        INCORRECT_COLUMN_ORDER: "column_name IS NULL",
        MISSING_COLUMN: "balance < 0",
    }
    return net_counts.where("balance != 0").selectExpr(
        "delivery_id",
        f"{first_matching_label(conditions_by_code, UNEXPECTED_COLUMN)} AS code",
        "column_name",
        "abs(balance) AS failure_count",
    )


def find_row_violations(rows: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per invalid cell and per cross-column rule violation.

    The columns are ``delivery_id``, ``row_no``, ``column_name``, ``code`` and ``cell_text``. Rule
    violations have a null ``column_name`` and ``cell_text``. Only invalid rows are unpivoted.
    """
    violation_exprs = [
        {
            "column_name": literal(field.name),
            "code": cell_error_code(
                raw(field.name), quoted(field.name), field, contract
            ),
            "cell_text": f"string({raw(field.name)})",
        }
        for field in contract.fields
    ]
    violation_exprs += [
        _row_violation_columns(rule.code, breaks(rule)) for rule in contract.row_rules
    ]
    flagged_df = compute_once(
        parse_records(rows, contract), {"_is_unclean": is_unclean(contract)}
    )
    violations = melt(
        flagged_df.where("_is_unclean"), ["delivery_id", "row_no"], violation_exprs
    )
    return violations.where("code IS NOT NULL")


def filter_to_delivered_columns(
    violations: DataFrame, deliveries: DataFrame, contract: Contract
) -> DataFrame:
    """Drop violations with no match in ``deliveries``, and cell violations for columns not in the header."""
    missing_columns_expr = f"array_except({literal(contract.names)}, {header_names(deliveries)}) AS _unsent"
    is_cell_violation = (
        f"column_name IS NOT NULL AND code != {literal(duplicate_key_code(contract))}"
    )
    if "row_no" in violations.columns:
        joined_df = get_delivery_rows(deliveries, violations, missing_columns_expr)
    else:
        joined_df = violations.join(
            deliveries.selectExpr("delivery_id", missing_columns_expr), "delivery_id"
        )
    is_missing_column = f"{is_cell_violation} AND array_contains(_unsent, column_name)"
    return joined_df.where(f"NOT ({is_missing_column})").drop("_unsent")


def find_duplicate_rows(rows: DataFrame, contract: Contract) -> DataFrame:
    """Return rows whose key or full record is duplicated in a delivery, including first occurrences.

    Each row has ``delivery_id``, ``row_no``, the key columns, ``key_copies`` (null if the key is
    missing) and ``row_copies``. Cells are compared as exact text, with all missing values equal.
    """
    candidates_df = materialize(_rows_with_duplicate_keys(rows, contract))
    counted_df = with_running_aggregates(
        candidates_df, ["delivery_id", "_record"], ["row_no"], row_copies=group_sum("1")
    )
    return counted_df.where("key_copies > 1 OR row_copies > 1").drop("_record")


def count_duplicate_records(rows: DataFrame, contract: Contract) -> DataFrame:
    """Return ``key_copies`` and ``row_copies`` for each distinct record with a non-unique key."""
    candidates_df = _rows_with_duplicate_keys(rows, contract)
    record_counts = aggregate(
        candidates_df, ["delivery_id", "_record", "key_copies"], row_copies="count(*)"
    )
    key_columns = [f"_record.{quoted(name)}" for name in contract.key]
    return record_counts.selectExpr(
        "delivery_id", *key_columns, "key_copies", "row_copies"
    )


def issues(
    validation_results: DataFrame, rows: DataFrame, contract: Contract
) -> DataFrame:
    """Summarize all validation failures as ``ISSUE_KEY``, ``failure_count`` and ``examples``.

    Counts include every failure. ``examples`` holds the first few in lexicographic order, and is
    null for header and batch size issues. Rows are only examined for deliveries with row-level
    failures.
    """
    summarize = partial(_with_counts_and_examples, limit=contract.maximum_examples)
    return _find_issues(validation_results, rows, contract, summarize)


def failed_checks(
    validation_results: DataFrame, rows: DataFrame, contract: Contract
) -> DataFrame:
    """Return only the ``ISSUE_KEY`` of each issue, avoiding the cost of ranking examples."""
    issues_df = _find_issues(
        validation_results, rows, contract, lambda df: df.select(ISSUE_KEY).distinct()
    )
    return issues_df.select(ISSUE_KEY)


def _find_issues(
    validation_results: DataFrame,
    rows: DataFrame,
    contract: Contract,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    rejected_df = validation_results.where("NOT is_valid")
    violation_candidates, duplicate_candidates = (
        get_delivery_rows(rejected_df.where(f"{count_expr} > 0"), rows)
        # Rows without a key count as invalid, but may still be full-record duplicates.
        for count_expr in ("unclean_rows", "unclean_rows + duplicate_key_rows")
    )
    display_value = f"IF(code = '{NULL_VALUE}', '<null>', cell_text)"
    failures = find_row_violations(violation_candidates, contract).unionByName(
        _find_duplicate_violations(duplicate_candidates, contract)
    )
    example_expr = (
        f"concat_ws(', value=', 'row=' || row_no, {display_value}) AS example"
    )
    batch_size_issues = rejected_df.where(
        f"row_count < {contract.minimum_rows}"
    ).selectExpr(
        "delivery_id", f"'{MINIMUM_BATCH_SIZE}' AS code", "1L AS failure_count"
    )
    row_issues = filter_to_delivered_columns(
        summarize(failures.selectExpr("*", example_expr)), rejected_df, contract
    )
    return union_all(
        [row_issues, header_faults(rejected_df, contract), batch_size_issues]
    )


def _row_violation_columns(code: str, condition: str) -> dict[str, str]:
    return {
        "column_name": NULL_STRING,
        "code": first_matching_label({code: condition}),
        "cell_text": NULL_STRING,
    }


def _rows_with_duplicate_keys(rows: DataFrame, contract: Contract) -> DataFrame:
    """Return rows whose key is not unique within their delivery.

    Duplicate records always share a key, so only the keys need a full-table shuffle.
    """
    cell_exprs = {
        name: nullify_missing(quoted(name), contract) for name in contract.names
    }
    keyed_df = rows.selectExpr(
        "*", f"{struct({name: cell_exprs[name] for name in contract.key})} AS _key"
    )
    key_counts = aggregate(keyed_df, ["delivery_id", "_key"], _copies="count(*)")
    has_complete_key = all_of(
        f"_key.{quoted(name)} IS NOT NULL" for name in contract.key
    )
    duplicate_keys_df = materialize(key_counts.where("_copies > 1"))
    group_sizes = duplicate_keys_df.withColumnRenamed("_copies", "size")
    return join_salted(
        keyed_df, duplicate_keys_df, ["delivery_id", "_key"], group_sizes
    ).selectExpr(
        "delivery_id",
        "row_no",
        *map(quoted, contract.key),
        f"IF({has_complete_key}, _copies, NULL) AS key_copies",
        f"{struct(cell_exprs)} AS _record",
    )


def _find_duplicate_violations(rows: DataFrame, contract: Contract) -> DataFrame:
    duplicate_key_exprs = {
        "column_name": literal(",".join(contract.key)),
        "code": first_matching_label({duplicate_key_code(contract): "key_copies > 1"}),
        "cell_text": f"concat_ws(',', {column_list(contract.key)})",
    }
    violation_exprs = [
        duplicate_key_exprs,
        _row_violation_columns(DUPLICATE_ROWS, "row_copies > 1"),
    ]
    violations = melt(
        find_duplicate_rows(rows, contract), ["delivery_id", "row_no"], violation_exprs
    )
    return violations.where("code IS NOT NULL")


def _with_counts_and_examples(failures: DataFrame, limit: int) -> DataFrame:
    """Count failures per issue and keep the first ``limit`` examples, ranking in buckets to avoid skew."""
    bucket_expr = (
        f"pmod(xxhash64(row_no DIV {_NEIGHBOURING_ROWS}), {_EXAMPLE_BUCKETS}) AS part"
    )
    window_spec = window([*ISSUE_KEY, "part"], ["example"])
    ranked_df = failures.selectExpr(*ISSUE_KEY, "example", bucket_expr).selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS rank",
        f"{group_sum('1').over(window_spec)} AS size",
    )
    return aggregate(
        ranked_df.where(f"rank <= {limit}"),
        ISSUE_KEY,
        failure_count="sum(size) FILTER (WHERE rank = 1)",
        examples=f"slice(sort_array(collect_list(example)), 1, {limit})",
    )
