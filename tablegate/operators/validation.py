"""Batch-level validation against a data contract.

Deliveries come as two tables. ``deliveries`` has one row per file, with its ``delivery_id`` and
``header``; ``rows`` has the files' raw cells, keyed by ``delivery_id`` and ``row_no``. A single
invalid cell or duplicate key rejects the whole delivery, and data is never repaired.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.contract import Contract
from tablegate.errors import ConfigurationError, InvalidDataError
from tablegate.functions import cells
from tablegate.functions.hashing import (
    data_version,
    slice_sums,
    compute_data_version,
    combine_slice_sums,
)
from tablegate.functions.headers import is_valid_header
from tablegate.functions.sql import all_of, any_of, quoted
from tablegate.operators.records import breaks, is_unclean, parse_records, raw_name
from tablegate.operators.relational import aggregate, join_counts, with_columns
from tablegate.session import run_concurrently, is_small


def header_names(deliveries: DataFrame) -> str:
    """Build a SQL expression for the column names in ``header`` (array or comma-separated string)."""
    return (
        "split(header, ',')"
        if dict(deliveries.dtypes)["header"] == "string"
        else "header"
    )


def has_key(contract: Contract) -> str:
    """Build a predicate that all parsed key columns are non-null. Partial keys are never duplicates."""
    return all_of(f"{quoted(name)} IS NOT NULL" for name in contract.key)


def rows_pass(contract: Contract, invalid_count_expr: str = "unclean_rows") -> str:
    """Build a predicate on batch counts: enough rows, no invalid rows and no duplicate keys."""
    return f"(row_count >= {contract.minimum_rows} AND {invalid_count_expr} + duplicate_key_rows = 0)"


def aggregate_batch_counts(
    rows: DataFrame,
    contract: Contract,
    batch_column: str,
    conditions: Mapping[str, str],
    sum_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``row_count``, parsed row counts per condition and ``duplicate_key_rows`` per batch.

    ``sum_exprs`` are additional per-key aggregates that are summed per batch. The only large
    shuffle is by batch and key and carries partial aggregates, so neither a huge batch nor a
    batch dominated by a placeholder key causes skew.
    """
    sum_exprs = {
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
        **(sum_exprs or {}),
    }
    per_key_aggs = {f"_sum_{name}": expr for name, expr in sum_exprs.items()}
    key_counts = aggregate(
        parse_records(rows, contract),
        [batch_column, *contract.key],
        _copies="count(*)",
        **per_key_aggs,
    )
    return aggregate(
        key_counts,
        [batch_column],
        row_count="sum(_copies)",
        **{name: f"sum({quoted(f'_sum_{name}')})" for name in sum_exprs},
        duplicate_key_rows=f"sum(IF({has_key(contract)} AND _copies > 1, _copies, 0))",
    )


def validate_deliveries(
    deliveries: DataFrame,
    rows: DataFrame,
    contract: Contract,
    sum_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add validation results to each delivery in a single pass over the rows.

    The new columns are ``row_count``, ``unclean_rows``, any ``sum_exprs`` (see
    ``aggregate_batch_counts``), ``duplicate_key_rows``, ``column_count`` and ``is_valid``. Rows
    with no match in ``deliveries`` are ignored.
    """
    if is_small(delivery_ids := deliveries.select("delivery_id")):
        rows = rows.join(F.broadcast(delivery_ids), "delivery_id", "left_semi")
    counts = aggregate_batch_counts(
        rows, contract, "delivery_id", {"unclean_rows": is_unclean(contract)}, sum_exprs
    )
    header_expr = header_names(deliveries)
    return join_counts(deliveries, counts, "delivery_id").selectExpr(
        "*",
        f"bigint(size({header_expr})) AS column_count",
        f"{is_valid_header(header_expr, contract)} AND {rows_pass(contract)} AS is_valid",
    )


def validate_and_fingerprint(
    deliveries: DataFrame, rows: DataFrame, contract: Contract
) -> DataFrame:
    """Run ``validate_deliveries``, adding ``key_count`` and a raw-row ``fingerprint`` in the same pass."""
    hash_sums = slice_sums([raw_name(name) for name in contract.names])
    validation_results = validate_deliveries(
        deliveries,
        rows,
        contract,
        {"key_count": f"int({has_key(contract)})", **hash_sums},
    )
    fingerprint = compute_data_version(
        header_names(deliveries), "row_count", combine_slice_sums(hash_sums).values()
    )
    return validation_results.selectExpr("*", f"{fingerprint} AS fingerprint").drop(
        *hash_sums
    )


def validate_against_contracts(
    deliveries: DataFrame, rows: DataFrame, contracts: Mapping[str, Contract]
) -> DataFrame:
    """Add ``valid_<label>`` and ``unclean_<label>`` for several contracts in a single pass.

    The contracts may have different rules, but must share a schema, key and missing-value tokens.
    """
    parse_configs = {
        (c.schema, tuple(c.key), c.missing_tokens) for c in contracts.values()
    }
    if len(parse_configs) != 1:
        raise ConfigurationError(
            "compared contracts must share columns, key and missing tokens"
        )
    conditions = {
        f"unclean_{label}": is_unclean(contract)
        for label, contract in contracts.items()
    }
    counts = aggregate_batch_counts(
        rows, next(iter(contracts.values())), "delivery_id", conditions
    )
    header_expr = header_names(deliveries)
    validity_exprs = {
        f"valid_{label}": f"{is_valid_header(header_expr, c)} AND {rows_pass(c, quoted(f'unclean_{label}'))}"
        for label, c in contracts.items()
    }
    return with_columns(join_counts(deliveries, counts, "delivery_id"), validity_exprs)


def validate_batches(df: DataFrame, contract: Contract, batch_column: str) -> DataFrame:
    """Validate each batch of a typed table, counting the rows that violate each rule type."""
    value_failures = [
        (code == cells.OUT_OF_RANGE, f"NOT {predicate}")
        for field in contract.fields
        for code, predicate in cells.value_checks(quoted(field.name), field).items()
    ]
    conditions = {
        "null_rows": any_of(f"{quoted(name)} IS NULL" for name in contract.names),
        "range_rows": any_of(
            failure for is_range_check, failure in value_failures if is_range_check
        ),
        "category_rows": any_of(
            failure for is_range_check, failure in value_failures if not is_range_check
        ),
        "cross_rule_rows": any_of(map(breaks, contract.row_rules)),
    }
    is_valid = rows_pass(contract, " + ".join(conditions))
    return aggregate_batch_counts(df, contract, batch_column, conditions).selectExpr(
        "*", f"{is_valid} AS is_valid"
    )


@dataclass(frozen=True)
class ValidatedTable:
    """A typed table that passed validation. Steps that require valid input accept this type."""

    table: DataFrame
    name: str
    row_count: int
    data_version: str


def find_schema_mismatches(df: DataFrame, contract: Contract) -> list[str]:
    """List the differences between a typed table's schema and the contract. Types are never coerced."""
    dtypes = dict(df.dtypes)
    mismatches = [
        f"missing_column: {name}" for name in contract.names if name not in dtypes
    ]
    for name, actual_type in dtypes.items():
        is_known = name in contract.names
        if df.columns.count(name) > 1 or (contract.strict and not is_known):
            mismatches.append(f"unexpected_column: {name}")
        if is_known and actual_type != contract[name].kind:
            mismatches.append(f"{cells.INVALID_DTYPE}: {name}")
    present_columns = [name for name in dtypes if name in contract.names]
    if contract.ordered and present_columns != sorted(
        present_columns, key=contract.names.index
    ):
        mismatches.append("incorrect_column_order")
    return mismatches


def require_valid_table(
    df: DataFrame, contract: Contract, table_name: str
) -> ValidatedTable:
    """Validate a typed table that a job depends on, or raise with every check that failed."""
    if errors := find_schema_mismatches(df, contract):
        raise InvalidDataError(f"{table_name} breaks its contract: {'; '.join(errors)}")
    checks = {
        **{
            f"bad {f.name}": f"NOT {cells.is_allowed(quoted(f.name), f)}"
            for f in contract.fields
        },
        **{rule.code: breaks(rule) for rule in contract.row_rules},
    }
    parsed_df = parse_records(df, contract)
    totals = parsed_df.selectExpr(
        "count(*)",
        f"{data_version(contract.names)} AS data_version",
        *(
            f"count_if({failure}) AS {quoted(check)}"
            for check, failure in checks.items()
        ),
    )
    key_counts = aggregate(
        parsed_df.where(has_key(contract)), contract.key, _copies="count(*)"
    )
    (row_count, version, *failure_counts), duplicate_key_count = run_concurrently(
        df.sparkSession, totals.first, key_counts.where("_copies > 1").count
    )
    errors = [
        f"{check} in {n} rows"
        for check, n in zip(checks, failure_counts, strict=True)
        if n
    ]
    if duplicate_key_count:
        errors.append(f"{duplicate_key_count} repeated keys")
    if row_count < contract.minimum_rows:
        errors.append(f"only {row_count} of at least {contract.minimum_rows} rows")
    if errors:
        raise InvalidDataError(f"{table_name} breaks its contract: {'; '.join(errors)}")
    return ValidatedTable(df, table_name, row_count, version)
