"""Parse raw text cells into typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.contract import Contract, RowRule
from tablegate.functions.cells import is_allowed, parse_cell
from tablegate.functions.sql import all_of, is_true, quoted
from tablegate.operators.relational import with_columns


def raw_name(name: str) -> str:
    return f"_raw_{name}"


def raw(name: str) -> str:
    """Return the quoted name of the unparsed column in the output of ``parse_records``."""
    return quoted(raw_name(name))


def parse_records(df: DataFrame, contract: Contract) -> DataFrame:
    """Replace each contract column with its parsed value and keep the original as ``raw(name)``.

    Missing or unparseable cells become null. Columns that are already typed are unchanged,
    except that NaN counts as missing. Columns outside the contract pass through.
    """
    dtypes, columns = dict(df.dtypes), {}
    for field in contract.fields:
        cell = quoted(field.name)
        if dtypes[field.name] in ("float", "double"):
            cell = f"nanvl({cell}, NULL)"
        is_string = dtypes[field.name] == "string"
        columns[field.name] = parse_cell(cell, field, contract) if is_string else cell
        columns[raw_name(field.name)] = cell
    return with_columns(df, columns)


def cast_valid_rows(valid_rows: DataFrame, contract: Contract) -> DataFrame:
    """Cast validated rows to the contract types without rechecking their format."""
    casts = {f.name: f"try_cast({quoted(f.name)} AS {f.kind})" for f in contract.fields}
    return with_columns(valid_rows, casts)


def select_features_and_label(
    records: DataFrame, contract: Contract, *extra_columns: str
) -> DataFrame:
    """Select ``extra_columns``, the features and the target as ``label`` for model evaluation."""
    selected_columns = map(quoted, [*extra_columns, *contract.features])
    return records.selectExpr(*selected_columns, f"{quoted(contract.target)} AS label")


def breaks(rule: RowRule) -> str:
    """Return a SQL predicate for parsed rows that violate a cross-column rule. Never null."""
    return is_true(f"NOT ({rule.holds})")


def is_unclean(contract: Contract) -> str:
    """Return a SQL predicate for invalid parsed rows. Never null.

    A row is invalid if any cell lacks an allowed value or any rule is violated.
    """
    cell_checks = [is_allowed(quoted(field.name), field) for field in contract.fields]
    rule_checks = [f"NOT {breaks(rule)}" for rule in contract.row_rules]
    return f"(NOT {all_of(cell_checks + rule_checks)})"
