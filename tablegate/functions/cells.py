"""SQL expressions for parsing and validating individual cells.

A raw cell is *missing* if it is null or one of the contract's missing tokens, and *unparsable* if
it does not match its column's numeric format. Otherwise it has a *value*, which is validated
against the contract. There is no type coercion: ``41.0`` is not an integer.
"""

from __future__ import annotations

import re

from tablegate.contract import Contract, Field, Kind, Role
from tablegate.functions.sql import (
    all_of,
    first_matching_label,
    is_in,
    literal,
    matches,
)

NULL_VALUE = "null_value"
INVALID_DTYPE = "invalid_dtype"
OUT_OF_RANGE = "out_of_range"
INVALID_CATEGORY = "invalid_category"
INVALID_TARGET = "invalid_target"

# Accepted numeric formats. The digit limits ensure that every match fits in its Spark type.
NUMBER_PATTERNS = {
    Kind.INTEGER: r" *[+-]?[0-9]{1,18} *",
    Kind.DECIMAL: r" *[+-]?[0-9]{1,18}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{1,2})? *",
}


def is_missing(cell: str, contract: Contract) -> str:
    """Check whether a raw cell is null or a missing-value token."""
    return f"({cell} IS NULL OR {is_in(f'string({cell})', contract.missing_tokens)})"


def nullify_missing(cell: str, contract: Contract) -> str:
    """Replace missing-value tokens with null, leaving other cells unchanged."""
    return f"IF({is_missing(cell, contract)}, NULL, {cell})"


def parse_number(text: str, kind: Kind) -> str:
    """Parse text as the given numeric type, or return null if the format is invalid."""
    matches_format = matches(text, rf"\A{NUMBER_PATTERNS[kind]}\z")
    return f"IF({matches_format}, try_cast({text} AS {kind}), NULL)"


def parse_cell(cell: str, field: Field, contract: Contract) -> str:
    """Parse a raw cell as its field's type, or return null if it is missing or unparsable."""
    if not field.is_number:
        return f"try_cast({nullify_missing(cell, contract)} AS {field.kind})"
    if any(
        re.fullmatch(NUMBER_PATTERNS[field.kind], token)
        for token in contract.missing_tokens
    ):
        cell = nullify_missing(cell, contract)
    return parse_number(cell, field.kind)


def blank_key_code(field: Field) -> str:
    return f"empty_{field.name}"


def value_checks(value: str, field: Field) -> dict[str, str]:
    """Return the predicates that a field's value must satisfy, keyed by error code."""
    checks = {}
    if field.role is Role.KEY and field.kind is Kind.TEXT:
        checks[blank_key_code(field)] = matches(value, r"(?U)\S")
    if field.bounds:
        low, high = map(literal, field.bounds)
        checks[OUT_OF_RANGE] = f"({value} >= {low} AND {value} <= {high})"
    if field.allowed:
        code = INVALID_TARGET if field.role is Role.TARGET else INVALID_CATEGORY
        checks[code] = is_in(value, field.allowed)
    return checks


def is_allowed(value: str, field: Field) -> str:
    """Check whether a value is non-null and meets the field's constraints. Never returns null."""
    return all_of([f"{value} IS NOT NULL", *value_checks(value, field).values()])


def cell_error_code(cell: str, value: str, field: Field, contract: Contract) -> str:
    """Return the error code of a cell's first failed check, or null if the cell is valid."""
    parse_errors = {
        NULL_VALUE: is_missing(cell, contract),
        INVALID_DTYPE: f"{value} IS NULL",
    }
    constraint_errors = {
        code: f"NOT {check}" for code, check in value_checks(value, field).items()
    }
    return first_matching_label(parse_errors | constraint_errors)
