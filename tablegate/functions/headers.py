"""SQL expressions for validating a header (an array of column names) against a contract."""

from __future__ import annotations

from tablegate.contract import Contract
from tablegate.functions.sql import is_in, literal


def names_to_validate(names: str, contract: Contract) -> str:
    """Return all column names if the contract is strict, otherwise only those it defines."""
    return (
        names
        if contract.strict
        else f"filter({names}, n -> {is_in('n', contract.names)})"
    )


def misplaced_count(names: str, contract: Contract) -> str:
    """Count the required columns in the header that are out of order relative to the contract."""
    if not contract.ordered:
        return "0"
    required = literal(contract.names)
    actual_order = f"array_intersect({names}, {required})"
    expected_order = f"array_intersect({required}, {names})"
    return f"size(array_remove(zip_with({actual_order}, {expected_order}, (a, b) -> a = b), true))"


def is_valid_header(names: str, contract: Contract) -> str:
    """Check whether the header satisfies the contract."""
    actual_names = names_to_validate(names, contract)
    if contract.ordered:
        return f"({actual_names} = {literal(contract.names)})"
    return f"(sort_array({actual_names}) = {literal(sorted(contract.names))})"
