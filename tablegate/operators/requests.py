"""Validate prediction requests against the features of a contract.

A body is valid (``is_good``) if it is one JSON object that has exactly the features, each with an
allowed value. Unlike a delivery, each request is validated independently, cross-column rules do not
apply, a number may be sent as a string, and an integer may have a zero fractional part (``3.0``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.contract import Contract, Field, Kind
from tablegate.functions import json_body
from tablegate.functions.cells import INVALID_CATEGORY, OUT_OF_RANGE, is_allowed
from tablegate.functions.sql import (
    NULL_STRING,
    alias_columns,
    all_of,
    first_matching_label,
    literal,
    quoted,
)
from tablegate.operators.relational import compute_once, spread, with_columns

INVALID_BODY = "invalid_body"
UNEXPECTED_FIELD = "unexpected_field"
MISSING_VALUE = "missing_value"
INVALID_TYPE = "invalid_type"


def parse_requests(requests: DataFrame, contract: Contract) -> DataFrame:
    """Replace ``body`` with the typed features, ``errors`` and ``is_good``.

    ``errors`` lists a ``field`` and a ``code`` for each validation failure. The features of an
    invalid body are null. For duplicate JSON keys, the last value is used. Supports streaming.
    """
    passthrough_columns = [quoted(name) for name in requests.columns if name != "body"]
    fields = dict(enumerate(contract[name] for name in contract.features))
    projections = [
        {"_sealed": json_body.parse_with_sentinel(json_body.add_type_tags("body"))},
        {
            "_members": json_body.extract_members(
                "_sealed", json_body.add_type_tags("body")
            )
        },
        {"_names": "reverse(_members.names)", "_values": "reverse(_members.values)"},
        {f"_sent_{i}": _field_lookup_expr(field.name) for i, field in fields.items()},
        {
            f"_value_{i}": _typed_value_expr(f"_sent_{i}", field)
            for i, field in fields.items()
        },
        {
            f"_code_{i}": _error_code_expr(f"_sent_{i}", f"_value_{i}", field)
            for i, field in fields.items()
        },
    ]
    for projection in projections:
        requests = with_columns(requests, projection)

    feature_errors = ", ".join(
        _error_struct_expr(literal(field.name), f"_code_{i}")
        for i, field in fields.items()
    )
    expected_names = literal(
        [json_body.STRING_TAG + name for name in contract.features]
    )
    unexpected_field_error = _error_struct_expr(
        json_body.as_string("name"), literal(UNEXPECTED_FIELD)
    )
    unexpected_names = f"array_except(_names, {expected_names})"
    errors = f"""CASE WHEN is_good THEN array()
        WHEN _names IS NULL THEN array({_error_struct_expr(NULL_STRING, literal(INVALID_BODY))})
        ELSE filter(array({feature_errors}), error -> error.code IS NOT NULL)
            || transform({unexpected_names}, name -> {unexpected_field_error}) END"""
    is_valid = all_of(
        [*(f"_code_{i} IS NULL" for i in fields), f"size({unexpected_names}) = 0"]
    )
    features = {
        field.name: f"IF(is_good, try_cast(_value_{i} AS {field.kind}), NULL)"
        for i, field in fields.items()
    }
    validated = compute_once(requests, {"is_good": is_valid})
    return validated.selectExpr(
        *passthrough_columns, *alias_columns(features), f"{errors} AS errors", "is_good"
    )


def distinct_requests(
    request_log: DataFrame, contract: Contract, *columns: str
) -> DataFrame:
    """Parse and deduplicate logged requests, keeping ``request_id`` and the given log columns.

    Duplicate log lines are exact copies. They are dropped after parsing to avoid shuffling bodies.
    """
    raw_requests = spread(request_log).select("request_id", *columns, "body")
    return parse_requests(raw_requests, contract).distinct()


def good_requests(
    request_log: DataFrame, contract: Contract, *columns: str
) -> DataFrame:
    """Like ``distinct_requests``, but keep only valid requests and drop ``errors`` and ``is_good``."""
    raw_requests = spread(request_log).select("request_id", *columns, "body")
    return (
        parse_requests(raw_requests, contract)
        .where("is_good")
        .drop("errors", "is_good")
        .distinct()
    )


def _field_lookup_expr(name: str) -> str:
    return f"get(_values, int(array_position(_names, {literal(json_body.STRING_TAG + name)})) - 1)"


def _typed_value_expr(raw_value: str, field: Field) -> str:
    return (
        json_body.as_number(raw_value)
        if field.is_number
        else json_body.as_string(raw_value)
    )


def _error_code_expr(raw_value: str, typed_value: str, field: Field) -> str:
    is_missing = f"{raw_value} IS NULL"
    is_disallowed = f"NOT {is_allowed(typed_value, field)}"
    if not field.is_number:
        return first_matching_label(
            {MISSING_VALUE: is_missing, INVALID_CATEGORY: is_disallowed}
        )
    has_invalid_type = f"{typed_value} IS NULL"
    if field.kind is Kind.INTEGER:
        has_invalid_type += f" OR NOT {json_body.is_whole(raw_value)}"
    return first_matching_label(
        {
            MISSING_VALUE: is_missing,
            INVALID_TYPE: has_invalid_type,
            OUT_OF_RANGE: is_disallowed,
        }
    )


def _error_struct_expr(field: str, code: str) -> str:
    return f"struct({field} AS field, {code} AS code)"
