"""Spark SQL expression builders. Identifiers and values from a contract are always quoted here."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

NULL_STRING = "CAST(NULL AS string)"
NULL_DOUBLE = "CAST(NULL AS double)"

# Timestamps are stored as timezone-naive UTC, regardless of the session time zone.
UTC_NOW = "convert_timezone('UTC', localtimestamp())"


def literal(value: str | float | datetime | Sequence[str | float] | None) -> str:
    """Format a value as a SQL literal. A sequence becomes an array."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape ${...} to prevent Spark variable substitution.
        return "'" + re.sub(r"['\\]|(?<=\$)\{", r"\\\g<0>", value) + "'"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, Sequence):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def quoted(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def alias_columns(columns: Mapping[str, str]) -> list[str]:
    """Alias each expression with its column name."""
    return [f"{expression} AS {quoted(name)}" for name, expression in columns.items()]


def struct(fields: Mapping[str, str]) -> str:
    return f"struct({', '.join(alias_columns(fields))})"


def sorted_struct(fields: Mapping[str, str]) -> str:
    """Build a struct with fields sorted by name, matching the key order of all JSON reports."""
    return struct(dict(sorted(fields.items())))


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return f"({' AND '.join(f'({condition})' for condition in conditions) or 'true'})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return f"({' OR '.join(f'({condition})' for condition in conditions) or 'false'})"


def is_true(condition: str) -> str:
    """Return the condition with null treated as false."""
    return f"coalesce({condition}, false)"


def is_in(value: str, options: Sequence[str | float]) -> str:
    return f"({value} IN ({', '.join(map(literal, options))}))" if options else "false"


def matches(text: str, pattern: str) -> str:
    """Test whether a Java regular expression matches anywhere in the text."""
    return f"rlike({text}, {literal(pattern)})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {cases} ELSE {literal(otherwise)} END"


def is_finite(number: str) -> str:
    """Test whether a number is finite: false for NaN and infinities, null for null."""
    return f"(abs({number}) < {literal(math.inf)})"
