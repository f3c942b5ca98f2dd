"""Strict parsing of flat JSON request bodies with Spark's built-in parser.

``from_json`` is too lenient for request validation: it ignores anything after the first value,
does not distinguish ``7`` from ``"7"``, and rounds numbers. To work around this, the body is
wrapped in an array that must end with a sentinel. Before parsing, every string is prefixed with a
type tag and every number is converted to a string with a different tag.

The parser also fails on very long keys and when copying deeply nested values. If it rejects a
body, parsing is retried on a boxed form that avoids both.
"""

from __future__ import annotations

from tablegate.contract import Kind
from tablegate.functions.cells import parse_number
from tablegate.functions.sql import literal, matches

STRING_TAG = "s"
_NUMBER_TAG = "n"

_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_CLOSED_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_NUMBER = rf'(?:{_CLOSED_STRING}|[^"0-9-]++)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NUMBER_VALUE = rf"(?s)\G({_UP_TO_NUMBER})({_NUMBER})(?=\s*+[,}}\]])"

# Box each scalar in a wrapper object, turn each key into its own boxed value, and move each array
# into a field outside the wrapper's schema. These replacements do not change a body's validity.
_BOXING_REPLACEMENTS = (
    (rf"(?s){_CLOSED_STRING}?|true|false", '{"boxed":$0}'),
    (rf'(?s)\{{"boxed":{_CLOSED_STRING}\}}(?=\s*+:)', '"name":$0,"value"'),
    (rf'(?s)\G((?:{_CLOSED_STRING}|[^"\[]++)*+)\[', '$1{"skipped":['),
    (rf'(?s)\G((?:{_CLOSED_STRING}|[^"\]]++)*+)\]', "$1]}"),
)

_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{2**31 - 1}', 'maxNestingDepth', '{2**31 - 1}')"""


def add_type_tags(body: str) -> str:
    """Prefix every string with a type tag and convert every number to a tagged string."""
    tagged_body = (
        f"""regexp_replace({body}, {literal(_STRING_LITERAL)}, '"{STRING_TAG}$1')"""
    )
    return f"""regexp_replace({tagged_body}, {literal(_NUMBER_VALUE)}, '$1"{_NUMBER_TAG}$2"')"""


def parse_with_sentinel(tagged_body: str, value_type: str = "string") -> str:
    """Parse the output of ``add_type_tags``, followed by a sentinel, into an array of maps."""
    # Keys in the body are tagged, so they cannot collide with the sentinel key.
    wrapped_body = f"""concat('[', {tagged_body}, ',{{"end":null}}]')"""
    return f"from_json({wrapped_body}, 'array<map<string, {value_type}>>', {_STRICT_JSON_OPTIONS})"


def extract_members(parsed: str, tagged_body: str) -> str:
    """Extract member ``names`` and ``values`` in order, including duplicates.

    The result is null unless the body is a single JSON object. Names and string values are
    prefixed with ``STRING_TAG``.
    """
    members = (
        f"struct(map_keys({parsed}[0]) AS names, map_values({parsed}[0]) AS values)"
    )
    return (
        f"IF({_has_sentinel(parsed)}, {members}, {_extract_boxed_members(tagged_body)})"
    )


def as_string(value: str) -> str:
    """Return the untagged text of a member name or string value, or null for other types."""
    return f"IF(startswith({value}, '{STRING_TAG}'), {_strip_tag(value)}, NULL)"


def as_number(value: str) -> str:
    """Convert a JSON number or decimal string to a double, or return null for other values."""
    return f"""CASE left({value}, 1)
        WHEN '{_NUMBER_TAG}' THEN try_cast({_strip_tag(value)} AS double)
        WHEN '{STRING_TAG}' THEN {parse_number(_strip_tag(value), Kind.DECIMAL)} END"""


def is_whole(value: str) -> str:
    """Check whether a numeric value has no fractional part, based on its text representation."""

    def extract(pattern: str) -> str:
        return f"regexp_extract({value}, {literal(pattern)}, 1)"

    fraction_digits = extract(r"\.([0-9]*[1-9])")
    trailing_zeros = extract(r"\A[^.eE]*[1-9](0*+)(?:\.0*+)?+[eE]")
    exponent = f"coalesce(try_cast({extract('[eE]([+-]?[0-9]+)')} AS double), 0)"
    is_plain_int_or_zero = matches(value, r"\A(?:[^.eE]*+\z|[^1-9eE]*+(?:[eE]|\z))")
    return f"({is_plain_int_or_zero} OR {exponent} >= length({fraction_digits}) - length({trailing_zeros}))"


def _has_sentinel(parsed: str) -> str:
    return f"map_contains_key(get({parsed}, 1), 'end')"


def _extract_boxed_members(tagged_body: str) -> str:
    """Extract members using ``_BOXING_REPLACEMENTS``, as a fallback for ``extract_members``.

    After boxing, member names and values alternate in the parsed map's values.
    """
    for pattern, replacement in _BOXING_REPLACEMENTS:
        tagged_body = (
            f"regexp_replace({tagged_body}, {literal(pattern)}, {literal(replacement)})"
        )
    parsed = parse_with_sentinel(tagged_body, "struct<boxed: string>")
    valid_parses = f"filter(array({parsed}), maps -> {_has_sentinel('maps')})"
    unboxed = "IF(box IS NULL, NULL, coalesce(box.boxed, '{}'))"
    names, values = (
        f"transform(filter(map_values(maps[0]), (box, i) -> i % 2 = {parity}), box -> {unboxed})"
        for parity in (0, 1)
    )
    return f"get(transform({valid_parses}, maps -> struct({names} AS names, {values} AS values)), 0)"


def _strip_tag(value: str) -> str:
    return f"substr({value}, {len(STRING_TAG) + 1})"
