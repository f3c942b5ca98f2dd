"""SQL expressions for parsing the CSV dialect of uploaded files.

Fields are comma-separated and records end with LF or CRLF. A field that starts with a double quote
is quoted: it may contain commas, line breaks and doubled quotes, and must end with a closing quote.
Anywhere else, a quote is a literal character. All patterns use possessive quantifiers, so they run
in linear time and constant stack space on input of any length.
"""

from __future__ import annotations

from tablegate.functions.sql import literal, matches

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|(?!")[^,]*+)'
# Also matches malformed quoted fields, which ``is_well_formed`` detects later.
_ANY_FIELD = rf'(?:"{_QUOTED_TEXT})?+(?:[^,\r\n]++|\r(?!\n))*+'


def split_records(text: str) -> str:
    """Split a file's text into records without line endings, skipping empty lines and any BOM."""
    record_pattern = rf"(?:\A\uFEFF)?+(?:\r?\n)*+({_ANY_FIELD}(?:,{_ANY_FIELD})*+)"
    return f"array_remove(regexp_extract_all({text}, {literal(record_pattern)}, 1), '')"


def strip_carriage_return(record: str) -> str:
    """Strip the trailing CR left when a CRLF-terminated record is split on LF."""
    return (
        rf"IF(endswith({record}, '\r'), left({record}, length({record}) - 1), {record})"
    )


def is_well_formed(record: str) -> str:
    """Check whether every quoted field in a record ends with its closing quote."""
    is_closed = matches(record, rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return f"(NOT {_has_quote(record)} OR {is_closed})"


def ends_inside_quotes(text: str) -> str:
    """Check whether text that starts at a record boundary ends inside a quoted field."""
    is_open = matches(text, rf'\A(?:{_ANY_FIELD},)*+"{_QUOTED_TEXT}\z')
    return f"({_has_quote(text)} AND {is_open})"


def stays_inside_quotes(text: str) -> str:
    """Check whether text that starts inside a quoted field also ends inside one."""
    return ends_inside_quotes(f"""concat('"', {text})""")


def split_fields(record: str) -> str:
    """Split a well-formed record into fields and unquote them."""
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquote = f"""field -> IF(startswith(field, '"'), {unescaped}, field)"""
    unquoted_fields = f"transform({_split_raw_fields(record)}, {unquote})"
    return f"IF({_has_quote(record)}, {unquoted_fields}, split({record}, ','))"


def field_count(record: str) -> str:
    """Count the fields in a well-formed record."""
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ','))"
    return f"IF({_has_quote(record)}, size({_split_raw_fields(record)}), {comma_count} + 1)"


def _has_quote(text: str) -> str:
    return f"""contains({text}, '"')"""


def _split_raw_fields(record: str) -> str:
    field_pattern = literal(rf"\G({_FIELD}),")
    return f"regexp_extract_all(concat({record}, ','), {field_pattern}, 1)"
