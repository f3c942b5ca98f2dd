"""Content-based data versions that are independent of row order and partitioning.

Each row is hashed to two 64-bit words, which are summed without overflow. Summing, unlike XOR,
prevents duplicate rows from cancelling out, and a row can be removed by subtraction. The result
is intended for change detection and is not cryptographically secure.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from tablegate.functions.sql import column_list, literal, quoted

HASH_WORDS = ("hash_0", "hash_1")

# Decimals are slow, so each word is summed as three integer slices, safe for up to 2 ** 41 rows.
_SLICE_BITS = 22


def row_hash(columns: Sequence[str]) -> dict[str, str]:
    """Return the expressions for a row's hash words, keyed by word name."""
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    null_flags = ", ".join(f"{quoted(name)} IS NULL" for name in columns)
    return {
        word: f"xxhash64('{word}', {null_flags}, {column_list(columns)})"
        for word in HASH_WORDS
    }


def widen_hash_word(word: str) -> str:
    """Cast a hash word to decimal so it can be negated and summed without overflow; 0 for null."""
    return f"CAST(coalesce({word}, 0) AS decimal(38, 0))"


def slice_sums(columns: Sequence[str]) -> dict[str, str]:
    """Return a sum for each bit slice of the row hash, keyed by name. Partial sums are additive."""
    sums = {}
    for name, word in row_hash(columns).items():
        for index in range(3):
            mask = "" if index == 2 else f" & {2**_SLICE_BITS - 1}"
            sums[f"{name}_{index}"] = (
                f"sum(shiftright({word}, {index * _SLICE_BITS}){mask})"
            )
    return sums


def combine_slice_sums(slices: Iterable[str]) -> dict[str, str]:
    """Combine ordered slice sums into one sum per hash word, keyed by word name."""
    terms = [
        f"{widen_hash_word(slice_sum)} * {2 ** (i % 3 * _SLICE_BITS)}"
        for i, slice_sum in enumerate(slices)
    ]
    return {
        word: f"({' + '.join(terms[3 * i : 3 * i + 3])})"
        for i, word in enumerate(HASH_WORDS)
    }


def hash_sums(columns: Sequence[str]) -> dict[str, str]:
    """Return aggregates that sum the row hashes of the given columns, keyed by word name."""
    return combine_slice_sums(slice_sums(columns).values())


def compute_data_version(layout: str, row_count: str, sums: Iterable[str]) -> str:
    """Compute the data version (64 hex digits) from a row count and hash sums.

    ``layout`` is an array of column names that distinguishes identical data with different headers.
    """
    totals = ", ".join(f"string(coalesce({total}, 0))" for total in (row_count, *sums))
    return f"sha2(concat_ws(':', {totals}, to_json({layout})), 256)"


def data_version(columns: Sequence[str]) -> str:
    """Return an aggregate expression for the data version of the given columns."""
    return compute_data_version(
        literal(columns), "count(*)", hash_sums(columns).values()
    )
