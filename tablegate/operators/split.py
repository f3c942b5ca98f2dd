"""Training data preparation: prechecks, an exact stratified split and class weights."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from tablegate.contract import Contract
from tablegate.errors import InvalidDataError
from tablegate.functions.cells import is_missing
from tablegate.functions.sql import (
    any_of,
    first_matching_label,
    column_list,
    literal,
    quoted,
    struct,
)
from tablegate.operators.records import parse_records, raw
from tablegate.operators.relational import aggregate, join_counts, with_columns
from tablegate.operators.running import rows_before, with_running_aggregates
from tablegate.operators.validation import header_names, find_schema_mismatches
from tablegate.session import collect_bounded
from tablegate.sources.scratch import materialize_if_large

TRAINING, VALIDATION = "training", "validation"

_MAX_LABELS = 16
_HASH_BUCKET_BITS = 10

# Training prechecks that follow the column check, in reporting priority order.
_PRECHECK_FAILURE_CONDITIONS = {
    "empty": "row_count = 0",
    "null_values": "incomplete_rows > 0",
    "bad_labels": "negatives + positives < row_count OR least(negatives, positives) = 0",
}


def precheck_deliveries(
    deliveries: DataFrame, rows: DataFrame, contract: Contract
) -> DataFrame:
    """Return each delivery's label counts and the first training precheck it fails."""
    counts = _precheck_counts(rows, contract, "delivery_id")
    has_wrong_columns = f"{header_names(deliveries)} != {literal(contract.names)}"
    status_expr = first_matching_label(
        {"wrong_columns": has_wrong_columns, **_PRECHECK_FAILURE_CONDITIONS}, "ok"
    )
    return join_counts(deliveries, counts, "delivery_id").selectExpr(
        "delivery_id",
        "row_count",
        "negatives",
        "positives",
        f"{status_expr} AS verdict",
    )


def require_trainable(df: DataFrame, contract: Contract, table_name: str) -> None:
    """Raise unless a typed table has the contract's schema, no missing values and both labels."""
    error = "wrong_columns"
    if not find_schema_mismatches(df, contract):
        error = (
            _precheck_counts(df, contract)
            .selectExpr(first_matching_label(_PRECHECK_FAILURE_CONDITIONS))
            .first()[0]
        )
    if error:
        raise InvalidDataError(
            f"{table_name} cannot be used to fit or test a model: {error}"
        )


def with_class_weights(df: DataFrame, label_column: str) -> DataFrame:
    """Add a balanced class ``weight`` column, computed as n / (2 * rows with this label)."""
    label_counts = dict(
        collect_bounded(df.groupBy(label_column).count(), _MAX_LABELS, "labels")
    )
    return df.selectExpr("*", f"{class_weight(label_column, label_counts)} AS weight")


def class_weight(label_column: str, label_counts: Mapping[int, int]) -> str:
    """Build a SQL expression for a row's balanced class weight from per-label row counts."""
    total_rows = sum(label_counts.values())
    weights = [
        f"{label}L, {literal(total_rows / (2 * n))}"
        for label, n in label_counts.items()
        if n
    ]
    return f"CAST(map({', '.join(weights)}) AS map<bigint, double>)[{quoted(label_column)}]"


def validation_quotas(
    label_counts: Mapping[int, int], fraction: float
) -> dict[int, int]:
    """Allocate ceil(fraction * n) rows to labels by largest remainder; ties go to the lowest label."""
    total_rows = sum(label_counts.values())
    validation_size = math.ceil(Fraction(str(fraction)) * total_rows)
    quotas = {
        label: validation_size * count // total_rows
        for label, count in label_counts.items()
    }
    by_remainder = sorted(
        label_counts,
        key=lambda label: (
            -(validation_size * label_counts[label] % total_rows),
            label,
        ),
    )
    for label in by_remainder[: validation_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_split(
    df: DataFrame,
    contract: Contract,
    fraction: float,
    seed: int,
    split_column: str = "split",
) -> DataFrame:
    """Add a ``split_column`` that assigns exactly each label's quota of rows to validation.

    Rows with the lowest seeded key hashes are held out, so the result does not depend on row
    order or partitioning. The full table is not shuffled: row counts per hash bucket identify the
    bucket containing each label's cutoff, and only that bucket is ranked to find the exact cutoff.
    """
    label_expr = quoted(contract.target)
    hash_expr = f"xxhash64({seed}, {column_list(contract.key)})"
    sort_key = f"struct({hash_expr} AS draw, {column_list(contract.key)})"
    bucket_expr = f"shiftright({hash_expr}, {64 - _HASH_BUCKET_BITS})"
    hashed_df = df.selectExpr(
        f"{label_expr} AS label", f"{bucket_expr} AS bucket", f"{sort_key} AS ticket"
    )
    cutoffs = {
        label: struct({name: literal(value) for name, value in cutoff.asDict().items()})
        for label, cutoff in _find_split_cutoffs(hashed_df, fraction).items()
    }
    is_validation = any_of(
        f"{label_expr} = {label} AND {sort_key} <= {cutoff}"
        for label, cutoff in cutoffs.items()
    )
    return with_columns(
        df, {split_column: first_matching_label({VALIDATION: is_validation}, TRAINING)}
    )


def _find_split_cutoffs(hashed_df: DataFrame, fraction: float) -> dict[int, Row]:
    """Return the highest validation sort key (``ticket``) for each label with a nonzero quota."""
    bucket_sizes = hashed_df.groupBy("label", "bucket").count()
    bucket_sizes = sorted(
        collect_bounded(bucket_sizes, _MAX_LABELS << _HASH_BUCKET_BITS, "label buckets")
    )
    label_counts: Counter[int] = Counter()
    for label, _, size in bucket_sizes:
        label_counts[label] += size
    remaining = validation_quotas(label_counts, fraction)
    bucket_conditions, cutoff_conditions = [], []
    for label, bucket, size in bucket_sizes:
        if 0 < remaining[label] <= size:
            bucket_conditions.append(f"label = {label} AND bucket = {bucket}")
            cutoff_conditions.append(
                f"label = {label} AND position = {remaining[label] - 1}"
            )
        remaining[label] -= size
    candidates_df = materialize_if_large(hashed_df.where(any_of(bucket_conditions)))
    ranked_df = with_running_aggregates(
        candidates_df, ["label"], ["ticket"], position=rows_before()
    )
    cutoffs_df = ranked_df.where(any_of(cutoff_conditions)).select("label", "ticket")
    return dict(collect_bounded(cutoffs_df, _MAX_LABELS, "labels"))


def _precheck_counts(
    rows: DataFrame, contract: Contract, *group_keys: str
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    label_expr = quoted(contract.target)
    has_missing_value = any_of(
        (
            is_missing(raw(name), contract)
            if dtypes[name] == "string"
            else f"{raw(name)} IS NULL"
        )
        for name in contract.names
    )
    return aggregate(
        parse_records(rows, contract),
        group_keys,
        row_count="count(*)",
        incomplete_rows=f"count_if({has_missing_value})",
        negatives=f"count_if({label_expr} = 0)",
        positives=f"count_if({label_expr} = 1)",
    )
