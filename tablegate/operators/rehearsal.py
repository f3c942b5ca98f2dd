"""Generate synthetic, shifted and corrupted tables to test quality gates at production scale."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tablegate.contract import Contract, Field, Kind
from tablegate.functions.sql import column_list, literal, quoted
from tablegate.operators.deliveries import get_delivery_rows
from tablegate.operators.histogram import merge_histogram_counts
from tablegate.operators.relational import (
    aggregate,
    melt,
    top_n_per_group,
    with_columns,
)
from tablegate.sources.scratch import materialize


@dataclass(frozen=True)
class SyntheticDataSpec:
    """Sampling parameters for a contract's columns. Fractions are of a column's allowed range.

    A numeric feature is triangular with its mode at the fraction in ``modes``, or else uniform up
    to its bound or to the SQL expression in ``ceilings``. Categories are equally likely. The
    label's log-odds are ``intercept``, plus each weight in ``risks`` times the min-max scaled
    feature, plus the entry of ``category_risks`` for each column and category.
    """

    key_prefix: str
    intercept: float
    modes: Mapping[str, float] = field(default_factory=dict)
    ceilings: Mapping[str, str] = field(default_factory=dict)
    risks: Mapping[str, float] = field(default_factory=dict)
    category_risks: Mapping[tuple[str, str], float] = field(default_factory=dict)


def generate(
    spark: SparkSession,
    contract: Contract,
    spec: SyntheticDataSpec,
    row_count: int,
    seed: int,
) -> DataFrame:
    """Generate ``row_count`` synthetic rows that satisfy the contract.

    Every random value is a hash of the seed, the column and the row number, so the output is
    deterministic regardless of partitioning or task retries.
    """

    def uniform_expr(name: str) -> str:
        return f"(shiftrightunsigned(xxhash64({seed}, {literal(name)}, _row), 11) / {2**53})"

    df = spark.range(row_count).toDF("_row")
    for name in contract.features:
        df = with_columns(
            df, {name: _sample_feature_expr(contract[name], spec, uniform_expr(name))}
        )

    log_odds = [literal(spec.intercept)]
    for name, weight in spec.risks.items():
        low, high = contract[name].bounds
        log_odds.append(
            f"({quoted(name)} - {literal(low)}) * {literal(weight / (high - low))}"
        )
    for (name, category), weight in spec.category_risks.items():
        log_odds.append(
            f"IF({quoted(name)} = {literal(category)}, {literal(weight)}, 0)"
        )
    label = f"bigint({uniform_expr(contract.target)} < 1 / (1 + exp(-({' + '.join(log_odds)}))))"
    prefix = literal(f"{spec.key_prefix}-{seed:06d}-")
    key = f"{prefix} || lpad(string(_row), greatest(length(string(_row)), 6), '0')"
    records = with_columns(
        df, {**dict.fromkeys(contract.key, key), contract.target: label}
    )
    return records.select(contract.names)


def shift_features(
    df: DataFrame, contract: Contract, shift_percents: Mapping[str, int]
) -> DataFrame:
    """Shift features by signed percentages of their ranges, clamped to the contract bounds."""
    shift_exprs = {
        name: _shift_value_expr(quoted(name), contract[name], Fraction(percent, 100))
        for name, percent in shift_percents.items()
    }
    return with_columns(df, shift_exprs)


def shift_histogram(
    counts: DataFrame,
    contract: Contract,
    shift_percents: Mapping[str, int],
    strengths: Sequence[int],
) -> DataFrame:
    """Apply the feature shifts to a histogram, scaled by each ``strength_percent``.

    Shifting the distinct values avoids copying the table for each strength.
    """

    def shifted_number_expr(strength: int) -> str:
        cases = [
            f"WHEN {literal(name)} THEN "
            + _shift_value_expr(
                "number", contract[name], Fraction(percent * strength, 100 * 100)
            )
            for name, percent in shift_percents.items()
        ]
        return f"CASE column_name {' '.join(cases)} ELSE number END"

    projections = [
        {"strength_percent": literal(s), "number": shifted_number_expr(s)}
        for s in strengths
    ]
    return merge_histogram_counts(
        melt(counts, ["column_name", "category", "count"], projections),
        ["strength_percent"],
    )


def plant_violations(
    records: DataFrame, contract: Contract, category_column: str, range_column: str
) -> DataFrame:
    """Inject violations into the first three typed rows of each delivery.

    The first gets an unknown category, the second a value just below its lower bound and the third
    a duplicate of the first row's key. ``planted`` records the violation type.
    """
    injection_targets = aggregate(
        top_n_per_group(records, ["delivery_id"], ["row_no"], 3),
        ["delivery_id"],
        _leading="sort_array(collect_list(row_no))",
        _donor=f"min_by(struct({column_list(contract.key)}), row_no)",
    )
    violations = {
        "category": {category_column: literal(f"unsupported-{category_column}")},
        "range": {range_column: literal(contract[range_column].bounds[0] - 1)},
        "duplicate_key": {name: f"_donor.{quoted(name)}" for name in contract.key},
    }
    violation_type_expr = f"get({literal(list(violations))}, int(array_position(_leading, row_no)) - 1) AS planted"
    corrupted_columns = {
        name: f"IF(planted = '{violation_type}', {value}, {quoted(name)})"
        for violation_type, overrides in violations.items()
        for name, value in overrides.items()
    }
    tagged_records = get_delivery_rows(
        materialize(injection_targets), records, "_leading", "_donor"
    ).selectExpr("*", violation_type_expr)
    return with_columns(tagged_records, corrupted_columns).drop("_leading", "_donor")


def _sample_feature_expr(column: Field, spec: SyntheticDataSpec, uniform: str) -> str:
    if not column.is_number:
        return f"{literal(column.allowed)}[int({uniform} * {len(column.allowed)})]"
    low, high = map(literal, column.bounds)
    if column.name in spec.modes:
        mode = literal(spec.modes[column.name])
        fraction = f"IF({uniform} < {mode}, sqrt({uniform} * {mode}), 1 - sqrt((1 - {uniform}) * (1 - {mode})))"
        return _round_to_column_precision(
            f"{low} + ({high} - {low}) * {fraction}", column
        )
    span = f"(least({high}, {spec.ceilings.get(column.name, high)}) - {low})"
    if column.kind is Kind.INTEGER:
        return _round_to_column_precision(
            f"{low} + floor({uniform} * ({span} + 1))", column
        )
    return _round_to_column_precision(f"{low} + {uniform} * {span}", column)


def _shift_value_expr(value: str, column: Field, range_fraction: Fraction) -> str:
    offset = range_fraction * Fraction(column.bounds[1] - column.bounds[0])
    shifted = f"{value} + {literal(math.trunc(offset) if column.kind is Kind.INTEGER else float(offset))}"
    low, high = map(literal, column.bounds)
    return _round_to_column_precision(
        f"IF({shifted} < {low}, {low}, IF({shifted} > {high}, {high}, {shifted}))",
        column,
    )


def _round_to_column_precision(value: str, column: Field) -> str:
    """Return SQL that rounds to a whole number for integer columns, or to two decimals otherwise."""
    return (
        f"bigint(rint({value}))"
        if column.kind is Kind.INTEGER
        else f"round({value}, 2)"
    )
