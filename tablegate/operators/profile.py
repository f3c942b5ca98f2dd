"""Descriptive statistics of deliveries and of whole tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tablegate.contract import Contract
from tablegate.functions.cells import is_allowed, is_missing
from tablegate.functions.sql import alias_columns, is_finite, literal, quoted, struct
from tablegate.operators.histogram import build_histogram
from tablegate.operators.records import parse_records, raw
from tablegate.operators.relational import aggregate, join_counts, melt, with_columns
from tablegate.operators.running import group_sum, with_running_aggregates, sum_before
from tablegate.operators.violations import count_duplicate_records
from tablegate.session import collect_bounded, create_local_df
from tablegate.sources.scratch import materialize_if_large

NUMERIC_STATISTICS = ["minimum", "maximum", "mean", "median", "standard_deviation"]

# A quantile sketch of this accuracy has a relative rank error of at most 1/2000.
_SKETCH_ACCURACY = 2000
_MEDIAN_BRACKET = [0.5 - 4 / _SKETCH_ACCURACY, 0.5 + 4 / _SKETCH_ACCURACY]
# 2**14 HyperLogLog registers give distinct counts a standard error below one percent.
_DISTINCT_SKETCH_BITS = 14


def count_missing_cells(
    df: DataFrame, contract: Contract, groups: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` and ``unreadable_count`` per group and column."""

    def build_count_exprs(name: str) -> dict[str, str]:
        missing_count = f"count_if({is_missing(raw(name), contract)})"
        return {
            "row_count": "count(*)",
            "missing_count": missing_count,
            "unreadable_count": f"count(*) - count({quoted(name)}) - {missing_count}",
        }

    return _aggregate_per_column(
        parse_records(df, contract),
        groups,
        {name: build_count_exprs(name) for name in contract.names},
    )


def category_counts(
    df: DataFrame, contract: Contract, groups: Sequence[str]
) -> DataFrame:
    """Count rows per group, categorical feature and ``category``, and flag allowed categories.

    All missing cells form one null category.
    """
    projections = [
        {
            "column_name": literal(name),
            "category": quoted(name),
            "is_allowed": is_allowed(quoted(name), contract[name]),
        }
        for name in contract.categoricals
    ]
    return aggregate(
        melt(parse_records(df, contract), groups, projections),
        [*groups, "column_name", "category"],
        row_count="count(*)",
        is_allowed="bool_and(is_allowed)",
    )


def label_proportions(
    df: DataFrame, contract: Contract, groups: Sequence[str]
) -> DataFrame:
    """Count rows per group and ``label``, allowed or not, with their share of the labelled rows."""
    labels = parse_records(df, contract).withColumnRenamed(contract.target, "label")
    counts = aggregate(labels, [*groups, "label"], row_count="count(label)").where(
        "row_count > 0"
    )
    totals = with_running_aggregates(
        materialize_if_large(counts), groups, ["label"], total=group_sum("row_count")
    )
    return totals.selectExpr(
        *groups, "label", "row_count", "row_count / total AS share"
    )


def count_duplicate_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Count total rows, duplicate rows and duplicate keys per delivery.

    The first occurrence of a record or key does not count as a duplicate.
    """
    duplicates_per_key = aggregate(
        count_duplicate_records(df, contract),
        ["delivery_id", *contract.key, "key_copies"],
        surplus="sum(row_copies - 1)",
    )
    duplicate_counts = aggregate(
        duplicates_per_key,
        ["delivery_id"],
        duplicate_row_count="sum(surplus)",
        duplicate_key_count="sum(key_copies - 1)",
    )
    row_counts = aggregate(df, ["delivery_id"], row_count="count(*)")
    return join_counts(row_counts, duplicate_counts, "delivery_id")


def summarize_groups(
    df: DataFrame, groups: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``value_count`` and exact ``NUMERIC_STATISTICS`` per group and non-empty column."""
    return summarize_counts(
        materialize_if_large(build_histogram(df, groups, columns)), groups
    )


def summarize_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Like ``summarize_groups``, but for the numeric columns of a materialized histogram."""
    keys = [*groups, "column_name"]
    ranked = with_running_aggregates(
        counts.where("number IS NOT NULL"),
        keys,
        ["number"],
        below=sum_before("count"),
        size=group_sum("count"),
        mass=group_sum("count * number"),
    )
    stddev_expr = "sqrt(sum(count * pow(number - mass / size, 2)) / sum(count))"
    return aggregate(
        ranked,
        keys,
        value_count="sum(count)",
        minimum="min(number)",
        maximum="max(number)",
        mean=f"IF(count(*) = 1, min(number), {_mean_expr('number', 'count')})",
        # Average the one or two values at the middle rank.
        median="avg(IF(size BETWEEN 2 * below AND 2 * (below + count), number, NULL))",
        standard_deviation=f"IF(count(*) = 1, 0D, {stddev_expr})",
    )


def summarize_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``missing_count``, ``value_count`` and exact ``NUMERIC_STATISTICS`` per column.

    Null, NaN and infinite values count as missing. The table is scanned twice and never sorted:
    the first scan also bounds each median with a quantile sketch, and the second clamps all values
    to those bounds, which preserves the median and leaves few distinct values to rank.
    """
    casts = {name: f"double({quoted(name)})" for name in columns}
    finite_values = df.selectExpr(
        *alias_columns(
            {
                name: f"IF({is_finite(expr)}, {expr}, NULL)"
                for name, expr in casts.items()
            }
        )
    )
    summary = _aggregate_per_column(
        finite_values, [], {name: _summary_exprs(quoted(name)) for name in columns}
    )
    summary_rows = collect_bounded(summary, len(columns), "columns")
    median_bounds = {
        row.column_name: row.bracket for row in summary_rows if row.bracket
    }
    medians = (
        _compute_exact_medians(finite_values, median_bounds) if median_bounds else {}
    )
    return create_local_df(
        df.sparkSession,
        [(*row[:-1], medians.get(row.column_name)) for row in summary_rows],
        """column_name string, missing_count bigint, value_count bigint, minimum double,
        maximum double, mean double, standard_deviation double, median double""",
    ).selectExpr("column_name", "missing_count", "value_count", *NUMERIC_STATISTICS)


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate quantiles per column and ``percent``, with a relative rank error of at most 0.05%."""
    probabilities = [percent / 100 for percent in percents]
    quantile_exprs = {
        name: {
            "value_count": f"count({quoted(name)})",
            "estimates": _approx_percentile_expr(quoted(name), probabilities),
        }
        for name in columns
    }
    explode_expr = f"explode(map_from_arrays({literal(percents)}, estimates)) AS (percent, estimate)"
    return (
        _aggregate_per_column(df, [], quantile_exprs)
        .selectExpr("*", explode_expr)
        .select("column_name", "percent", "value_count", "estimate")
    )


def approximate_distinct_keys(df: DataFrame, period: str, key: str) -> DataFrame:
    """Estimate distinct keys per period (``keys``) and cumulatively (``keys_to_date``).

    Also returns ``row_count``, and omits periods without keys. Sketches are mergeable, so the
    cumulative count needs no second scan. The unpartitioned window processes only one sketch
    per calendar period.
    """
    sketches = aggregate(
        df,
        [period],
        row_count=f"count({quoted(key)})",
        sketch=f"hll_sketch_agg({quoted(key)}, {_DISTINCT_SKETCH_BITS})",
    )
    cumulative_sketch = f"hll_union_agg(sketch) OVER (ORDER BY {period})"
    return sketches.where("row_count > 0").selectExpr(
        period,
        "row_count",
        "hll_sketch_estimate(sketch) AS keys",
        f"hll_sketch_estimate({cumulative_sketch}) AS keys_to_date",
    )


def _aggregate_per_column(
    df: DataFrame, groups: Sequence[str], measures: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Aggregate every column's measures in one pass, into one row per group and ``column_name``."""
    structs = [
        struct({"column_name": literal(name), **agg_exprs})
        for name, agg_exprs in measures.items()
    ]
    totals = aggregate(df, groups, _columns=f"array({', '.join(structs)})")
    return totals.selectExpr(*groups, "inline(_columns)")


def _mean_expr(value: str, weight: str) -> str:
    """Return SQL for a weighted mean.

    Large magnitudes are summed separately. Otherwise small values would be lost to floating-point
    rounding, even when the large ones cancel out.
    """
    partial_sums = [
        f"sum(IF(abs({value}) {op} 1e9, {weight} * {value}, 0))" for op in ("<", ">=")
    ]
    return f"try_divide({' + '.join(partial_sums)}, sum({weight}))"


def _approx_percentile_expr(value: str, probabilities: Sequence[float]) -> str:
    return f"percentile_approx(double({value}), {literal(probabilities)}, {_SKETCH_ACCURACY})"


def _summary_exprs(value: str) -> dict[str, str]:
    return {
        "missing_count": f"count(*) - count({value})",
        "value_count": f"count({value})",
        "minimum": f"min({value})",
        "maximum": f"max({value})",
        "mean": _mean_expr(value, f"int({value} IS NOT NULL)"),
        "standard_deviation": f"stddev_pop({value})",
        "bracket": _approx_percentile_expr(value, _MEDIAN_BRACKET),
    }


def _compute_exact_medians(
    df: DataFrame, median_bounds: Mapping[str, Sequence[float]]
) -> dict[str, float]:
    clamp_exprs = {}
    for name, bounds in median_bounds.items():
        value, (low, high) = quoted(name), map(literal, bounds)
        clamp_exprs[name] = (
            f"IF({value} IS NULL, NULL, least(greatest({value}, {low}), {high}))"
        )
    summary = summarize_groups(with_columns(df, clamp_exprs), [], list(median_bounds))
    return dict(
        collect_bounded(
            summary.select("column_name", "median"), len(median_bounds), "medians"
        )
    )
