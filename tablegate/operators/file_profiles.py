"""Compute one data profile per valid file, for any number of files at once.

Profiles use the ``profile_report`` schema. They contain aggregates and never record keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.contract import Contract
from tablegate.functions.sql import literal, sorted_struct, struct
from tablegate.operators.deliveries import get_delivery_records
from tablegate.operators.histogram import build_histogram
from tablegate.operators.profile import NUMERIC_STATISTICS, summarize_counts
from tablegate.operators.relational import aggregate
from tablegate.operators.skew import join_salted
from tablegate.sources.scratch import materialize

_DELIVERY_ID = "delivery_id"
_COLUMN_KEY = [_DELIVERY_ID, "column_name"]
_TABLE_STATISTICS = ("row_count", "feature_count", "duplicate_row_count")


def file_profiles(
    valid_files: DataFrame, rows: DataFrame, contract: Contract
) -> DataFrame:
    """Add a nested ``profile`` to stored validation results of valid files with a ``file_sha256``.

    Its keys are sorted and its statistics are independent of row order and partitioning, so the
    same file always serializes to byte-identical JSON. ``value_counts`` covers the columns that
    have allowed values in the contract.
    """
    enum_columns = [field.name for field in contract.fields if field.allowed]
    records = get_delivery_records(valid_files, rows, contract)
    counts = materialize(
        build_histogram(records, [_DELIVERY_ID], contract.numerics, enum_columns)
    )
    summary_expr = sorted_struct({name: name for name in NUMERIC_STATISTICS})
    numerics = aggregate(
        _summarize_deterministically(counts),
        [_DELIVERY_ID],
        _numerics=_map_agg_expr("column_name", summary_expr),
    )
    value_counts_expr = _map_agg_expr("category", "count")
    value_counts = aggregate(
        counts.where("category IS NOT NULL"), _COLUMN_KEY, by_value=value_counts_expr
    )
    categories = aggregate(
        value_counts,
        [_DELIVERY_ID],
        _categories=_map_agg_expr("column_name", "by_value"),
    )
    profile = {
        "dataset_name": "substring_index(batch_name, '/', -1)",
        "data_version": "file_sha256",
        "schema_version": literal(contract.schema_version),
        "row_count": "row_count",
        "feature_count": literal(len(contract.features)),
        "feature_names": literal(contract.features),
        "feature_types": _map(
            {name: contract[name].kind.value for name in contract.features}
        ),
        "drift_evaluated": "false",
        "drifted_features": "CAST(array() AS array<string>)",
        # Validation already confirmed there are no missing values and no duplicate keys or rows.
        "missing_counts": _map(dict.fromkeys(contract.names, 0)),
        "duplicate_row_count": "0",
        "numeric_summaries": "coalesce(_numerics, map())",
        "value_counts": "coalesce(_categories, map())",
    }
    joined = valid_files.join(numerics, _DELIVERY_ID, "left").join(
        categories, _DELIVERY_ID, "left"
    )
    return joined.selectExpr(
        *valid_files.columns, f"{sorted_struct(profile)} AS profile"
    )


def profile_statistics_expr(profile: str) -> str:
    """Build SQL that flattens a profile to an array of ``(column_name, statistic, value)`` structs.

    File-level statistics use the column name ``*``.
    """

    def build_stat_struct(column: str, statistic: str, value: str) -> str:
        return struct(
            {"column_name": column, "statistic": statistic, "value": f"double({value})"}
        )

    def flatten_column_stats(field: str, stats_expr: str) -> str:
        return (
            f"flatten(transform(map_entries({profile}.{field}), own -> {stats_expr}))"
        )

    table_stats = (
        build_stat_struct("'*'", literal(name), f"{profile}.{name}")
        for name in _TABLE_STATISTICS
    )
    numeric_stats = (
        build_stat_struct("own.key", literal(name), f"own.value.{name}")
        for name in NUMERIC_STATISTICS
    )
    category_stat = build_stat_struct(
        "own.key", "'count:' || category.key", "category.value"
    )
    array_exprs = [
        f"array({', '.join(table_stats)})",
        flatten_column_stats(
            "missing_counts",
            f"array({build_stat_struct('own.key', "'missing_count'", 'own.value')})",
        ),
        flatten_column_stats("numeric_summaries", f"array({', '.join(numeric_stats)})"),
        flatten_column_stats(
            "value_counts",
            f"transform(map_entries(own.value), category -> {category_stat})",
        ),
    ]
    return f"concat({', '.join(array_exprs)})"


def _summarize_deterministically(counts: DataFrame) -> DataFrame:
    """Compute ``summarize_counts`` with an order-independent mean and standard deviation.

    Deviations from the median are scaled to [-1, 1] and summed exactly as decimals.
    """
    scale_expr = "pow(2, ceil(log2(greatest(maximum - minimum, 1e-300)))) AS unit"
    exact_columns = ["minimum", "maximum", "median", "value_count"]
    exact_stats = materialize(
        summarize_counts(counts, [_DELIVERY_ID]).selectExpr(
            *_COLUMN_KEY, *exact_columns, scale_expr
        )
    )
    power_sum_expr = "double(sum(CAST(count * pow((number - median) / unit, {}) AS decimal(38, 24))))".format
    moments = aggregate(
        join_salted(
            counts.where("number IS NOT NULL"), exact_stats, _COLUMN_KEY, salt="number"
        ),
        exact_stats.columns,
        shift=power_sum_expr(1),
        spread=power_sum_expr(2),
    )
    return moments.selectExpr(
        "*",
        "IF(shift = 0, median, (median * value_count + unit * shift) / value_count) AS mean",
        "unit * sqrt(spread / value_count - pow(shift / value_count, 2)) AS standard_deviation",
    )


def _map_agg_expr(key: str, value: str) -> str:
    """Build SQL to aggregate a sorted map, bounded by the contract's columns and allowed values."""
    entries = f"collect_list(struct({key} AS name, {value} AS value))"
    comparator = (
        "(one, other) -> int(one.name > other.name) - int(one.name < other.name)"
    )
    return f"map_from_entries(array_sort({entries}, {comparator}))"


def _map(entries: dict[str, str | int]) -> str:
    return f"map({', '.join(literal(part) for entry in sorted(entries.items()) for part in entry)})"
