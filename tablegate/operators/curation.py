"""Build the curated dataset by deduplicating the baseline and accepted deliveries on the key.

The whole row comes from the source with the greatest batch name, regardless of arrival order. The
baseline has no batch name and has the lowest precedence.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablegate.contract import Contract
from tablegate.functions.sql import first_matching_label, column_list, literal, quoted
from tablegate.operators.deliveries import get_delivery_records
from tablegate.operators.relational import (
    aggregate,
    join_counts,
    keep_last,
    melt,
    union_all,
)
from tablegate.operators.running import rows_before, with_running_aggregates, sum_before
from tablegate.sources.scratch import materialize, materialize_if_large

SOURCE_COLUMN = "source_batch"


def union_sources(
    baseline: DataFrame,
    accepted: DataFrame,
    rows: DataFrame,
    contract: Contract,
    *delivery_columns: str,
) -> DataFrame:
    """Union the typed rows of all sources, adding ``source_batch`` and ``delivery_columns``.

    The added columns are null on baseline rows.
    """
    deliveries = accepted.selectExpr("*", f"batch_name AS {SOURCE_COLUMN}")
    records = get_delivery_records(
        deliveries, rows, contract, SOURCE_COLUMN, *delivery_columns
    )
    data_columns = list(map(quoted, contract.names))
    metadata_columns = list(map(quoted, [SOURCE_COLUMN, *delivery_columns]))
    return union_all(
        [
            records.selectExpr(*data_columns, *metadata_columns),
            baseline.selectExpr(*data_columns),
        ]
    )


def curate(sources: DataFrame, contract: Contract) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``source_batch``."""
    return keep_last(sources, contract.key, [SOURCE_COLUMN])


def curate_versions(
    baseline: DataFrame,
    versions: Mapping[str, DataFrame],
    rows: DataFrame,
    contract: Contract,
) -> DataFrame:
    """Curate several sets of accepted deliveries with one scan and one shuffle.

    The result has one row per key and one struct column per version, holding ``source_batch``
    and the other columns of the retained row. The struct is null if the version lacks the key.

    Deduplication runs only after the shuffle. Map-side aggregation would sort every scan and
    shuffle a copy of each row per version for little gain, as keys are unique in a valid source.
    """
    delivery_columns = ["delivery_id", "batch_name"]
    memberships = union_all(
        accepted.selectExpr(*delivery_columns, f"{literal(name)} AS version")
        for name, accepted in versions.items()
    )
    flags = {
        f"_in_{n}": f"any(version = {literal(name)})" for n, name in enumerate(versions)
    }
    flagged_deliveries = aggregate(memberships, delivery_columns, **flags)
    row_expr = f"struct({column_list([SOURCE_COLUMN, *contract.attributes])})"
    dedup_exprs = {
        name: f"max(IF(coalesce({flag}, true), {row_expr}, NULL))"
        for name, flag in zip(versions, flags, strict=True)
    }
    sources = union_sources(
        baseline, materialize(flagged_deliveries), rows, contract, *flags
    )
    return aggregate(sources.repartition(*contract.key), contract.key, **dedup_exprs)


def version_diff(
    versions: DataFrame, contract: Contract, old: str, new: str
) -> DataFrame:
    """Return the keys added, removed or changed in value between two curated versions."""
    old, new = quoted(old), quoted(new)
    diff_exprs = [
        first_matching_label({name: f"{old}.{quoted(name)} != {new}.{quoted(name)}"})
        for name in contract.attributes
    ]
    change_conditions = {
        "added": f"{old} IS NULL AND {new} IS NOT NULL",
        "removed": f"{old} IS NOT NULL AND {new} IS NULL",
        "changed": "_differing != ''",
    }
    return (
        versions.selectExpr(
            "*", f"concat_ws(',', {', '.join(diff_exprs)}) AS _differing"
        )
        .selectExpr(
            *map(quoted, contract.key),
            f"{first_matching_label(change_conditions)} AS change",
            "nullif(_differing, '') AS changed_columns",
            f"{old}.{SOURCE_COLUMN} AS old_batch",
            f"{new}.{SOURCE_COLUMN} AS new_batch",
        )
        .where("change IS NOT NULL")
    )


def summarize_sources(
    sources: DataFrame, accepted: DataFrame, contract: Contract
) -> DataFrame:
    """Return one row with the source, input row, output row and duplicate key counts."""
    totals = sources.selectExpr(
        "count(*) AS input_row_count",
        f"count(DISTINCT {column_list(contract.key)}) AS output_row_count",
    ).selectExpr("*", "input_row_count - output_row_count AS duplicate_key_count")
    return totals.select(
        accepted.selectExpr("count(*) + 1").scalar().alias("source_count"), "*"
    )


def order_sources(baseline: DataFrame, batches: DataFrame) -> DataFrame:
    """Order the sources by ``batch_name``, baseline first. ``batches`` must have a ``row_count``.

    Adds ``source_order`` and ``first_row`` (the source's starting row offset), both zero-based.
    """
    sources = materialize(
        union_all([batches, baseline.selectExpr("count(*) AS row_count")])
    )
    offsets = {"source_order": rows_before(), "first_row": sum_before("row_count")}
    return with_running_aggregates(
        sources, [], ["batch_name", "delivery_id"], **offsets
    )


def source_lineage(
    baseline: DataFrame, accepted: DataFrame, rows: DataFrame, contract: Contract
) -> DataFrame:
    """Count the input rows, retained rows and new keys per source, numbered by precedence."""
    batches = accepted.select("delivery_id", "batch_name", "row_count")
    ordered_sources = materialize_if_large(order_sources(baseline, batches))
    source_ranges = aggregate(
        union_sources(baseline, ordered_sources, rows, contract, "source_order"),
        contract.key,
        _first="min(coalesce(source_order, 0))",
        _last="max(coalesce(source_order, 0))",
    )
    projections = [
        {"source_order": "_last", "is_kept": "true"},
        {"source_order": "_first", "is_kept": "false"},
    ]
    counts = aggregate(
        melt(source_ranges, [], projections),
        ["source_order"],
        kept_rows="count_if(is_kept)",
        new_keys="count_if(NOT is_kept)",
    )
    sources = ordered_sources.selectExpr(
        "source_order", "batch_name", "delivery_id", "row_count AS input_rows"
    )
    return join_counts(sources, counts, "source_order")


def find_holdout_overlap(
    sources: DataFrame, holdout: DataFrame, contract: Contract
) -> DataFrame:
    """Return holdout keys found in the curated dataset, flagging label and feature matches.

    Joining first means that only overlapping keys have to be deduplicated.
    """
    key = list(map(quoted, contract.key))
    label = quoted(contract.target)
    features = f"struct({column_list(contract.features)})"
    holdout_records = holdout.selectExpr(
        *key, f"{label} AS _label", f"{features} AS _features"
    )
    overlap = sources.join(holdout_records, contract.key).selectExpr(
        *key,
        SOURCE_COLUMN,
        f"{label} = _label AS same_label",
        f"{features} = _features AS same_features",
    )
    return curate(overlap, contract)
