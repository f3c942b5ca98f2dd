"""Select and track deliveries by arrival order, redelivery and content fingerprint.

The latest delivery of a ``batch_name`` in arrival order is *current*; it supersedes earlier ones
even if it is invalid. A delivery that is current and valid is *accepted*.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tablegate.contract import Contract
from tablegate.functions.hashing import HASH_WORDS, hash_sums, compute_data_version
from tablegate.functions.sql import column_list
from tablegate.operators.records import cast_valid_rows
from tablegate.operators.relational import (
    aggregate,
    keep_last,
    prune_to_values,
    with_columns,
)
from tablegate.operators.running import max_before, min_before, with_running_aggregates
from tablegate.operators.skew import join_salted
from tablegate.operators.validation import header_names

ARRIVAL_ORDER = ["received_at", "delivery_id"]

# Load number shared by deliveries that were routed together. The zones are partitioned by it.
LOAD_COLUMN = "_load"


def current(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each batch name."""
    return keep_last(deliveries, ["batch_name"], ARRIVAL_ORDER)


def accepted(validation_results: DataFrame) -> DataFrame:
    """Return the current deliveries that passed validation."""
    return current(validation_results).where("is_valid")


def received_before(deliveries: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the deliveries received before the start of ``cutoff_date``."""
    return deliveries.where(f"received_at < TIMESTAMP_NTZ '{cutoff_date}'")


def prune_to_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add filters that let the scan of ``rows`` skip data from other deliveries.

    If both inputs have ``LOAD_COLUMN``, other loads' partitions are pruned regardless of id count.
    """
    if LOAD_COLUMN in rows.columns and LOAD_COLUMN in deliveries.columns:
        rows = prune_to_values(rows, deliveries, LOAD_COLUMN)
    return prune_to_values(rows, deliveries, "delivery_id")


def get_delivery_rows(
    deliveries: DataFrame, rows: DataFrame, *delivery_columns: str
) -> DataFrame:
    """Return the rows of the given deliveries, joined with their ``delivery_columns``."""
    return join_salted(
        rows, deliveries.selectExpr("delivery_id", *delivery_columns), ["delivery_id"]
    )


def get_delivery_records(
    valid_deliveries: DataFrame,
    rows: DataFrame,
    contract: Contract,
    *delivery_columns: str,
) -> DataFrame:
    """Return ``get_delivery_rows`` for valid deliveries, cast to the contract's types."""
    return cast_valid_rows(
        get_delivery_rows(valid_deliveries, rows, *delivery_columns), contract
    )


def with_fingerprints(
    deliveries: DataFrame, rows: DataFrame, contract: Contract
) -> DataFrame:
    """Add ``row_count`` and a ``fingerprint`` of the header and raw rows, ignoring row order."""
    totals = aggregate(
        rows, ["delivery_id"], _rows="count(*)", **hash_sums(contract.names)
    )
    output_exprs = {
        "row_count": "coalesce(_rows, 0)",
        "fingerprint": compute_data_version(
            header_names(deliveries), "_rows", HASH_WORDS
        ),
    }
    joined = deliveries.join(totals, "delivery_id", "left")
    return with_columns(joined, output_exprs).drop("_rows", *HASH_WORDS)


def with_first_occurrence_id(
    df: DataFrame, version_column: str, order_by: list[str], output_column: str
) -> DataFrame:
    """Add ``output_column``, the id of the first row with the same ``version_column`` value.

    ``order_by`` defines the sort order and must end with the id column.
    """
    id_column = order_by[-1]
    ranked = with_running_aggregates(
        df,
        [version_column],
        order_by,
        _first=min_before(f"struct({column_list(order_by)})"),
    )
    return with_columns(
        ranked, {output_column: f"coalesce(_first.{id_column}, {id_column})"}
    ).drop("_first")


def quality_by_month(validation_results: DataFrame) -> DataFrame:
    """Summarize rejections, redeliveries, repairs and rejected clean rows by arrival month."""
    previous = max_before(f"struct({column_list(ARRIVAL_ORDER)}, is_valid)")
    with_previous = with_running_aggregates(
        validation_results, ["batch_name"], ARRIVAL_ORDER, previous=previous
    )
    return aggregate(
        with_previous.selectExpr("*", "trunc(received_at, 'month') AS month"),
        ["month"],
        delivery_count="count(*)",
        rejected_count="count_if(NOT is_valid)",
        rejection_rate="count_if(NOT is_valid) / count(*)",
        redelivery_count="count(previous)",
        repaired_count="count_if(is_valid AND NOT previous.is_valid)",
        row_count="sum(row_count)",
        unclean_rows="sum(unclean_rows)",
        clean_rows_rejected="sum(IF(is_valid, 0, row_count - unclean_rows))",
    )
