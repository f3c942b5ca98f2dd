"""Streaming validation of uploads whose rows arrive out of order across many micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablegate.contract import Contract
from tablegate.operators.records import is_unclean, parse_records
from tablegate.operators.relational import aggregate, join_counts
from tablegate.operators.validation import has_key, rows_pass
from tablegate.sources.store import Store
from tablegate.streaming.runner import start

UPLOAD_TOTALS = "upload_totals"
DUPLICATE_KEYS = "repeated_keys"


def validate_rows(
    rows: DataFrame,
    store: Store,
    contract: Contract,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains the counts read by ``get_upload_validation_results``.

    A single streaming aggregation counts rows per delivery and per (delivery, key). It has no
    watermark, so duplicates are detected however late they arrive, and it is partitioned by key,
    so a large upload is distributed across all tasks. Only totals and duplicate keys are emitted
    from the state store, and each micro-batch appends only the counts it updated.
    """
    key_columns = ["delivery_id", *contract.key]
    counts = (
        parse_records(rows, contract)
        .select(*key_columns, F.expr(is_unclean(contract)).alias("is_unclean"))
        .groupingSets([["delivery_id"], key_columns], *key_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_unclean").alias("unclean_rows"),
            (F.grouping_id() > 0).alias("is_total"),
        )
        .where(f"is_total OR {has_key(contract)} AND row_count > 1")
    )

    def append_counts(batch_df: DataFrame) -> None:
        target_table = F.when(F.col("is_total"), UPLOAD_TOTALS).otherwise(
            DUPLICATE_KEYS
        )
        routed_df = batch_df.withColumn("_counts", target_table).drop("is_total")
        store.distribute(routed_df, "_counts", [UPLOAD_TOTALS, DUPLICATE_KEYS])

    return start(
        counts,
        store,
        "validate_rows",
        append_counts,
        trigger_interval,
        output_mode="update",
    )


def get_upload_validation_results(store: Store, contract: Contract) -> DataFrame:
    """Return ``row_count``, ``unclean_rows``, ``duplicate_key_rows``, ``rows_pass`` per delivery.

    Counts increase monotonically, so the maximum stored value is the latest.
    """
    max_exprs = {name: f"max({name})" for name in ("row_count", "unclean_rows")}
    totals = aggregate(store.read(UPLOAD_TOTALS), ["delivery_id"], **max_exprs)
    key_counts = aggregate(
        store.read(DUPLICATE_KEYS), ["delivery_id", *contract.key], **max_exprs
    )
    duplicate_counts = aggregate(
        key_counts, ["delivery_id"], duplicate_key_rows="sum(row_count)"
    )
    delivery_counts = join_counts(totals, duplicate_counts, "delivery_id")
    return delivery_counts.selectExpr("*", f"{rows_pass(contract)} AS rows_pass")
