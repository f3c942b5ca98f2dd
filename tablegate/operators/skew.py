"""Data skew handling: hot group detection and salted joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators.relational import aggregate, prune_to_values
from tablegate.session import is_small
from tablegate.sources.scratch import materialize

HOT_GROUP_ROWS_SETTING = "spark.tablegate.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Groups above this row count are split even when there are few shuffle partitions.
MOST_ROWS_OF_A_GROUP = 500_000


def hot_group_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a group is considered hot.

    This is the average shuffle partition size, subject to a cap and a configurable minimum, so
    there are fewer hot groups than shuffle partitions, or at most one per ``MOST_ROWS_OF_A_GROUP``
    rows.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_threshold = int(
        spark.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    return max(
        min(total_rows // num_partitions + 1, MOST_ROWS_OF_A_GROUP), min_threshold
    )


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the table's source data is small."""
    return F.broadcast(table) if is_small(table) else table


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``keys_df``, pushing small key sets down to the scan."""
    return prune_to_values(rows, keys_df, keys[0]).join(
        with_join_hint(keys_df.select(keys)), keys, "left_semi"
    )


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    sizes: DataFrame | None = None,
    how: str = "inner",
    salt: str = "row_no",
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table with one row per key, salting hot keys.

    A small lookup is broadcast. Otherwise each hot key's rows are spread over salt buckets by
    hashing the ``salt`` columns, which must differ between rows. Its lookup row is replicated to
    each bucket, and only the list of hot keys is broadcast. Rows are counted per key first,
    unless a materialized ``sizes`` table provides the counts in its ``size`` column.
    """
    if is_small(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, how)
    if sizes is None:
        sizes = materialize(aggregate(rows, keys, size="count(*)"))
    max_group_size, total_rows = sizes.selectExpr("max(size)", "sum(size)").first()
    threshold = hot_group_threshold(rows.sparkSession, total_rows or 0)
    if (max_group_size or 0) <= threshold:
        return rows.join(lookup_df, keys, how)
    hot_keys_df = sizes.where(f"size > {threshold}").selectExpr(
        *keys, f"ceil(size / {threshold}) AS _pieces"
    )
    bucket_count_expr = "coalesce(_pieces, 1)"

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(F.broadcast(hot_keys_df), keys, "left")
        return joined_df.selectExpr("*", f"{salt_expr} AS _salt").drop("_pieces")

    salted_df = with_salt(rows, f"pmod(xxhash64({salt}), {bucket_count_expr})")
    replicated_lookup_df = with_salt(
        lookup_df, f"explode(sequence(0, {bucket_count_expr} - 1))"
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop("_salt")
