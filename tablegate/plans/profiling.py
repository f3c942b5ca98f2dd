"""Jobs that profile the training table and all deliveries, including invalid ones."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tablegate.customers import CUSTOMERS
from tablegate.operators import profile
from tablegate.operators.deliveries import get_delivery_rows
from tablegate.operators.table_profile import profile_report, reported_statistics
from tablegate.operators.validation import require_valid_table
from tablegate.plans.inputs import PER_DELIVERY, Inputs, month_of
from tablegate.session import create_local_df
from tablegate.sources.scratch import materialize
from tablegate.sources.store import Store
from tablegate.workspace.training_set import CURATED

PROFILE_REPORT = "profile_report"

QUANTILE_PERCENTS = (1, 25, 50, 75, 99)


def profile_training_set(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    drifted_features: Iterable[str] = (),
) -> DataFrame:
    """Publish the aggregate profile and the data version of the training table."""
    curated_df = materialize(Inputs(spark, data_dir).curated().select(CUSTOMERS.names))
    report = profile_report(
        require_valid_table(curated_df, CUSTOMERS, CURATED), CUSTOMERS, drifted_features
    )
    Store(spark, workspace).set_document(PROFILE_REPORT, report)
    schema = "column_name string, statistic string, value double"
    return create_local_df(spark, reported_statistics(report), schema)


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per delivery and column."""
    return profile.count_missing_cells(
        Inputs(spark, data_dir).rows, CUSTOMERS, PER_DELIVERY
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max, mean, exact median and stddev of each numeric feature per delivery."""
    parsed_df = Inputs(spark, data_dir).values()
    return profile.summarize_groups(parsed_df, PER_DELIVERY, CUSTOMERS.numerics)


def profile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category frequencies per delivery, including unknown and missing values."""
    return profile.category_counts(
        Inputs(spark, data_dir).rows, CUSTOMERS, PER_DELIVERY
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label counts and proportions per delivery, including invalid labels."""
    return profile.label_proportions(
        Inputs(spark, data_dir).rows, CUSTOMERS, PER_DELIVERY
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each delivery would lose if repeated records or ids were dropped."""
    duplicate_counts_df = profile.count_duplicate_rows(
        Inputs(spark, data_dir).rows, CUSTOMERS
    )
    return duplicate_counts_df.withColumnRenamed(
        "duplicate_key_count", "duplicate_customer_count"
    )


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's quantiles across all deliveries in a single scan."""
    parsed_df = Inputs(spark, data_dir).values()
    return profile.approximate_quantiles(
        parsed_df, CUSTOMERS.numerics, QUANTILE_PERCENTS
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts to size the curation job."""
    inputs = Inputs(spark, data_dir)
    delivery_months_df = inputs.deliveries.select(
        "delivery_id", month_of("received_at")
    )
    records_df = get_delivery_rows(delivery_months_df, inputs.values(), "month")
    distinct_counts_df = profile.approximate_distinct_keys(
        records_df, "month", "customer_id"
    )
    return distinct_counts_df.withColumnsRenamed(
        {"keys": "customers", "keys_to_date": "customers_to_date"}
    )
