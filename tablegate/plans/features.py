"""Jobs that prepare training data: prechecks, splitting, class weights and feature encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.customers import CUSTOMERS
from tablegate.models.preprocessing import Preprocessing
from tablegate.operators.split import (
    precheck_deliveries,
    with_class_weights,
    with_split,
)
from tablegate.plans.inputs import Inputs
from tablegate.settings import TrainingPolicy
from tablegate.sources.scratch import materialize


def training_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first training precondition that each delivery fails, or ``ok``."""
    inputs = Inputs(spark, data_dir)
    precheck_results = precheck_deliveries(inputs.deliveries, inputs.rows, CUSTOMERS)
    column_renames = {"negatives": "retained_count", "positives": "churned_count"}
    return precheck_results.withColumnsRenamed(column_renames)


def stratified_split(
    spark: SparkSession, data_dir: str, policy: TrainingPolicy = TrainingPolicy()
) -> DataFrame:
    """Create a seeded random split of the baseline that preserves label proportions exactly."""
    baseline = Inputs(spark, data_dir).baseline.select("customer_id", "churned")
    return with_split(baseline, CUSTOMERS, policy.validation_fraction, policy.seed)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holdout feature matrix, with scaling and encoding fitted on the baseline."""
    inputs = Inputs(spark, data_dir)
    preprocessing = Preprocessing.fit(inputs.baseline, CUSTOMERS)
    return inputs.holdout.select("customer_id", *preprocessing.columns(CUSTOMERS))


def one_hot_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode delivery rows with the baseline vocabulary; unseen categories are all zeros."""
    inputs = Inputs(spark, data_dir)
    preprocessing = Preprocessing.fit(inputs.baseline, CUSTOMERS)
    one_hot_columns = [
        preprocessing.bits(name).alias(f"{name}_bits")
        for name in CUSTOMERS.categoricals
    ]
    return inputs.rows.select("delivery_id", "row_no", *one_hot_columns)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a balanced class weight to each training row."""
    labels = materialize(
        Inputs(spark, data_dir).curated().select("customer_id", "churned")
    )
    return with_class_weights(labels, "churned")
