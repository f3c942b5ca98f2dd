"""Jobs that generate valid, drifted and invalid data to test the validation and drift gates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablegate.customers import CUSTOMERS
from tablegate.operators import drift, rehearsal
from tablegate.operators.deliveries import get_delivery_rows
from tablegate.operators.records import cast_valid_rows
from tablegate.plans.inputs import Inputs
from tablegate.session import run_concurrently
from tablegate.sources.scratch import materialize

# Each feature's mode as a fraction of its range, and its effect on the log-odds of churn.
SYNTHETIC_CUSTOMER_SPEC = rehearsal.SyntheticDataSpec(
    key_prefix="CUST",
    intercept=-3.2,
    modes={
        "age": 0.35,
        "monthly_spend": 0.25,
        "support_tickets_90d": 0.10,
        "late_payments_12m": 0.05,
        "usage_hours_monthly": 0.30,
    },
    ceilings={"tenure_months": "(age - 18) * 12"},
    risks={
        "tenure_months": -4.0,
        "monthly_spend": 1.5,
        "support_tickets_90d": 6.0,
        "late_payments_12m": 5.5,
        "usage_hours_monthly": -5.0,
    },
    category_risks={("plan_type", "basic"): 0.9, ("plan_type", "premium"): -0.75},
)

# Simulated drift, as a percentage of each feature's allowed range.
DRIFT_PERCENTS = {
    "monthly_spend": 25,
    "support_tickets_90d": 20,
    "usage_hours_monthly": -25,
}


def generate_rehearsal_table(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate a valid, baseline-sized synthetic table to test at scale without customer data."""
    row_count = Inputs(spark, data_dir).baseline.count()
    return rehearsal.generate(
        spark, CUSTOMERS, SYNTHETIC_CUSTOMER_SPEC, row_count, seed
    )


def inject_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift three baseline features to produce a drifted batch that still passes validation."""
    return rehearsal.shift_features(
        Inputs(spark, data_dir).baseline, CUSTOMERS, DRIFT_PERCENTS
    )


def inject_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject an invalid category, out-of-range value and duplicate key into each valid delivery."""
    inputs = Inputs(spark, data_dir)
    records_df = cast_valid_rows(inputs.rows, CUSTOMERS)
    # Inject before the join so each scan task can find the first rows of its own input split.
    validation_df, injected_df = run_concurrently(
        spark,
        inputs.verdicts,
        lambda: rehearsal.plant_violations(records_df, CUSTOMERS, "region", "age"),
    )
    corrupted_df = get_delivery_rows(validation_df.where("is_valid"), injected_df)
    return corrupted_df.select(
        "delivery_id", "row_no", "customer_id", "age", "region", "planted"
    )


def drift_gate_rehearsal(
    spark: SparkSession, data_dir: str, strengths: Sequence[int] = (0, 2, 10, 25, 100)
) -> DataFrame:
    """Simulate holdout drift at several strengths to find the level that triggers retraining."""
    inputs = Inputs(spark, data_dir)
    group_cols = ["strength_percent"]
    baseline_counts, holdout_counts = run_concurrently(
        spark,
        lambda: drift.feature_counts(inputs.baseline, CUSTOMERS),
        lambda: drift.feature_counts(inputs.holdout, CUSTOMERS),
    )
    shifted_counts = materialize(
        rehearsal.shift_histogram(holdout_counts, CUSTOMERS, DRIFT_PERCENTS, strengths)
    )
    gate_results_df = drift.evaluate_drift_gate(
        drift.column_verdicts(baseline_counts, shifted_counts, group_cols),
        CUSTOMERS,
        group_cols,
    )
    drifted_features_expr = "array_join(drifted_features, ',') AS drifted_features"
    return gate_results_df.selectExpr(
        *group_cols, "drifted_count", drifted_features_expr, "is_significant"
    )
