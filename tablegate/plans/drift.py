"""Jobs that measure data drift against the baseline and decide whether to retrain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.customers import CUSTOMERS
from tablegate.functions.cells import is_allowed
from tablegate.operators import deliveries, drift
from tablegate.operators.drift_reports import Baseline, reported_verdicts
from tablegate.operators.drift_summary import estimate_drift, summarize_baseline
from tablegate.operators.histogram import build_histogram
from tablegate.operators.order_distances import order_measures
from tablegate.operators.relational import with_columns
from tablegate.operators.share_distances import share_measures
from tablegate.plans.inputs import PER_DELIVERY, Inputs, month_of
from tablegate.session import run_concurrently
from tablegate.settings import DriftPolicy
from tablegate.sources.scratch import materialize
from tablegate.sources.store import Store
from tablegate.workspace.intake import DRIFT_REPORTS, publish_drift_reports

BASELINE_SUMMARY = "baseline_summary"

POLICY = DriftPolicy()

METHOD_OVERRIDES = {
    "age": "ks",
    "monthly_spend": "wasserstein",
    "support_tickets_90d": "jensen_shannon",
    "usage_hours_monthly": "ks",
    "plan_type": "chi_square",
    "churned": "z_test",
}


def drift_report(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    policy: DriftPolicy = POLICY,
) -> DataFrame:
    """Publish a drift report for each accepted delivery and return the per-column results."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, workspace)
    baseline, validation_results = run_concurrently(
        spark,
        lambda: Baseline.prepare(inputs.baseline, CUSTOMERS),
        inputs.fingerprinted_verdicts,
    )
    accepted = deliveries.accepted(validation_results)
    publish_drift_reports(store, baseline, accepted, inputs.rows, CUSTOMERS, policy)
    return reported_verdicts(
        store.read(DRIFT_REPORTS).join(accepted, PER_DELIVERY, "left_semi")
    )


def drift_method_overrides(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    methods: Mapping[str, str] = METHOD_OVERRIDES,
) -> DataFrame:
    """Run ``drift_report`` with per-column overrides of the size-based method selection.

    Useful for applying domain knowledge, such as treating ticket counts as categorical.
    """
    return drift_report(spark, data_dir, workspace, DriftPolicy(methods=dict(methods)))


def drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for every delivery: reject it, keep it without retraining, or retrain."""
    inputs = Inputs(spark, data_dir)
    baseline, validation_results = run_concurrently(
        spark, lambda: drift.feature_counts(inputs.baseline, CUSTOMERS), inputs.verdicts
    )
    valid_records = deliveries.get_delivery_records(
        validation_results.where("is_valid"), inputs.rows, CUSTOMERS
    )
    counts = drift.feature_counts(valid_records, CUSTOMERS, PER_DELIVERY)
    column_results = drift.column_verdicts(baseline, counts, PER_DELIVERY, POLICY)
    gate_results = drift.evaluate_drift_gate(
        column_results, CUSTOMERS, PER_DELIVERY, POLICY
    )
    return validation_results.join(gate_results, PER_DELIVERY, "left").selectExpr(
        "delivery_id",
        "row_count",
        "drifted_count",
        "drift_share",
        "array_join(drifted_features, ',') AS drifted_features",
        "IF(is_valid, IF(is_significant, 'retrain', 'skip'), 'reject') AS decision",
    )


def drift_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label drift for each accepted delivery. Label drift never triggers retraining."""
    inputs = Inputs(spark, data_dir)
    label_columns = [CUSTOMERS.target]
    baseline, accepted = run_concurrently(
        spark,
        lambda: materialize(
            build_histogram(inputs.baseline, categorical=label_columns)
        ),
        inputs.accepted,
    )
    records = deliveries.get_delivery_records(accepted, inputs.rows, CUSTOMERS)
    counts = materialize(
        build_histogram(records, PER_DELIVERY, categorical=label_columns)
    )
    distributions = {
        "baseline": drift.label_distribution(baseline, CUSTOMERS).scalar(),
        "current": F.col("distribution"),
    }
    share_columns = [
        distributions[name][label].alias(f"{name}_share_{label}")
        for name in distributions
        for label in "01"
    ]
    return (
        drift.column_verdicts(baseline, counts, PER_DELIVERY, POLICY)
        .join(drift.label_distribution(counts, CUSTOMERS, PER_DELIVERY), PER_DELIVERY)
        .select("delivery_id", *share_columns, "method", "score", "is_drifted")
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every delivery's numeric features with the two-sample Kolmogorov-Smirnov test."""
    drift_metrics = _numeric_drift_metrics(Inputs(spark, data_dir))
    return _select_drift_columns(
        drift_metrics, "value_count", "ks AS statistic", *_p_value_exprs("ks_p_value")
    )


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wasserstein distance per delivery and numeric feature, scaled by baseline stddev."""
    return _select_drift_columns(
        _numeric_drift_metrics(Inputs(spark, data_dir)),
        "value_count",
        *_distance_exprs("wasserstein"),
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each delivery's category counts against the baseline (chi-square goodness of fit)."""
    return _select_drift_columns(
        _categorical_drift_metrics(Inputs(spark, data_dir)),
        "distinct_count - 1 AS degrees_of_freedom",
        "chi_square AS statistic",
        *_p_value_exprs("chi_square_p_value"),
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jensen-Shannon distance from the baseline per delivery and categorical feature."""
    drift_metrics = _categorical_drift_metrics(Inputs(spark, data_dir))
    return _select_drift_columns(
        drift_metrics,
        "distinct_count AS category_count",
        *_distance_exprs("jensen_shannon"),
    )


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's churn rate with the baseline using a two-proportion z-test."""
    inputs = Inputs(spark, data_dir)
    test_results = drift.rate_tests(
        inputs.baseline, inputs.values(), CUSTOMERS.target, PER_DELIVERY
    )
    return with_columns(test_results, {"is_drifted": POLICY.is_unlikely("p_value")})


def approx_drift_distances(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Estimate drift in each delivery's valid numeric values from a stored baseline summary."""
    inputs = Inputs(spark, data_dir)
    numerics = CUSTOMERS.numerics
    valid_value_exprs = {
        name: f"IF({is_allowed(name, CUSTOMERS[name])}, {name}, NULL)"
        for name in numerics
    }
    store = Store(spark, workspace)
    values = with_columns(inputs.values(), valid_value_exprs)
    summary, counts = run_concurrently(
        spark,
        lambda: store.replace(
            BASELINE_SUMMARY, summarize_baseline(inputs.baseline, numerics)
        ),
        lambda: materialize(build_histogram(values, PER_DELIVERY, numerics)),
    )
    return estimate_drift(summary, counts, PER_DELIVERY)


def curated_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the full curated training table and the original baseline."""
    inputs = Inputs(spark, data_dir)
    baseline, curated = run_concurrently(
        spark,
        lambda: drift.record_counts(inputs.baseline, CUSTOMERS),
        lambda: drift.record_counts(inputs.curated(), CUSTOMERS),
    )
    drift_results = drift.with_significance(
        drift.column_distances(baseline, curated), CUSTOMERS
    )
    return drift_results.select(
        "column_name", "distance", "is_drifted", "is_significant"
    )


def drift_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in accepted rows by quarter and region, against that region's baseline."""
    inputs = Inputs(spark, data_dir)
    group_keys = ["quarter", "region"]
    baseline, counts = run_concurrently(
        spark,
        lambda: drift.feature_counts(inputs.baseline, CUSTOMERS, ["region"]),
        lambda: drift.feature_counts(
            _accepted_rows_by_period(inputs, "quarter"), CUSTOMERS, group_keys
        ),
    )
    distances = drift.column_distances(baseline, counts, group_keys, strata=["region"])
    return distances.withColumnRenamed("value_count", "row_count")


def drift_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accepted rows month over month to distinguish sudden from gradual drift."""
    records = _accepted_rows_by_period(Inputs(spark, data_dir), "month")
    counts = drift.feature_counts(records, CUSTOMERS, ["month"])
    return drift.distances_from_previous(counts, "month", "previous_month").selectExpr(
        "month",
        "column_name",
        "previous_month",
        "value_count AS row_count",
        "distance",
        "is_drifted",
    )


def request_drift_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each month's scoring requests against the baseline, without waiting for labels."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.good_requests("requested_at").select(
        "*", month_of("requested_at")
    )
    baseline, counts = run_concurrently(
        spark,
        lambda: drift.feature_counts(inputs.baseline, CUSTOMERS),
        lambda: drift.feature_counts(requests, CUSTOMERS, ["month"]),
    )
    distances = drift.column_distances(baseline, counts, ["month"])
    drift_results = drift.with_significance(distances, CUSTOMERS, ["month"])
    return drift_results.withColumnRenamed("value_count", "request_count").drop(
        "drift_share"
    )


def _accepted_rows_by_period(inputs: Inputs, period: str) -> DataFrame:
    """Return accepted rows with the start date of the calendar period they were received in."""
    accepted = inputs.accepted().withColumn(period, F.trunc("received_at", period))
    return deliveries.get_delivery_records(accepted, inputs.rows, CUSTOMERS, period)


def _numeric_drift_metrics(inputs: Inputs) -> DataFrame:
    return order_measures(
        *_build_histograms(inputs, numeric=CUSTOMERS.numerics), PER_DELIVERY
    )


def _categorical_drift_metrics(inputs: Inputs) -> DataFrame:
    return share_measures(
        *_build_histograms(inputs, categorical=CUSTOMERS.categoricals), PER_DELIVERY
    )


def _build_histograms(inputs: Inputs, **columns: list[str]) -> list[DataFrame]:
    return run_concurrently(
        inputs.spark,
        lambda: materialize(build_histogram(inputs.baseline, **columns)),
        lambda: materialize(build_histogram(inputs.values(), PER_DELIVERY, **columns)),
    )


def _select_drift_columns(drift_metrics: DataFrame, *columns: str) -> DataFrame:
    return drift_metrics.selectExpr("delivery_id", "column_name", *columns)


def _p_value_exprs(p_value: str) -> list[str]:
    return [f"{p_value} AS p_value", f"{POLICY.is_unlikely(p_value)} AS is_drifted"]


def _distance_exprs(distance: str) -> list[str]:
    return [f"{distance} AS distance", f"{POLICY.is_far(distance)} AS is_drifted"]
