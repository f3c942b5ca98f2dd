"""Jobs that validate deliveries against their data contract and report violations to senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.contract import Contract
from tablegate.customers import CUSTOMERS, TENURE_EXCESS, TENURE_RULE
from tablegate.operators import violations
from tablegate.operators.deliveries import current, quality_by_month
from tablegate.operators.records import breaks, parse_records
from tablegate.operators.validation import (
    validate_deliveries,
    validate_against_contracts,
)
from tablegate.operators.validation_reports import (
    REPORT_SCHEMA,
    as_json,
    issue_list,
    build_validation_reports,
)
from tablegate.plans.inputs import Inputs
from tablegate.sources.scratch import materialize
from tablegate.sources.store import Store
from tablegate.workspace.intake import Intake

CURRENT_REPORTS = "current_validation_reports"

PROPOSED_CONTRACT = CUSTOMERS.amended(
    bounds={"late_payments_12m": (0, 11)},
    allowed={"plan_type": (*CUSTOMERS["plan_type"].allowed, "family", "student")},
    minimum_rows=40,
    ordered=False,
)


def ingest_and_route_deliveries(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Route each delivery in full to the accepted or rejected zone and return the inventory.

    A redelivery overwrites the file of the same name in either zone, even if its quality is worse.
    """
    inputs = Inputs(spark, data_dir)
    intake = Intake(Store(spark, workspace), CUSTOMERS)
    intake.ingest(inputs.deliveries, inputs.rows)
    return intake.inventory().selectExpr(
        "batch_name", "delivery_id", "zone", "row_count", "key_count AS customer_count"
    )


def header_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unexpected, duplicate and out-of-order columns in each delivery's header."""
    return violations.header_faults(Inputs(spark, data_dir).deliveries, CUSTOMERS)


def cell_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each invalid cell with its position, a single error code and its raw text."""
    inputs = Inputs(spark, data_dir)
    violations_df = violations.find_row_violations(
        inputs.rows, CUSTOMERS.amended(row_rules=())
    )
    return violations.filter_to_delivered_columns(
        violations_df, inputs.deliveries, CUSTOMERS
    )


def duplicate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every occurrence of a duplicate customer ID or duplicate row within a delivery."""
    return violations.find_duplicate_rows(Inputs(spark, data_dir).rows, CUSTOMERS)


def tenure_age_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose subscription would have begun before the customer turned 18."""
    invalid_df = parse_records(Inputs(spark, data_dir).rows, CUSTOMERS).where(
        breaks(TENURE_RULE)
    )
    excess_months = F.expr(TENURE_EXCESS).try_cast("bigint").alias("excess_months")
    return invalid_df.select(
        "delivery_id", "row_no", "age", "tenure_months", excess_months
    )


def validation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each delivery's failures into issues with stable codes, total counts and examples."""
    inputs = Inputs(spark, data_dir)
    issues_df = violations.issues(inputs.verdicts(), inputs.rows, CUSTOMERS)
    return issues_df.withColumn("examples", F.array_join("examples", " | "))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shape, issue count and validity per delivery, including superseded and empty ones."""
    inputs = Inputs(spark, data_dir)
    validation_df = inputs.verdicts()
    failures_by_delivery = violations.failed_checks(
        validation_df, inputs.rows, CUSTOMERS
    ).groupBy("delivery_id")
    return validation_df.join(
        failures_by_delivery.count(), "delivery_id", "left"
    ).select(
        "delivery_id",
        "row_count",
        "column_count",
        "unclean_rows",
        (F.col("row_count") < CUSTOMERS.minimum_rows).alias("is_too_small"),
        F.zeroifnull("count").alias("issue_count"),
        "is_valid",
    )


def validation_report_json(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write a nested JSON report for the latest delivery per batch name, then read it back."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, workspace)
    validation_df = materialize(
        validate_deliveries(current(inputs.deliveries), inputs.rows, CUSTOMERS)
    )
    store.replace(
        CURRENT_REPORTS,
        build_validation_reports(validation_df, inputs.rows, CUSTOMERS),
        "json",
    )
    return spark.read.json(store.folders(CURRENT_REPORTS), REPORT_SCHEMA).selectExpr(
        "batch_name",
        "report.status",
        "report.row_count",
        "report.issue_count",
        f"{issue_list('report')} AS issue_list",
        f"{as_json('report')} AS report",
    )


def monthly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly rejections, corrected redeliveries and valid rows in rejected deliveries."""
    return quality_by_month(Inputs(spark, data_dir).verdicts())


def rule_change_impact(
    spark: SparkSession, data_dir: str, proposed_contract: Contract = PROPOSED_CONTRACT
) -> DataFrame:
    """Compare validation results for all deliveries under the current and proposed contracts."""
    inputs = Inputs(spark, data_dir)
    validation_df = validate_against_contracts(
        inputs.deliveries,
        inputs.rows,
        {"now": CUSTOMERS, "proposed": proposed_contract},
    )
    return validation_df.select(
        "delivery_id", "valid_now", "valid_proposed", "unclean_now", "unclean_proposed"
    )
