"""Tests that each contract violation reports its specific issue and that valid data reports none."""

import json
from itertools import product

import pytest

from tablegate import CUSTOMERS, Contract, Field, Kind, Role
from tablegate.customers import TENURE_RULE
from tablegate.errors import InvalidDataError
from tablegate.operators.deliveries import with_fingerprints
from tablegate.operators.records import breaks
from tablegate.operators.validation import require_valid_table, validate_deliveries
from tablegate.operators.validation_reports import build_validation_reports
from tablegate.plans import files, validation, validation_sql
from tablegate.sources.scratch import materialize
from tests.builders import (
    HEADER,
    Delivery,
    make_customer,
    customers,
    make_delivery_tables,
    make_records_with_override,
    materialize_rows,
    make_customers_df,
)
from tests.support import index_rows_by_key, run_sql

LOWER_BOUNDS = {name: CUSTOMERS[name].bounds[0] for name in CUSTOMERS.numerics}
UPPER_BOUNDS = {name: CUSTOMERS[name].bounds[1] for name in CUSTOMERS.numerics}
TENURE_ISSUE = ("tenure_inconsistent_with_age", None, 1)

# Records, header, and the expected issues as (code, column, failure count).
CASES = {
    "on the lower bounds": (make_records_with_override(**LOWER_BOUNDS), HEADER, []),
    "on the upper bounds": (make_records_with_override(**UPPER_BOUNDS), HEADER, []),
    "above bounds": (
        make_records_with_override(monthly_spend=500.01),
        HEADER,
        [("out_of_range", "monthly_spend", 1)],
    ),
    "below bounds": (
        make_records_with_override(age=17),
        HEADER,
        [("out_of_range", "age", 1), TENURE_ISSUE],
    ),
    "too long a customer": (
        make_records_with_override(age=18, tenure_months=1),
        HEADER,
        [TENURE_ISSUE],
    ),
    "not an integer": (
        make_records_with_override(age="41.0"),
        HEADER,
        [("invalid_dtype", "age", 1)],
    ),
    "missing cell": (
        make_records_with_override(region="NA"),
        HEADER,
        [("null_value", "region", 1)],
    ),
    "unknown label": (
        make_records_with_override(churned=2),
        HEADER,
        [("invalid_target", "churned", 1)],
    ),
    "blank key": (
        make_records_with_override(customer_id="\t"),
        HEADER,
        [("empty_customer_id", "customer_id", 1)],
    ),
    "unknown regions": (
        customers(region="North"),
        HEADER,
        [("invalid_category", "region", 50)],
    ),
    "too few rows": (customers(0, 49), HEADER, [("minimum_batch_size", None, 1)]),
    "repeated record": (
        [*customers(), make_customer(0)],
        HEADER,
        [("duplicate_customer_id", "customer_id", 2), ("duplicate_rows", None, 2)],
    ),
    "renamed column": (
        customers(),
        HEADER.replace("region", "extra"),
        [("missing_column", "region", 1), ("unexpected_column", "extra", 1)],
    ),
    "reversed header": (
        customers(),
        ",".join(reversed(CUSTOMERS.names)),
        [("incorrect_column_order", None, 10)],
    ),
}


def get_validation_reports(deliveries_df, rows_df, contract):
    reports_df = build_validation_reports(
        materialize(validate_deliveries(deliveries_df, rows_df, contract)),
        rows_df,
        contract,
    )
    return {
        name: row.report
        for name, row in index_rows_by_key(reports_df, "batch_name").items()
    }


def summarize_issues(report):
    return [(issue.code, issue.column, issue.failure_count) for issue in report.issues]


@pytest.fixture(scope="module")
def reports(spark):
    deliveries = [
        Delivery(delivery_id, name, records, header=header)
        for delivery_id, (name, (records, header, _)) in enumerate(CASES.items())
    ]
    return get_validation_reports(*make_delivery_tables(spark, *deliveries), CUSTOMERS)


@pytest.mark.parametrize("case", CASES)
def test_delivery_report_matches_expected_issues(reports, case):
    expected = CASES[case][2]
    assert summarize_issues(reports[case]) == expected
    assert reports[case].status == ("rejected" if expected else "accepted")
    assert all(issue.check and issue.message for issue in reports[case].issues)


def test_issue_examples_are_first_ten_in_lexicographic_order(reports):
    assert reports["missing cell"].issues[0].examples == ["row=0, value=<null>"]
    assert reports["too long a customer"].issues[0].examples == ["row=0"]
    first_ten = sorted(f"row={row_no}, value=North" for row_no in range(50))[:10]
    assert reports["unknown regions"].issues[0].examples == first_ten


def test_custom_contract_applies_composite_key_missing_tokens_and_header_policy(spark):
    contract = Contract(
        (
            Field("order", Kind.TEXT, Role.KEY),
            Field("line", Kind.INTEGER, Role.KEY),
            Field("select", Kind.DECIMAL, bounds=(-1.5, 1.5)),
        ),
        minimum_rows=1,
        strict=False,
        ordered=False,
        missing_tokens=("-1",),
    )
    header = "select,note,line,order"
    deliveries = [(1, "good", header), (2, "bad", header)]
    rows = [(1, 0, "a", "1", "-1.5"), (1, 1, "a", "2", "0"), (2, 0, "a", "1", "-1")]
    reports_by_batch = get_validation_reports(
        materialize_rows(
            spark, deliveries, "delivery_id bigint, batch_name string, header string"
        ),
        materialize_rows(
            spark,
            [*rows, (2, 1, "a", "1", "1")],
            "delivery_id bigint, row_no bigint, order string, line string, select string",
        ),
        contract,
    )
    assert reports_by_batch["good"].is_valid
    assert summarize_issues(reports_by_batch["bad"]) == [
        ("duplicate_order_line", "order,line", 2),
        ("null_value", "select", 1),
    ]


def test_require_valid_table_reports_every_failed_check(spark):
    invalid_df = make_customers_df(
        spark, [make_customer(0, monthly_spend=float("nan")), make_customer(0, age=17)]
    )
    with pytest.raises(InvalidDataError) as exc_info:
        require_valid_table(invalid_df, CUSTOMERS, "the table")
    for message in (
        "bad age",
        "bad monthly_spend",
        TENURE_ISSUE[0],
        "1 repeated keys",
        "only 2 of",
    ):
        assert message in str(exc_info.value)
    with pytest.raises(InvalidDataError, match="invalid_dtype: age"):
        require_valid_table(
            invalid_df.withColumn("age", invalid_df.age.cast("double")),
            CUSTOMERS,
            "the table",
        )


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    base_records = customers(0, 3)
    variants = [
        base_records,
        base_records[::-1],
        [*base_records, base_records[0], base_records[0]],
        [make_customer(0, plan_type=None, region="x"), *base_records[1:]],
        [make_customer(0, plan_type="x", region=None), *base_records[1:]],
        [make_customer(0, plan_type="x", region=""), *base_records[1:]],
        [make_customer(0, plan_type="", region="x"), *base_records[1:]],
        [],
    ]
    tables = make_delivery_tables(
        spark, *(Delivery(i, "a", rows) for i, rows in enumerate(variants))
    )
    deliveries_by_id = index_rows_by_key(
        with_fingerprints(*tables, CUSTOMERS), "delivery_id"
    )
    assert deliveries_by_id[0].fingerprint == deliveries_by_id[1].fingerprint
    assert (
        len({row.fingerprint for row in deliveries_by_id.values()}) == len(variants) - 1
    )


def test_duplicate_deliveries_reference_earliest_matching_delivery(spark, data_dir):
    _, expected = run_sql(
        f"""SELECT delivery_id, first_value(delivery_id) OVER (
            PARTITION BY header, content ORDER BY received_at, delivery_id)
        FROM deliveries LEFT JOIN (
            SELECT delivery_id, list_sort(list(to_json([{HEADER}])::TEXT)) AS content
            FROM delivery_rows GROUP BY delivery_id) USING (delivery_id)""",
        data_dir,
    )
    actual = files.delivery_fingerprints(spark, data_dir).collect()
    assert {row.delivery_id: row.first_delivery_id for row in actual} == dict(expected)


def test_published_reports_roundtrip_with_sorted_keys_and_all_issues(spark, data_dir):
    _, routed_deliveries = run_sql(validation_sql.INGEST_AND_ROUTE_DELIVERIES, data_dir)
    _, issues = run_sql(validation_sql.VALIDATION_ISSUES, data_dir)
    reports_by_batch = index_rows_by_key(
        validation.validation_report_json(spark, data_dir), "batch_name"
    )
    assert len(reports_by_batch) == len(routed_deliveries)
    for name, delivery_id, zone, row_count, _ in routed_deliveries:
        delivery_issues = sorted(
            (row[1], row[2] or "", row[3]) for row in issues if row[0] == delivery_id
        )
        issue_summary = ";".join(":".join(map(str, issue)) for issue in delivery_issues)
        assert reports_by_batch[name][1:5] == (
            zone,
            row_count,
            len(delivery_issues),
            issue_summary,
        )
        report = json.loads(reports_by_batch[name].report)
        assert json.dumps(report) == json.dumps(report, sort_keys=True)
        assert all("column" in issue for issue in report["issues"])


def test_tenure_rule_handles_bigint_overflow(spark):
    values = [None, -(2**63), 1 - 10**18, 0, 12, 13, 18, 19, 10**18 - 1, 2**63 - 1]
    df = materialize_rows(
        spark, product(values, values), "age bigint, tenure_months bigint"
    )
    for age, tenure, is_violation in df.selectExpr("*", breaks(TENURE_RULE)).collect():
        assert is_violation is (None not in (age, tenure) and tenure > (age - 18) * 12)
