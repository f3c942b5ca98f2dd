"""Test physical plan properties that determine performance on large tables."""

import re
from collections import Counter

import pytest

from tablegate import CUSTOMERS
from tablegate.operators.curation import curate, curate_versions
from tablegate.operators.relational import prune_to_values
from tablegate.operators.validation import validate_and_fingerprint
from tablegate.plans.files import read_csv_records
from tablegate.plans.inputs import Inputs
from tablegate.plans.profiling import profile_frequencies
from tablegate.plans.validation import cell_violations
from tests.builders import Delivery, customers, make_delivery_tables, make_customers_df


@pytest.fixture
def inputs(spark, data_dir):
    return Inputs(spark, data_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_parsing_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(profile_frequencies(spark, data_dir))
    assert (
        "ReadSchema: struct<delivery_id:bigint,plan_type:string,region:string>" in plan
    )


def test_validate_and_fingerprint_scans_once_without_shuffling_features(
    inputs, plan_of
):
    plan = plan_of(validate_and_fingerprint(inputs.deliveries, inputs.rows, CUSTOMERS))
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert plan.count("delivery_rows.parquet") == 1
    assert exchange_inputs and not any(
        "monthly_spend" in columns for columns in exchange_inputs
    )


def test_delivery_ids_are_pushed_down_as_in_list_or_range_filter(inputs, plan_of):
    few_ids_df, many_ids_df = (
        inputs.spark.range(7, end).toDF("delivery_id") for end in (10, 5000)
    )
    assert "In(delivery_id, [7,8,9])" in plan_of(
        prune_to_values(inputs.rows, few_ids_df, "delivery_id")
    )
    plan = plan_of(prune_to_values(inputs.rows, many_ids_df, "delivery_id"))
    assert (
        "GreaterThanOrEqual(delivery_id,7), LessThanOrEqual(delivery_id,4999)" in plan
    )


def test_cell_violations_are_salted_for_large_delivery(
    spark, data_dir, as_if_large, plan_of
):
    assert "_salt" in plan_of(cell_violations(spark, data_dir))


def test_read_csv_records_does_not_rescan_binary_files(spark, data_dir, plan_of):
    assert "binaryFile" not in plan_of(read_csv_records(spark, data_dir))


def test_job_leaves_session_config_unchanged(spark, data_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    profile_frequencies(session, data_dir)
    assert session.conf.getAll == original_conf


def test_curation_partially_deduplicates_before_shuffle(inputs, plan_of):
    plan = plan_of(
        curate(inputs.rows.selectExpr("*", "delivery_id AS source_batch"), CUSTOMERS)
    )
    assert "row_number(), 1, Partial" in plan


def test_versions_share_one_shuffle_of_unsorted_source_rows(spark, plan_of):
    deliveries = Delivery(1, "a.csv", customers(25)), Delivery(
        2, "b.csv", customers(50)
    )
    deliveries_df, rows_df = make_delivery_tables(spark, *deliveries)
    batches = {
        f"first_{n}": deliveries_df.where(f"delivery_id <= {n}") for n in range(3)
    }
    versions_df = curate_versions(
        make_customers_df(spark, customers(0)), batches, rows_df, CUSTOMERS
    )
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort)\b", plan_of(versions_df), re.MULTILINE
    )
    assert operators == ["Exchange", "Sort"]
    sources_df = versions_df.selectExpr(
        *(f"{name}.source_batch AS {name}" for name in batches)
    )
    assert Counter(sources_df.collect()) == {
        (None, None, None): 25,
        (None, "a.csv", "a.csv"): 25,
        (None, "a.csv", "b.csv"): 25,
        (None, None, "b.csv"): 25,
    }


def test_request_body_is_parsed_once(inputs, plan_of):
    plan = plan_of(inputs.good_requests("model_name"))
    # The second from_json call parses into structs and only runs for rejected bodies.
    assert plan.count("from_json") == 2
    for value_type in ("StringType", "StructType"):
        assert plan.count(f"from_json(ArrayType(MapType(StringType,{value_type}") == 1
