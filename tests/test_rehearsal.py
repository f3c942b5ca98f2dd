"""Test that synthetic data is valid, deterministic and distributed according to its spec."""

import numpy as np
import pytest

from tablegate import CUSTOMERS, Kind
from tablegate.operators.rehearsal import generate
from tablegate.operators.validation import require_valid_table
from tablegate.plans.inputs import Inputs
from tablegate.plans.rehearsal import SYNTHETIC_CUSTOMER_SPEC, generate_rehearsal_table
from tests.support import configured

SAMPLE_SIZE = 20_000
TOLERANCE = 2 / SAMPLE_SIZE**0.5


@pytest.fixture(scope="module")
def table(spark):
    return generate(
        spark, CUSTOMERS, SYNTHETIC_CUSTOMER_SPEC, SAMPLE_SIZE, seed=7
    ).toPandas()


def min_max_scale(values, field_name):
    low, high = CUSTOMERS[field_name].bounds
    return (values - low) / (high - low)


def test_same_seed_generates_same_valid_rows_regardless_of_parallelism(spark, data_dir):
    def generate_and_validate(seed):
        return require_valid_table(
            generate_rehearsal_table(spark, data_dir, seed), CUSTOMERS, "rehearsal"
        )

    first = generate_and_validate(42)
    with configured(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert (
            generate_and_validate(42).data_version
            == first.data_version
            != generate_and_validate(43).data_version
        )
    assert first.row_count == Inputs(spark, data_dir).baseline.count()
    assert first.table.first().customer_id == "CUST-000042-000000"


@pytest.mark.parametrize(("name", "mode"), SYNTHETIC_CUSTOMER_SPEC.modes.items())
def test_numeric_feature_follows_triangular_distribution(table, name, mode):
    values, counts = np.unique(table[name], return_counts=True)
    half_step = 0.5 if CUSTOMERS[name].kind is Kind.INTEGER else 0.005
    x = np.minimum(min_max_scale(values + half_step, name), 1)
    expected_cdf = np.where(x < mode, x**2 / mode, 1 - (1 - x) ** 2 / (1 - mode))
    assert np.abs(counts.cumsum() / SAMPLE_SIZE - expected_cdf).max() < TOLERANCE


def test_categories_are_uniform_and_labels_follow_logistic_model(table):
    assert list(table.region.value_counts() / SAMPLE_SIZE) == pytest.approx(
        [0.25] * 4, abs=TOLERANCE
    )
    log_odds = -3.2 + table.plan_type.map(
        {"basic": 0.9, "standard": 0, "premium": -0.75}
    )
    for name, weight in SYNTHETIC_CUSTOMER_SPEC.risks.items():
        log_odds += weight * min_max_scale(table[name], name)
    residuals = table.churned - 1 / (1 + np.exp(-log_odds))
    assert residuals.groupby(log_odds > -1).mean().abs().max() < TOLERANCE
