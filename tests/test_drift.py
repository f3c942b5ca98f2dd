"""Test drift statistics against NumPy, and the rules that flag a column as drifted."""

import numpy as np
import pytest

from tablegate import CUSTOMERS, DriftPolicy
from tablegate.errors import ConfigurationError
from tablegate.operators import order_distances
from tablegate.operators.drift import column_verdicts
from tablegate.operators.drift_summary import estimate_drift, summarize_baseline
from tablegate.operators.histogram import build_histogram
from tablegate.plans import drift, inputs_sql
from tablegate.sources.scratch import materialize
from tests.builders import materialize_rows
from tests.support import index_rows_by_key, run_sql


def compute_ks_and_wasserstein(baseline, sample):
    points = np.union1d(baseline, sample)
    cdfs = [
        np.searchsorted(np.sort(x), points, "right") / len(x)
        for x in (baseline, sample)
    ]
    cdf_diffs = np.abs(cdfs[0] - cdfs[1])
    return cdf_diffs.max(), cdf_diffs[:-1] @ np.diff(points) / max(
        np.std(baseline), 0.001
    )


@pytest.fixture(scope="module")
def samples(spark):
    rng = np.random.default_rng(0)
    baseline = np.concatenate([rng.lognormal(0, 1, 5000), np.full(2500, 1.0), [-3.0]])
    groups = {
        "same": np.tile(baseline, 2),
        "shifted": rng.lognormal(0.4, 1, 300),
        "tied": rng.integers(-1, 4, 200),
        "one value": [1.0],
        "both extremes": [-1e6, 1e9],
        "all below": [-5.0, -4.0],
    }
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    current_hist = build_histogram(
        materialize_rows(spark, rows, "name string, x double"), ["name"], ["x"]
    )
    return (
        baseline,
        groups,
        materialize_rows(spark, zip(baseline), "x double"),
        materialize(current_hist),
    )


@pytest.mark.parametrize("copies", [0, 8], ids=["by lookup", "side by side"])
def test_ks_and_wasserstein_match_numpy(samples, at_any_size, monkeypatch, copies):
    monkeypatch.setattr(order_distances, "MAX_BASELINE_COPIES", copies)
    baseline, groups, baseline_df, current_hist = samples
    baseline_hist = materialize(build_histogram(baseline_df, numeric=["x"]))
    actual = index_rows_by_key(
        order_distances.order_measures(baseline_hist, current_hist, ["name"]), "name"
    )
    for name, values in groups.items():
        expected = compute_ks_and_wasserstein(baseline, values)
        assert (actual[name].ks, actual[name].wasserstein) == pytest.approx(
            expected, rel=1e-9
        )
    assert actual["same"].wasserstein == 0


def test_compact_summary_estimates_drift_within_tolerance(samples):
    baseline, groups, baseline_df, current_hist = samples
    summary_df = materialize(summarize_baseline(baseline_df, ["x"]))
    assert summary_df.count() < len(set(baseline)) / 5
    actual = index_rows_by_key(
        estimate_drift(summary_df, current_hist, ["name"]), "name"
    )
    for name, values in groups.items():
        ks, wasserstein = compute_ks_and_wasserstein(baseline, values)
        assert actual[name].ks_statistic == pytest.approx(ks, abs=0.005)
        assert actual[name].wasserstein == pytest.approx(wasserstein, abs=0.01, rel=0)


def test_approx_drift_distances_are_close_to_exact(spark, data_dir):
    valid_values_template = """SELECT delivery_id, '#', list(#::DOUBLE),
        (SELECT list(base.#::DOUBLE) FROM baseline_customers AS base)
        FROM checked WHERE fault_# IS NULL GROUP BY delivery_id"""
    union_sql = inputs_sql.render_per_column(
        valid_values_template, CUSTOMERS.numerics, " UNION ALL "
    )
    _, expected = run_sql(f"WITH {inputs_sql.VALIDATED_ROWS} {union_sql}", data_dir)
    actual = index_rows_by_key(
        drift.approx_drift_distances(spark, data_dir), "delivery_id", "column_name"
    )
    assert len(actual) == len(expected)
    for delivery_id, name, values, baseline in expected:
        exact = len(values), *compute_ks_and_wasserstein(baseline, values)
        assert actual[delivery_id, name][2:] == pytest.approx(exact, abs=0.01, rel=0)


@pytest.mark.parametrize(
    ("largest_tested", "methods"),
    [
        (60, ["z_test", "chi_square", "chi_square", "ks"]),
        (59, ["jensen_shannon", "jensen_shannon", "jensen_shannon", "wasserstein"]),
    ],
)
def test_method_depends_on_baseline_size_and_cardinality(
    spark, largest_tested, methods
):
    baseline_df = materialize_rows(spark, [(n % 2,) for n in range(60)], "x bigint")
    cardinalities = [2, 3, 5, 6]
    current_df = materialize_rows(
        spark, [(k, n % k) for k in cardinalities for n in range(60)], "k int, x bigint"
    )
    histograms = build_histogram(baseline_df, numeric=["x"]), build_histogram(
        current_df, ["k"], ["x"]
    )
    policy = DriftPolicy(largest_tested_baseline=largest_tested)
    actual = index_rows_by_key(
        column_verdicts(*map(materialize, histograms), ["k"], policy), "k"
    )
    assert [actual[k].method for k in cardinalities] == methods
    assert [actual[k].is_drifted for k in cardinalities] == [False, True, True, True]


def test_policy_overrides_method_per_column(spark):
    df = materialize_rows(
        spark, [(n, n, "a") for n in range(9)], "x bigint, y bigint, z string"
    )
    hist = materialize(build_histogram(df, numeric=["x", "y"], categorical=["z"]))
    drift_df = column_verdicts(
        hist, hist, policy=DriftPolicy(methods={"y": "jensen_shannon"})
    )
    assert sorted(drift_df.collect()) == [
        ("x", "ks", 1, 0.05, False),
        ("y", "jensen_shannon", 0, 0.1, False),
        ("z", "z_test", 1, 0.05, False),
    ]
    with pytest.raises(ConfigurationError):
        column_verdicts(hist, hist, policy=DriftPolicy(methods={"z": "ks"}))


def test_method_overrides_match_numpy(spark, data_dir):
    actual = index_rows_by_key(
        drift.drift_method_overrides(spark, data_dir), "delivery_id", "column_name"
    )
    columns = "age, monthly_spend, support_tickets_90d"
    baseline = np.array(
        run_sql(f"SELECT {columns} FROM baseline_customers", data_dir)[1]
    )
    accepted_sql = f"WITH {inputs_sql.VALIDATION_RESULTS} SELECT {columns}, delivery_id FROM accepted_records"
    records = np.array(run_sql(accepted_sql, data_dir)[1])
    for delivery_id in np.unique(records[:, 3]):
        current, j = records[records[:, 3] == delivery_id], np.arange(1, 101)
        ks, _ = compute_ks_and_wasserstein(baseline[:, 0], current[:, 0])
        t = ks / np.sqrt(1 / len(baseline) + 1 / len(current))
        p_value = (
            1 if t < 0.2 else 2 * np.sum((-1.0) ** (j - 1) * np.exp(-2 * (j * t) ** 2))
        )
        p, q = (
            np.bincount(x[:, 2].astype(int), minlength=21) / len(x)
            for x in (baseline, current)
        )
        divergence = (
            sum(x[x > 0] @ np.log(2 * x[x > 0] / (p + q)[x > 0]) for x in (p, q)) / 2
        )
        expected = (
            p_value,
            compute_ks_and_wasserstein(baseline[:, 1], current[:, 1])[1],
            np.sqrt(divergence),
        )
        scores = [actual[delivery_id, name].score for name in columns.split(", ")]
        assert scores == pytest.approx(expected, abs=1e-6)
