"""Test SQL expression helpers against reference values computed in Python."""

import math

import pytest

from tablegate.functions.significance import (
    chi_square_p_value,
    kolmogorov_p_value,
    normal_p_value,
)
from tablegate.functions.sql import literal


def evaluate_expressions(spark, expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(spark):
    strings = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "\\%_",
        "a\nb",
        "😀",
        "\\u0041",
        "'; --",
        "",
    ]
    values = [*strings, -(2**63), 0.1, 1e-300, -math.inf, True, None, ["a", "'"]]
    assert evaluate_expressions(spark, map(literal, values)) == values


def test_normal_p_value_matches_erfc(spark):
    z_scores = [0.0, 0.01, -0.5, 1.96, 3.0, -4.8]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    actual = evaluate_expressions(spark, (normal_p_value(literal(z)) for z in z_scores))
    assert actual == pytest.approx(expected, abs=1e-12)


def test_chi_square_p_value_matches_closed_form_for_even_dof(spark):
    cases = [(0.3, 2), (5.99, 2), (9.49, 4), (30.0, 10), (180.0, 200), (260.0, 200)]
    expected = [
        math.exp(-x / 2)
        * sum((x / 2) ** k / math.factorial(k) for k in range(dof // 2))
        for x, dof in cases
    ]
    actual = evaluate_expressions(
        spark, (chi_square_p_value(literal(x), literal(k)) for x, k in cases)
    )
    assert actual == pytest.approx(expected, abs=1e-11)


def test_kolmogorov_p_value_matches_tabulated_critical_values(spark):
    actual = evaluate_expressions(
        spark, (kolmogorov_p_value(literal(t)) for t in (0.1, 1.3581, 1.6276))
    )
    assert actual == pytest.approx([1, 0.05, 0.01], abs=1e-5)


def test_negligible_p_values_are_zero(spark):
    p_value_exprs = [
        normal_p_value("5D"),
        chi_square_p_value("1e9D", "3"),
        kolmogorov_p_value("3D"),
    ]
    assert evaluate_expressions(spark, p_value_exprs) == [0, 0, 0]
