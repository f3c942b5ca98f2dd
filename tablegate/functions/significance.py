"""P-value expressions for pre-aggregated rows.

Spark SQL has neither the error function nor the gamma function, so tail probabilities are computed
with series expansions. A p-value below ``MIN_P_VALUE`` is reported as 0.
"""

from __future__ import annotations

from tablegate.functions.sql import literal

MIN_P_VALUE = 1e-6

_KOLMOGOROV_TERMS = 100


def kolmogorov_p_value(t: str) -> str:
    """Return the upper-tail probability of the Kolmogorov distribution (Smirnov 1948)."""
    return f"""IF(({t}) < 0.2D, 1D, aggregate(
        sequence(1, {_KOLMOGOROV_TERMS}),
        0D,
        (total, j) -> total - 2 * pow(-1, j) * exp(-2 * pow(j * ({t}), 2)),
        total -> {_clamp_p_value("total")}))"""


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Return the chi-square upper-tail probability (Abramowitz and Stegun 6.5.29)."""
    shape = f"(({dof}) / 2)"
    x = f"(({statistic}) / 2)"
    # At ten or more standard deviations above the mean, the p-value is too small to report.
    tail_margin = f"(10 * sqrt({shape}) + 20)"
    first_term = f"exp({shape} * ln({x}) - {x} - {_log_gamma_half_plus_one(dof)})"
    next_term = f"term_and_sum[0] * {x} / ({shape} + k)"
    return f"""CASE WHEN {shape} = 0 OR {x} <= 0 THEN 1D WHEN {x} > {shape} + {tail_margin} THEN 0D
        ELSE aggregate(
            sequence(1, ceil(4 * {tail_margin})),
            array_repeat({first_term}, 2),
            (term_and_sum, k) -> array({next_term}, term_and_sum[1] + {next_term}),
            term_and_sum -> {_clamp_p_value("1 - term_and_sum[1]")}) END"""


def normal_p_value(z: str) -> str:
    """Return the two-sided p-value under the standard normal distribution."""
    return chi_square_p_value(f"pow({z}, 2)", "1")


def two_proportion_z(
    successes: str, size: str, base_successes: str, base_size: str
) -> str:
    """Return the pooled z statistic of a proportion against a baseline; 0 if the variance is 0."""
    pooled = f"(({successes} + {base_successes}) / ({size} + {base_size}))"
    std_error = f"sqrt({pooled} * (1 - {pooled}) * (1 / {base_size} + 1 / {size}))"
    return f"coalesce(try_divide({successes} / {size} - {base_successes} / {base_size}, {std_error}), 0D)"


def _log_gamma_half_plus_one(dof: str) -> str:
    """Compute ln Gamma(dof / 2 + 1) by recurrence down to Gamma(1) or Gamma(1/2)."""
    initial = f"IF(({dof}) % 2 = 1, ln(pi()) / 2, 0D)"
    return (
        f"aggregate(sequence({dof}, 1, -2), {initial}, (total, n) -> total + ln(n / 2))"
    )


def _clamp_p_value(p_value: str) -> str:
    return f"IF({p_value} < {literal(MIN_P_VALUE)}, 0D, least({p_value}, 1D))"
